"""Analyses over the cleaned sales table, each a DataFrame-to-DataFrame function.

Every analysis takes ``by``: extra scope columns (a manager, a report request,
an upload file) that all of its groupings, periods and benchmarks are
partitioned by. One call then computes many independent scopes in one job.
"""
