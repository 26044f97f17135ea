"""Helpers for computing many independent scopes in one job.

A scope is a set of extra key columns (``by``) — a regional manager, a report
request, an upload file. Per-scope figures (latest periods, medians) are small
tables with one row per scope, which :func:`attach` joins onto per-group rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(rows: DataFrame, per_scope: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a table of per-scope figures onto ``rows`` by the scope columns.

    Without scope columns, ``per_scope`` is a single row and goes to every task.
    Otherwise adaptive execution broadcasts it if it measured it as small, and splits
    the partitions of a scope that holds a large share of all rows if not. The table is
    never replicated beforehand: copies would count towards neither of these decisions.
    """
    if not by:
        return rows.crossJoin(F.broadcast(per_scope))
    return rows.join(per_scope, list(by), how)


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` by hash of ``columns`` over all shuffle partitions, however few bytes they have.

    For rows from each of which the next step makes many: adaptive execution would
    put them into few tasks by their own size.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *columns)


def combine(parts: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Merge tables that each hold one row per scope into one wide row per scope.

    The parts are stacked and regrouped by the scope columns, taking each
    column's one non-null value, so no join of single-row tables is needed.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    value_cols = [c for c in stacked.columns if c not in by]
    aggs = [F.first(c, ignorenulls=True).alias(c) for c in value_cols]
    if by:
        return stacked.groupBy(*by).agg(*aggs)
    return stacked.agg(*aggs)
