"""Field-sales analytics on Spark.

Cleans exported invoice lines, scopes them by period and role, and finds
revenue collapses, cross-sell opportunities and under-performing regions,
stores and salespeople — as composable DataFrame transformations.
"""

__version__ = "0.1.0"
