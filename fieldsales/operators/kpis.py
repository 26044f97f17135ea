"""Headline figures of scoped sales, and the input preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.operators.cleaning import CLEAN_INVOICE_LINES_SQL
from fieldsales.schema import TOTAL_MONEY

# Distinct counts reported as headline figures: output name and column.
DISTINCT_FIGURES = (
    ("stores", "store_id"),
    ("products", "product"),
    ("invoices", "invoice_no"),
    ("months", "month"),
    ("salespeople", "salesperson_name"),
    ("managers", "regional_manager"),
)
KPI_COLUMNS = ("lines", "revenue", *[n for n, _ in DISTINCT_FIGURES], "first_date", "last_date")


def sales_kpis(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lines, exact revenue, distinct stores/products/invoices/months/people and date range.

    Invoice numbers count across stores (one number in two stores counts once).
    """
    by = list(by)
    aggs = [
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("line_total"), F.lit(0)).cast(TOTAL_MONEY).alias("revenue"),
        *[F.count_distinct(c).alias(n) for n, c in DISTINCT_FIGURES],
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    ]
    return sales.groupBy(*by).agg(*aggs) if by else sales.agg(*aggs)


MONTHLY_COLUMNS = ("lines", "revenue", "stores", "products", "invoices", "salespeople", "first_date", "last_date")


def manager_kpis_by_month(sales: DataFrame) -> DataFrame:
    """The headline figures of each regional manager's scope in every month with sales."""
    scoped = sales.where("regional_manager is not null").withColumn("scope_manager", F.col("regional_manager"))
    return sales_kpis(scoped, ["scope_manager", "month"]).select("scope_manager", "month", *MONTHLY_COLUMNS)


def approx_sales_kpis(sales: DataFrame, by: Sequence[str] = (), rsd: float = 0.01) -> DataFrame:
    """As :func:`sales_kpis`, with HyperLogLog++ estimates for the distinct counts.

    Each estimate's relative standard deviation is ``rsd``; the sketches merge
    map-side, so no exact value set is ever shuffled.
    """
    by = list(by)
    aggs = [
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("line_total"), F.lit(0)).cast(TOTAL_MONEY).alias("revenue"),
        *[F.approx_count_distinct(c, rsd).cast("double").alias(n) for n, c in DISTINCT_FIGURES],
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    ]
    return sales.groupBy(*by).agg(*aggs) if by else sales.agg(*aggs)


def empty_scope_kpis(scopes: DataFrame, kpis: DataFrame, by: Sequence[str]) -> DataFrame:
    """KPIs for every scope in ``scopes``, with zeros and null dates where a scope has no rows."""
    joined = scopes.join(kpis, list(by), "left")
    zero = {n: F.coalesce(F.col(n), F.lit(0)).cast("bigint") for n, _ in DISTINCT_FIGURES}
    zero["lines"] = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    zero["revenue"] = F.coalesce(F.col("revenue"), F.lit(0)).cast(TOTAL_MONEY)
    return joined.withColumns(zero).select(*scopes.columns, *KPI_COLUMNS)


PREVIEW_COLUMNS = (
    "store_id", "store_name", "region", "regional_manager", "salesperson_name",
    "sale_date", "invoice_no", "product", "qty", "line_total", "visit_frequency",
)
PREVIEW_ORDER = (
    "sale_date", "store_id", "invoice_no", "product", "store_name", "region",
    "regional_manager", "salesperson_name", "qty", "line_total", "visit_frequency",
)


def input_preview(sales: DataFrame, rows: int = 100) -> DataFrame:
    """The first ``rows`` scoped lines in preview columns, numbered from 1.

    Ordering then limiting plans as a distributed top-k; only the kept rows are
    numbered.
    """
    order = [F.col(c).asc_nulls_last() for c in PREVIEW_ORDER]
    top = sales.select(*PREVIEW_COLUMNS).orderBy(*order).limit(rows)
    numbered = top.withColumn("row_number", F.row_number().over(Window.orderBy(*order)))
    return numbered.select("row_number", *PREVIEW_COLUMNS)


# ------------------------------------------------------------- reference SQL

def _sql_kpis(source: str, keys: str = "") -> str:
    distinct = ", ".join(f"count(DISTINCT {c})::BIGINT AS {n}" for n, c in DISTINCT_FIGURES)
    select_keys = f"{keys}, " if keys else ""
    group = f" GROUP BY {keys}" if keys else ""
    return (
        f"SELECT {select_keys}count(*)::BIGINT AS lines, COALESCE(sum(line_total), 0)::DECIMAL(38,2) AS revenue, "
        f"{distinct}, min(sale_date) AS first_date, max(sale_date) AS last_date FROM {source}{group}"
    )


# Headline figures of all cleaned sales.
SALES_KPIS_SQL = f"WITH sales AS ({CLEAN_INVOICE_LINES_SQL})\n" + _sql_kpis("sales")

# Headline figures of every manager's scope by month.
MANAGER_KPIS_BY_MONTH_SQL = (
    f"WITH sales AS ({CLEAN_INVOICE_LINES_SQL}),\n"
    "scoped AS (SELECT regional_manager AS scope_manager, * FROM sales WHERE regional_manager IS NOT NULL)\n"
    f"SELECT scope_manager, month, {', '.join(MONTHLY_COLUMNS)} FROM ({_sql_kpis('scoped', 'scope_manager, month')})"
)

# Headline figures of every manager's and every salesperson's scope.
SCOPE_KPIS_SQL = (
    f"WITH sales AS ({CLEAN_INVOICE_LINES_SQL}),\n"
    "scoped AS (SELECT 'Regional Manager' AS role, regional_manager AS identity, * FROM sales "
    "WHERE regional_manager IS NOT NULL UNION ALL SELECT 'Salesperson' AS role, salesperson_name AS identity, * "
    "FROM sales WHERE salesperson_name IS NOT NULL)\n" + _sql_kpis("scoped", "role, identity")
)
