"""Calendar periods of the sales: latest labels and revenue per period."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsales.config import GRAINS, Grain
from fieldsales.functions.scoped import spread
from fieldsales.operators.cleaning import CLEAN_INVOICE_LINES_SQL
from fieldsales.schema import DECLINE_KEYS, TOTAL_MONEY


def all_present(columns: Sequence[str]) -> Column:
    """True when none of the columns is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def grain_label(g: Grain) -> Column:
    """Text label of a row's period at a grain (2024-05, 2024Q2, 2024)."""
    return F.col(g.column).cast("string")


def grain_rows() -> Column:
    """Array of (period_type, label) structs, one per grain, for ``explode``."""
    return F.array(*[
        F.struct(F.lit(g.period_type).alias("period_type"), grain_label(g).alias("period"))
        for g in GRAINS
    ])


def _labels(periods: Sequence[tuple[str, str]]) -> list[tuple[Grain, list[str]]]:
    return [(g, [label for kind, label in periods if kind == g.period_type]) for g in GRAINS]


def in_periods(periods: Sequence[tuple[str, str]]) -> Column:
    """True for a row in any of the (period_type, label) ``periods``."""
    tests = [grain_label(g).isin(labels) for g, labels in _labels(periods) if labels]
    # Every label begins with its year. By itself, this test keeps the folders of other years from being read.
    years = sorted({int(label[:4]) for _, label in periods if label})
    return F.col("year").isin(years) & reduce(or_, tests, F.lit(False))


def period_rows(periods: Sequence[tuple[str, str]]) -> Column:
    """The row's (period_type, label) structs that are among ``periods``, for ``explode``."""
    rows = [
        F.when(grain_label(g).isin(labels), F.struct(F.lit(g.period_type).alias("period_type"), grain_label(g).alias("period")))
        for g, labels in _labels(periods) if labels
    ]
    return F.array_compact(F.array(*rows)) if rows else F.array_compact(grain_rows())


def calendar_rows(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The distinct (``by``, period_type, period) of the sales; lines become months before they become labels."""
    months = sales.select(*by, *[g.column for g in GRAINS]).distinct()
    return months.select(*by, F.explode(grain_rows()).alias("g")).select(*by, "g.period_type", "g.period").distinct()


def observed_periods(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per scope and grain, the distinct observed labels in descending order.

    The label sets are bounded by the calendar span of the data, and are built
    with map-side partial aggregation.
    """
    by = list(by)
    return (
        calendar_rows(sales, by).groupBy(*by, "period_type")
        .agg(F.sort_array(F.collect_set("period"), asc=False).alias("labels"))
    )


def _every_grain(sales: DataFrame) -> DataFrame:
    """One row per grain, also where there are no sales."""
    return sales.sparkSession.createDataFrame([(g.period_type,) for g in GRAINS], "period_type string")


def latest_periods(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Latest and second-latest observed label of each grain (previous null if only one)."""
    by = list(by)
    observed = observed_periods(sales, by)
    if not by:
        observed = _every_grain(sales).join(observed, "period_type", "left")
    return observed.select(
        *by,
        "period_type",
        F.get(F.col("labels"), 1).alias("previous_period"),
        F.get(F.col("labels"), 0).alias("current_period"),
    )


def consecutive_periods(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every pair of consecutive observed labels (earlier, later) of each grain."""
    by = list(by)
    asc = observed_periods(sales, by).select(
        *by, "period_type", F.reverse("labels").alias("labels")
    )
    pairs = F.transform(
        F.slice(F.col("labels"), 2, F.greatest(F.size("labels") - 1, F.lit(0))),
        lambda later, i: F.struct(
            F.get(F.col("labels"), i).alias("previous_period"),
            later.alias("current_period"),
        ),
    )
    return asc.select(*by, "period_type", F.explode(pairs).alias("p")).select(
        *by, "period_type", "p.previous_period", "p.current_period"
    )


def period_groups(lines: DataFrame, keys: Sequence[str], rows: Column, by: Sequence[str] = ()) -> DataFrame:
    """``revenue`` and distinct ``invoices`` of each group of ``keys`` in each period of ``rows``.

    ``rows`` is a line's array of (period_type, label) structs. Lines are shuffled once,
    by store and product, before they are expanded: hardly two lines fall into the same
    group and invoice, so summing them beforehand would only fill memory. They stay in
    all shuffle partitions, as a task holds several sums for each line.
    """
    by, keys = list(by), list(keys)
    calendar = [g.column for g in GRAINS]
    together = spread(lines.select(*by, *keys, *calendar, "invoice_no", "line_total"), *by, "store_id", "product")
    group = [*by, "period_type", "period", *keys]
    per_invoice = (
        together.select(*by, *keys, "invoice_no", "line_total", F.explode(rows).alias("g"))
        .select(*group[: len(by)], "g.period_type", "g.period", *keys, "invoice_no", "line_total")
        .groupBy(*group, "invoice_no").agg(F.sum("line_total").alias("revenue"))
    )
    return per_invoice.groupBy(*group).agg(
        F.sum("revenue").cast(TOTAL_MONEY).alias("revenue"), F.count("invoice_no").alias("invoices")
    )


def store_product_period_revenue(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue and distinct invoices per grain, period and decline group.

    Rows with a null in any group column are left out. Each line is expanded
    once per grain, so all three grains come from one aggregation.
    """
    return period_groups(sales.where(all_present(DECLINE_KEYS)), DECLINE_KEYS, grain_rows(), by)


# Revenue and invoices per grain, period and decline group (DuckDB, over invoice_lines).
STORE_PRODUCT_PERIOD_REVENUE_SQL = f"""WITH sales AS ({CLEAN_INVOICE_LINES_SQL}),
grains AS (
  SELECT *, 'Monthly' AS period_type, month AS period FROM sales
  UNION ALL SELECT *, 'Quarterly' AS period_type, quarter AS period FROM sales
  UNION ALL SELECT *, 'Yearly' AS period_type, CAST(year AS VARCHAR) AS period FROM sales)
SELECT period_type, period, {", ".join(DECLINE_KEYS)},
       sum(line_total)::DECIMAL(38,2) AS revenue, count(DISTINCT invoice_no)::BIGINT AS invoices
FROM grains WHERE {" AND ".join(f"{k} IS NOT NULL" for k in DECLINE_KEYS)}
GROUP BY period_type, period, {", ".join(DECLINE_KEYS)}"""
