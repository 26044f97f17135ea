"""The combined findings table and the views built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.config import CROSS_SELLING, DEFAULT_THRESHOLDS, ISSUE, OPPORTUNITY, Thresholds
from fieldsales.operators.cross_sell import cross_sell_findings
from fieldsales.operators.decline import decline_findings
from fieldsales.schema import DISPLAY_COLUMNS, FINDINGS_COLUMNS, FINDINGS_SCHEMA, STORE_ATTRIBUTES

def findings_order() -> list:
    """Display order of findings: impact first, then a total order on the key."""
    return [
        F.col("impact").desc(), F.col("store_id").asc(), F.col("product").asc(),
        F.col("analysis_type").asc(), F.col("reason_type").asc(),
    ]


def combined_findings(
    sales: DataFrame,
    run_decline: bool = True,
    run_cross_sell: bool = True,
    by: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Decline and cross-sell findings of a scope in one table, nothing de-duplicated between them."""
    by = list(by)
    parts = []
    if run_decline:
        parts.append(decline_findings(sales, by, thresholds))
    if run_cross_sell:
        parts.append(cross_sell_findings(sales, by, thresholds))
    if not parts:
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in FINDINGS_SCHEMA]
        return sales.select(*by, *nothing).where(F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COORDINATES = ("store_latitude", "store_longitude")


def fill_absent(sales: DataFrame, absent: Sequence[str]) -> DataFrame:
    """Sales in which the store attributes among ``absent`` hold one constant.

    An export may lack such a column altogether. A constant neither splits groups nor
    drops rows, where a null would drop every row. :func:`blank_absent` undoes it.
    """
    fill = {c: F.lit(0.0) if c in COORDINATES else F.lit("") for c in STORE_ATTRIBUTES if c in absent}
    return sales.withColumns(fill) if fill else sales


def blank_absent(findings: DataFrame, absent: Sequence[str]) -> DataFrame:
    """Findings with null for the coordinates among ``absent``; absent text stays empty."""
    blank = {c: F.lit(None).cast("double") for c in COORDINATES if c in absent}
    return findings.withColumns(blank) if blank else findings


FINDING_KEY = ("store_id", "product", "analysis_type", "reason_type")


def findings_changes(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Which findings of two reports are new, ongoing or gone, with their impact in each.

    A finding is told by its store, product, analysis and reason, so a decline
    that becomes a full drop is one finding gone and another one new.
    """
    both = earlier.select(*FINDING_KEY, F.lit(False).alias("now"), "impact").unionByName(
        current.select(*FINDING_KEY, F.lit(True).alias("now"), "impact")
    )
    was, now = F.count_if(~F.col("now")) > 0, F.count_if("now") > 0
    return both.groupBy(*FINDING_KEY).agg(
        F.when(~was, "New").when(~now, "Gone").otherwise("Ongoing").alias("status"),
        F.max(F.when(~F.col("now"), F.col("impact"))).alias("previous_impact"),
        F.max(F.when(F.col("now"), F.col("impact"))).alias("current_impact"),
    )


def ranked(findings: DataFrame) -> DataFrame:
    """Findings in display order (for output only)."""
    return findings.orderBy(*findings_order())


def filtered_findings(
    findings: DataFrame,
    region: str = "North",
    observation_type: str = "All",
    reason_type: str = "All",
) -> DataFrame:
    """Keep findings whose column equals each parameter that is not 'All' (exact text)."""
    for column, value in (("region", region), ("observation_type", observation_type),
                          ("reason_type", reason_type)):
        if value != "All":
            findings = findings.where(F.col(column) == F.lit(value))
    return findings


def findings_summary(findings: DataFrame) -> DataFrame:
    """Rows, stores, products, period rows and cross-sell rows of the findings."""
    return findings.agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product").alias("products"),
        F.count_if(F.col("analysis_type").startswith("Period")).alias("period_rows"),
        F.count_if(F.col("analysis_type") == F.lit(CROSS_SELLING)).alias("cross_rows"),
    )


def product_impact(findings: DataFrame) -> DataFrame:
    """Summed impact per product: a ranking score across grains and bundle halves."""
    return findings.groupBy("product").agg(
        F.sum("impact").alias("total_impact"), F.count(F.lit(1)).alias("findings")
    )


def top_impact_products(findings: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("total_impact").desc(), F.col("product").asc()]
    top = product_impact(findings).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "product", "total_impact")


def findings_page(findings: DataFrame, page: int = 1, page_size: int = 200) -> DataFrame:
    """One page of findings in display columns, numbered from 1 in display order.

    Only the first ``page * page_size`` rows are ever sorted in one place: the
    limit plans as a distributed top-k before rows are numbered.
    """
    if page < 1:
        raise ValueError("page numbers start at 1")
    upto = findings.orderBy(*findings_order()).limit(page * page_size)
    numbered = upto.withColumn("row_number", F.row_number().over(Window.orderBy(*findings_order())).cast("bigint"))
    return numbered.where(F.col("row_number") > (page - 1) * page_size).select("row_number", *DISPLAY_COLUMNS)


def store_findings_rollup(findings: DataFrame) -> DataFrame:
    """Per store: findings, summed impact of issues and of opportunities, distinct products."""
    return findings.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("findings"),
        F.coalesce(F.sum(F.when(F.col("observation_type") == F.lit(ISSUE), F.col("impact"))), F.lit(0.0))
        .alias("issue_impact"),
        F.coalesce(F.sum(F.when(F.col("observation_type") == F.lit(OPPORTUNITY), F.col("impact"))), F.lit(0.0))
        .alias("opportunity_impact"),
        F.count_distinct("product").alias("products"),
    )


__all__ = [
    "FINDINGS_COLUMNS", "combined_findings", "ranked", "filtered_findings", "findings_summary",
    "product_impact", "top_impact_products", "findings_page", "store_findings_rollup",
]


# ------------------------------------------------------------- reference SQL

def _combined_sql() -> str:
    from fieldsales.operators import cross_sell, decline

    dec = decline.DECLINE_FINDINGS_SQL
    body = dec[len("WITH "):dec.rindex("SELECT ")]
    cross = cross_sell._sql_common(with_sales=False)
    cols = ", ".join(FINDINGS_COLUMNS)
    return (
        f"WITH {body.rstrip()},\n{cross},\n"
        f"combined AS (SELECT {cols} FROM ranked WHERE rn = 1 UNION ALL SELECT {cols} FROM cross_findings)"
    )


_COMBINED = _combined_sql()

# Decline and cross-sell findings in one table.
COMBINED_FINDINGS_SQL = f"{_COMBINED}\nSELECT * FROM combined"
# Findings of region North.
FILTERED_FINDINGS_SQL = f"{_COMBINED}\nSELECT * FROM combined WHERE region = 'North'"
# Counts describing the combined findings.
FINDINGS_SUMMARY_SQL = (
    f"{_COMBINED}\nSELECT count(*)::BIGINT AS findings, count(DISTINCT store_id)::BIGINT AS stores, "
    "count(DISTINCT product)::BIGINT AS products, count(*) FILTER (WHERE starts_with(analysis_type, 'Period'))"
    "::BIGINT AS period_rows, count(*) FILTER (WHERE analysis_type = 'Cross Selling')::BIGINT AS cross_rows "
    "FROM combined"
)
# Summed impact and findings per product.
PRODUCT_IMPACT_SQL = (
    f"{_COMBINED}\nSELECT product, sum(impact) AS total_impact, count(*)::BIGINT AS findings "
    "FROM combined GROUP BY product"
)
# The ten products with the highest summed impact.
TOP_IMPACT_PRODUCTS_SQL = (
    f"{_COMBINED}\nSELECT rank::INTEGER AS rank, product, total_impact FROM (SELECT row_number() OVER "
    "(ORDER BY total_impact DESC, product) AS rank, product, total_impact FROM (SELECT product, "
    "sum(impact) AS total_impact FROM combined GROUP BY product)) WHERE rank <= 10"
)
# The first page of 200 findings in display columns.
FINDINGS_PAGE_SQL = (
    f"{_COMBINED}\nSELECT row_number, {', '.join(DISPLAY_COLUMNS)} FROM (SELECT row_number() OVER "
    "(ORDER BY impact DESC, store_id, product, analysis_type, reason_type)::BIGINT AS row_number, * "
    "FROM combined) WHERE row_number <= 200"
)
# Findings, issue impact, opportunity impact and products per store.
STORE_FINDINGS_ROLLUP_SQL = (
    f"{_COMBINED}\nSELECT store_id, count(*)::BIGINT AS findings, "
    "COALESCE(sum(impact) FILTER (WHERE observation_type = 'Issue'), 0.0) AS issue_impact, "
    "COALESCE(sum(impact) FILTER (WHERE observation_type = 'Opportunity'), 0.0) AS opportunity_impact, "
    "count(DISTINCT product)::BIGINT AS products FROM combined GROUP BY store_id"
)
