"""Peer benchmarks: regions, stores and salespeople compared with the median peer.

Each analysis aggregates lines to its groups, computes the benchmark over those
groups per scope (exact quantiles, see :mod:`fieldsales.functions.quantiles`),
and attaches it back to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.config import (
    DEFAULT_THRESHOLDS, HIGH_POTENTIAL_REGION, PRIORITY_HIGH, PRIORITY_NORMAL, REVENUE_GROWTH,
    Thresholds,
)
from fieldsales.functions.quantiles import (
    approx_quantile, exact_median, exact_quantile, exact_quantiles, long_values,
)
from fieldsales.functions.scoped import attach, combine
from fieldsales.operators.cleaning import CLEAN_INVOICE_LINES_SQL
from fieldsales.operators.periods import all_present


def _revenue():
    return F.sum("line_total").cast("double")


def region_product_cells(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    by = list(by)
    return sales.where(F.col("region").isNotNull()).groupBy(*by, "region", "product").agg(
        _revenue().alias("revenue"), F.count_distinct("invoice_no").alias("invoices")
    )


def revenue_growth(
    sales: DataFrame, by: Sequence[str] = (), keep_all: bool = False, bench: DataFrame | None = None
) -> DataFrame:
    """Region-product cells earning less than the median cell, with the gap to it.

    ``bench`` may hold the scope's precomputed :func:`peer_benchmarks`.
    """
    by = list(by)
    cells = region_product_cells(sales, by)
    median = (
        exact_median(cells, "revenue", by, "_m") if bench is None
        else bench.select(*by, F.col("median_cell_revenue").alias("_m"))
    )
    out = attach(cells, median, by).withColumns({
        "gap": F.greatest(F.col("_m") - F.col("revenue"), F.lit(0.0)),
        "opportunity_type": F.lit(REVENUE_GROWTH),
    })
    if not keep_all:
        out = out.where(F.col("gap") > 0)
    return out.select(*by, "region", "product", "revenue", "invoices", "gap", "opportunity_type")


SERVICE_KEYS = ("store_id", "store_name", "region", "regional_manager")


def store_service(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    by = list(by)
    return sales.where(all_present(SERVICE_KEYS)).groupBy(*by, *SERVICE_KEYS).agg(
        F.count_distinct("invoice_no").alias("invoices"), _revenue().alias("revenue")
    )


def revenue_per_invoice(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total revenue over all scoped lines divided by distinct invoices (at least 1)."""
    by = list(by)
    agg = (
        F.sum("line_total").cast("double")
        / F.greatest(F.count_distinct("invoice_no"), F.lit(1))
    ).alias("revenue_per_invoice")
    return sales.groupBy(*by).agg(agg) if by else sales.agg(agg)


def under_serviced(
    sales: DataFrame,
    by: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    keep_all: bool = False,
    bench: DataFrame | None = None,
) -> DataFrame:
    """Stores with fewer invoices than the lower quartile, and the revenue the gap may bring.

    ``bench`` may hold the scope's precomputed :func:`peer_benchmarks`.
    """
    by = list(by)
    stores = store_service(sales, by)
    if bench is None:
        p = exact_quantile(stores, "invoices", thresholds.service_quantile, by, "_p")
        bench = combine([p, revenue_per_invoice(sales, by)], by)
    else:
        bench = bench.select(*by, F.col("p25_store_invoices").alias("_p"), "revenue_per_invoice")
    out = attach(stores, bench, by).withColumn(
        "gap_invoices", F.greatest(F.col("_p") - F.col("invoices"), F.lit(0.0))
    ).withColumn("est_uplift", F.col("gap_invoices") * F.col("revenue_per_invoice"))
    if not keep_all:
        out = out.where(F.col("gap_invoices") > 0)
    return out.select(*by, *SERVICE_KEYS, "invoices", "revenue", "gap_invoices", "est_uplift")


def high_potential_regions(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, invoices, stores and revenue per invoice of every region."""
    by = list(by)
    regions = sales.where(F.col("region").isNotNull()).groupBy(*by, "region").agg(
        _revenue().alias("revenue"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("store_id").alias("stores"),
    )
    return regions.select(
        *by, "region", "revenue", "invoices", "stores",
        F.when(F.col("invoices") > 0, F.col("revenue") / F.col("invoices")).alias("rev_per_invoice"),
        F.lit(HIGH_POTENTIAL_REGION).alias("opportunity_type"),
    )


def top_regions(regions: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` regions with the highest revenue per invoice, ranked from 1."""
    order = [F.col("rev_per_invoice").desc_nulls_last(), F.col("region").asc()]
    top = regions.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "region", "rev_per_invoice")


VISIT_KEYS = ("store_id", "store_name", "region")


def visit_optimisation(sales: DataFrame, by: Sequence[str] = (), bench: DataFrame | None = None) -> DataFrame:
    """Stores visited less often than the median store; High when they also out-earn the median.

    ``bench`` may hold the scope's precomputed :func:`peer_benchmarks`.
    """
    by = list(by)
    stores = _visit_groups(sales, by)
    if bench is None:
        bench = exact_quantiles(
            long_values(stores, [("_mf", "avg_visit_freq", 0.5), ("_mr", "revenue", 0.5)], by),
            ["_mf", "_mr"], [0.5], by,
        )
    else:
        bench = bench.select(*by, F.col("median_visit_freq").alias("_mf"), F.col("median_store_revenue").alias("_mr"))
    f, r = F.col("avg_visit_freq"), F.col("revenue")
    out = attach(stores, bench, by).withColumns({
        "visit_gap": F.greatest(F.col("_mf") - f, F.lit(0.0)),
        "priority": F.when((f < F.col("_mf")) & (r > F.col("_mr")), F.lit(PRIORITY_HIGH))
        .otherwise(F.lit(PRIORITY_NORMAL)),
    })
    return out.select(*by, *VISIT_KEYS, "avg_visit_freq", "revenue", "visit_gap", "priority")


SALES_KEYS = ("salesperson_code", "salesperson_name", "region", "regional_manager")


def _people_rates(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    return sales.where(all_present(SALES_KEYS)).groupBy(*by, *SALES_KEYS).agg(
        _revenue().alias("revenue"),
        F.avg("call_minutes").alias("avg_call"),
        F.count_distinct("store_id").alias("stores"),
    ).withColumn(
        "rev_per_call_min",
        F.when(F.col("avg_call") == 0, F.lit(0.0)).otherwise(F.col("revenue") / F.col("avg_call")),
    )


def salesperson_productivity(
    sales: DataFrame, by: Sequence[str] = (), bench: DataFrame | None = None
) -> DataFrame:
    """Revenue per minute of average call for each salesperson, and the gap to the median.

    ``bench`` may hold the scope's precomputed :func:`peer_benchmarks`.
    """
    by = list(by)
    people = _people_rates(sales, by)
    md = (
        exact_median(people, "rev_per_call_min", by, "_md") if bench is None
        else bench.select(*by, F.col("median_rev_per_call_min").alias("_md"))
    )
    out = attach(people, md, by).withColumn(
        "productivity_gap", F.greatest(F.col("_md") - F.col("rev_per_call_min"), F.lit(0.0))
    )
    return out.select(*by, *SALES_KEYS, "revenue", "avg_call", "stores", "rev_per_call_min", "productivity_gap")


BENCHMARK_COLUMNS = (
    "median_cell_revenue", "p25_store_invoices", "revenue_per_invoice",
    "median_visit_freq", "median_store_revenue", "median_rev_per_call_min",
)


def _visit_groups(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    return sales.where(all_present(VISIT_KEYS)).groupBy(*by, *VISIT_KEYS).agg(
        F.avg("visit_frequency").alias("avg_visit_freq"), _revenue().alias("revenue")
    )


def _people(sales, by):
    return _people_rates(sales, by)


def peer_benchmarks(
    sales: DataFrame, by: Sequence[str] = (), thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """The medians and quartile the peer analyses compare against, one row per scope.

    All five quantiles, over four different group tables, are computed in one
    pass of the exact quantile over a long (name, value) table.
    """
    by = list(by)
    q25 = thresholds.service_quantile
    visits = _visit_groups(sales, by)
    long = (
        long_values(region_product_cells(sales, by), [("median_cell_revenue", "revenue", 0.5)], by)
        .unionByName(long_values(store_service(sales, by), [("p25_store_invoices", "invoices", q25)], by))
        .unionByName(long_values(visits, [("median_visit_freq", "avg_visit_freq", 0.5),
                                          ("median_store_revenue", "revenue", 0.5)], by))
        .unionByName(long_values(_people(sales, by), [("median_rev_per_call_min", "rev_per_call_min", 0.5)], by))
    )
    names = [c for c in BENCHMARK_COLUMNS if c != "revenue_per_invoice"]
    parts = [exact_quantiles(long, names, [0.5, q25], by), revenue_per_invoice(sales, by)]
    return combine(parts, by).select(*by, *[F.col(c).cast("double").alias(c) for c in BENCHMARK_COLUMNS])


def approx_peer_benchmarks(
    sales: DataFrame, by: Sequence[str] = (), thresholds: Thresholds = DEFAULT_THRESHOLDS,
    accuracy: int = 10000,
) -> DataFrame:
    """Peer benchmarks from mergeable quantile sketches, for inputs too large for exact ones.

    Each quantile's rank error is about ``1 / accuracy``; revenue per invoice
    uses a HyperLogLog++ invoice count with 0.5% relative standard deviation.
    """
    by = list(by)
    visits = _visit_groups(sales, by)
    rpi = F.sum("line_total").cast("double") / F.greatest(
        F.approx_count_distinct("invoice_no", 0.005), F.lit(1)
    )
    parts = [
        approx_quantile(region_product_cells(sales, by), "revenue", 0.5, by, "median_cell_revenue", accuracy),
        approx_quantile(store_service(sales, by), "invoices", thresholds.service_quantile, by,
                        "p25_store_invoices", accuracy),
        (sales.groupBy(*by).agg(rpi.alias("revenue_per_invoice")) if by
         else sales.agg(rpi.alias("revenue_per_invoice"))),
        approx_quantile(visits, "avg_visit_freq", 0.5, by, "median_visit_freq", accuracy),
        approx_quantile(visits, "revenue", 0.5, by, "median_store_revenue", accuracy),
        approx_quantile(_people(sales, by), "rev_per_call_min", 0.5, by, "median_rev_per_call_min", accuracy),
    ]
    return combine(parts, by).select(*by, *[F.col(c).cast("double").alias(c) for c in BENCHMARK_COLUMNS])


SUMMARY_COLUMNS = (
    "total_revenue_gap", "gap_regions", "gap_products", "total_uplift", "under_serviced_stores",
    "best_region", "best_rev_per_invoice", "high_priority_stores", "below_median_salespeople",
)


# Export headers that a peer table can't do without.
TABLE_NEEDS = {
    "revenue_growth": ("Region",),
    "high_potential_regions": ("Region",),
    "visit_optimisation": ("Visit Frequency",),
    "salesperson_productivity": ("Avg_Call_Duration",),
}


def scope_tables(
    sales: DataFrame,
    by: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    bench: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The five peer-analysis tables of a scope, by name.

    The benchmarks of all five come from one quantile pass
    (:func:`peer_benchmarks`). Callers that write the tables one by one should
    materialise that one-row-per-scope table first and pass it as ``bench``,
    so the pass runs once rather than once per table.
    """
    bench = peer_benchmarks(sales, by, thresholds) if bench is None else bench
    return {
        "revenue_growth": revenue_growth(sales, by, bench=bench),
        "under_serviced": under_serviced(sales, by, thresholds, bench=bench),
        "high_potential_regions": high_potential_regions(sales, by),
        "visit_optimisation": visit_optimisation(sales, by, bench=bench),
        "salesperson_productivity": salesperson_productivity(sales, by, bench=bench),
    }


def scope_summary_from(tables: dict[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Headline numbers of the five peer tables, one row per scope."""
    by = list(by)

    def agg(df: DataFrame, *cols):
        return df.groupBy(*by).agg(*cols) if by else df.agg(*cols)

    rg = agg(tables["revenue_growth"],
             F.sum("gap").alias("total_revenue_gap"),
             F.count_distinct("region").alias("gap_regions"),
             F.count_distinct("product").alias("gap_products"))
    us = agg(tables["under_serviced"],
             F.sum("est_uplift").alias("total_uplift"),
             F.count(F.lit(1)).alias("under_serviced_stores"))
    best = agg(tables["high_potential_regions"], F.min(F.struct(
        F.col("rev_per_invoice").isNull().alias("_null"),
        (-F.col("rev_per_invoice")).alias("_neg"),
        F.col("region"), F.col("rev_per_invoice"),
    )).alias("_b")).select(
        *by, F.col("_b.region").alias("best_region"), F.col("_b.rev_per_invoice").alias("best_rev_per_invoice")
    )
    vo = agg(tables["visit_optimisation"],
             F.count_if(F.col("priority") == F.lit(PRIORITY_HIGH)).alias("high_priority_stores"))
    sp = tables["salesperson_productivity"]
    md = exact_median(sp, "productivity_gap", by, "_mg")
    below = agg(attach(sp, md, by),
                F.count_if(F.col("productivity_gap") > F.col("_mg")).alias("below_median_salespeople"))
    out = combine([rg, us, best, vo, below], by)
    zero = {
        "total_revenue_gap": F.coalesce(F.col("total_revenue_gap"), F.lit(0.0)),
        "total_uplift": F.coalesce(F.col("total_uplift"), F.lit(0.0)),
    }
    for c in ("gap_regions", "gap_products", "under_serviced_stores", "high_priority_stores",
              "below_median_salespeople"):
        zero[c] = F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return out.withColumns(zero).select(*by, *SUMMARY_COLUMNS)


def scope_summary(
    sales: DataFrame, by: Sequence[str] = (), thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    return scope_summary_from(scope_tables(sales, by, thresholds), by)


def _top(df: DataFrame, n: int, order: list, cols: list[str]) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *cols)


def top_revenue_gaps(sales: DataFrame, n: int = 12) -> DataFrame:
    rg = revenue_growth(sales, keep_all=True)
    order = [F.col("gap").desc(), F.col("region").asc_nulls_last(), F.col("product").asc_nulls_last()]
    return _top(rg, n, order, ["region", "product", "gap"])


def top_under_serviced(sales: DataFrame, n: int = 10, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    us = under_serviced(sales, thresholds=thresholds, keep_all=True)
    order = [F.col("est_uplift").desc()] + [F.col(c).asc_nulls_last() for c in SERVICE_KEYS]
    return _top(us, n, order, [*SERVICE_KEYS, "est_uplift"])


def top_visit_gaps(sales: DataFrame, n: int = 12) -> DataFrame:
    vo = visit_optimisation(sales)
    order = [F.col("visit_gap").desc()] + [F.col(c).asc_nulls_last() for c in VISIT_KEYS]
    return _top(vo, n, order, [*VISIT_KEYS, "visit_gap", "priority"])


def top_productivity_gaps(sales: DataFrame, n: int = 12) -> DataFrame:
    sp = salesperson_productivity(sales)
    order = [F.col("productivity_gap").desc()] + [F.col(c).asc_nulls_last() for c in SALES_KEYS]
    return _top(sp, n, order, [*SALES_KEYS, "productivity_gap"])


# ------------------------------------------------------------- reference SQL
# DuckDB statements over a view named invoice_lines stating what the peer
# analyses return; medians are DuckDB's exact interpolated quantiles.

def _sql_common(t: Thresholds = DEFAULT_THRESHOLDS) -> str:
    return f"""sales AS ({CLEAN_INVOICE_LINES_SQL}),
cells AS (
  SELECT region, product, sum(line_total)::DOUBLE AS revenue, count(DISTINCT invoice_no)::BIGINT AS invoices
  FROM sales WHERE region IS NOT NULL GROUP BY region, product),
cell_median AS (SELECT median(revenue) AS m FROM cells),
growth AS (
  SELECT region, product, revenue, invoices, greatest(m - revenue, 0) AS gap, '{REVENUE_GROWTH}' AS opportunity_type
  FROM cells, cell_median),
stores AS (
  SELECT store_id, store_name, region, regional_manager,
         count(DISTINCT invoice_no)::BIGINT AS invoices, sum(line_total)::DOUBLE AS revenue
  FROM sales WHERE store_id IS NOT NULL AND store_name IS NOT NULL AND region IS NOT NULL
    AND regional_manager IS NOT NULL
  GROUP BY store_id, store_name, region, regional_manager),
store_quartile AS (SELECT quantile_cont(invoices, {t.service_quantile}) AS p FROM stores),
per_invoice AS (
  SELECT sum(line_total)::DOUBLE / greatest(count(DISTINCT invoice_no), 1) AS a FROM sales),
service AS (
  SELECT store_id, store_name, region, regional_manager, invoices, revenue,
         greatest(p - invoices, 0) AS gap_invoices, greatest(p - invoices, 0) * a AS est_uplift
  FROM stores, store_quartile, per_invoice),
regions AS (
  SELECT region, sum(line_total)::DOUBLE AS revenue, count(DISTINCT invoice_no)::BIGINT AS invoices,
         count(DISTINCT store_id)::BIGINT AS stores
  FROM sales WHERE region IS NOT NULL GROUP BY region),
region_rows AS (
  SELECT region, revenue, invoices, stores,
         CASE WHEN invoices > 0 THEN revenue / invoices END AS rev_per_invoice,
         '{HIGH_POTENTIAL_REGION}' AS opportunity_type
  FROM regions),
visit_groups AS (
  SELECT store_id, store_name, region, avg(visit_frequency) AS avg_visit_freq,
         sum(line_total)::DOUBLE AS revenue
  FROM sales WHERE store_id IS NOT NULL AND store_name IS NOT NULL AND region IS NOT NULL
  GROUP BY store_id, store_name, region),
visit_medians AS (SELECT median(avg_visit_freq) AS mf, median(revenue) AS mr FROM visit_groups),
visits AS (
  SELECT store_id, store_name, region, avg_visit_freq, revenue,
         greatest(mf - avg_visit_freq, 0) AS visit_gap,
         CASE WHEN avg_visit_freq < mf AND revenue > mr THEN '{PRIORITY_HIGH}' ELSE '{PRIORITY_NORMAL}' END AS priority
  FROM visit_groups, visit_medians),
people AS (
  SELECT salesperson_code, salesperson_name, region, regional_manager,
         sum(line_total)::DOUBLE AS revenue, avg(call_minutes) AS avg_call,
         count(DISTINCT store_id)::BIGINT AS stores
  FROM sales WHERE salesperson_code IS NOT NULL AND salesperson_name IS NOT NULL
    AND region IS NOT NULL AND regional_manager IS NOT NULL
  GROUP BY salesperson_code, salesperson_name, region, regional_manager),
people_rates AS (
  SELECT *, CASE WHEN avg_call = 0 THEN 0.0 ELSE revenue / avg_call END AS rev_per_call_min FROM people),
rate_median AS (SELECT median(rev_per_call_min) AS md FROM people_rates),
productivity AS (
  SELECT salesperson_code, salesperson_name, region, regional_manager, revenue, avg_call, stores,
         rev_per_call_min, greatest(md - rev_per_call_min, 0) AS productivity_gap
  FROM people_rates, rate_median)"""


def _sql(select: str) -> str:
    return f"WITH {_sql_common()}\n{select}"


# Region-product cells below the median cell.
REVENUE_GROWTH_SQL = _sql("SELECT * FROM growth WHERE gap > 0")
# Stores below the lower quartile of invoices, with the revenue the gap may bring.
UNDER_SERVICED_SQL = _sql("SELECT * FROM service WHERE gap_invoices > 0")
# Revenue, invoices, stores and revenue per invoice of every region.
HIGH_POTENTIAL_REGIONS_SQL = _sql("SELECT * FROM region_rows")
# The three regions with the highest revenue per invoice.
TOP_REGIONS_SQL = _sql(
    "SELECT rank::INTEGER AS rank, region, rev_per_invoice FROM ("
    "SELECT row_number() OVER (ORDER BY rev_per_invoice DESC NULLS LAST, region) AS rank, region, rev_per_invoice "
    "FROM region_rows) WHERE rank <= 3"
)
# Stores visited less than the median store.
VISIT_OPTIMISATION_SQL = _sql("SELECT * FROM visits")
# Revenue per call minute per salesperson and the gap to the median.
SALESPERSON_PRODUCTIVITY_SQL = _sql("SELECT * FROM productivity")
# The benchmarks of the five peer analyses in one row.
PEER_BENCHMARKS_SQL = _sql(
    "SELECT (SELECT m FROM cell_median) AS median_cell_revenue, (SELECT p FROM store_quartile)::DOUBLE AS "
    "p25_store_invoices, (SELECT a FROM per_invoice) AS revenue_per_invoice, (SELECT mf FROM visit_medians) AS "
    "median_visit_freq, (SELECT mr FROM visit_medians) AS median_store_revenue, (SELECT md FROM rate_median) AS "
    "median_rev_per_call_min"
)
# Headline numbers of the five peer analyses.
SCOPE_SUMMARY_SQL = _sql(
    "SELECT (SELECT COALESCE(sum(gap), 0.0) FROM growth WHERE gap > 0) AS total_revenue_gap, "
    "(SELECT count(DISTINCT region) FROM growth WHERE gap > 0)::BIGINT AS gap_regions, "
    "(SELECT count(DISTINCT product) FROM growth WHERE gap > 0)::BIGINT AS gap_products, "
    "(SELECT COALESCE(sum(est_uplift), 0.0) FROM service WHERE gap_invoices > 0) AS total_uplift, "
    "(SELECT count(*) FROM service WHERE gap_invoices > 0)::BIGINT AS under_serviced_stores, "
    "(SELECT region FROM region_rows ORDER BY rev_per_invoice DESC NULLS LAST, region LIMIT 1) AS best_region, "
    "(SELECT rev_per_invoice FROM region_rows ORDER BY rev_per_invoice DESC NULLS LAST, region LIMIT 1) "
    "AS best_rev_per_invoice, "
    "(SELECT count(*) FROM visits WHERE priority = 'High')::BIGINT AS high_priority_stores, "
    "(SELECT count(*) FROM productivity WHERE productivity_gap > "
    "(SELECT median(productivity_gap) FROM productivity))::BIGINT AS below_median_salespeople"
)
# The twelve largest revenue gaps, zero gaps included.
TOP_REVENUE_GAPS_SQL = _sql(
    "SELECT rank::INTEGER AS rank, region, product, gap FROM (SELECT row_number() OVER "
    "(ORDER BY gap DESC, region NULLS LAST, product NULLS LAST) AS rank, * FROM growth) WHERE rank <= 12"
)
# The ten largest estimated uplifts, zero gaps included.
TOP_UNDER_SERVICED_SQL = _sql(
    "SELECT rank::INTEGER AS rank, store_id, store_name, region, regional_manager, est_uplift FROM ("
    "SELECT row_number() OVER (ORDER BY est_uplift DESC, store_id NULLS LAST, store_name NULLS LAST, "
    "region NULLS LAST, regional_manager NULLS LAST) AS rank, * FROM service) WHERE rank <= 10"
)
# The twelve largest visit gaps.
TOP_VISIT_GAPS_SQL = _sql(
    "SELECT rank::INTEGER AS rank, store_id, store_name, region, visit_gap, priority FROM ("
    "SELECT row_number() OVER (ORDER BY visit_gap DESC, store_id NULLS LAST, store_name NULLS LAST, "
    "region NULLS LAST) AS rank, * FROM visits) WHERE rank <= 12"
)
# The twelve largest productivity gaps.
TOP_PRODUCTIVITY_GAPS_SQL = _sql(
    "SELECT rank::INTEGER AS rank, salesperson_code, salesperson_name, region, regional_manager, "
    "productivity_gap FROM (SELECT row_number() OVER (ORDER BY productivity_gap DESC, salesperson_code NULLS LAST, "
    "salesperson_name NULLS LAST, region NULLS LAST, regional_manager NULLS LAST) AS rank, * FROM productivity) "
    "WHERE rank <= 12"
)
