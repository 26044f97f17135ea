"""Cross-sell opportunities: products a busy store never buys, and products it
often buys together.

Baskets are the distinct products of one store's invoice. Pairs inside a basket
are enumerated from its sorted product array, so no self-join of lines is
needed; a basket holds at most one entry per catalogue product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsales.config import (
    BUNDLE, CROSS_SELLING, DEFAULT_THRESHOLDS, MISSING_PRODUCT, NOT_APPLICABLE, OPPORTUNITY,
    PRIORITY_HIGH, Thresholds,
)
from fieldsales.functions.parsing import calendar_columns
from fieldsales.functions.scoped import attach, spread
from fieldsales.functions.text import money, sentence
from fieldsales.operators.cleaning import CLEAN_INVOICE_LINES_SQL
from fieldsales.schema import FINDINGS_COLUMNS, STORE_ATTRIBUTES


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(f"_v_{c}")]


def first_line_order() -> Column:
    """Sort key of a store's lines: sale date, invoice, then attributes, nulls last.

    The minimum of this struct over a store's lines is its earliest line; the
    attribute values are read back from the ``_v_<column>`` fields.
    """
    return F.struct(
        F.col("sale_date"), *_nulls_last("invoice_no"),
        *[x for c in STORE_ATTRIBUTES for x in _nulls_last(c)],
    )


def store_profiles(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per store: attributes from its earliest line, first sale date, invoices, lines.

    The earliest line is the least by sale date, invoice number, then the
    attributes, nulls last — an arg-min over a struct, merged map-side.
    """
    by = list(by)
    agg = sales.groupBy(*by, "store_id").agg(
        F.min(first_line_order()).alias("f"),
        F.min("sale_date").alias("first_sale_date"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
    )
    return agg.select(
        *by, "store_id", *[F.col(f"f._v_{c}").alias(c) for c in STORE_ATTRIBUTES],
        "first_sale_date", "invoices", "lines",
    )


def last_month_sold() -> Column:
    """The latest month label, from the latest date: Spark sorts all lines to find the greatest text of each group."""
    return calendar_columns(F.max("sale_date"))["month"]


def latest_month(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    by = list(by)
    agg = last_month_sold().alias("latest_month")
    return sales.groupBy(*by).agg(agg) if by else sales.agg(agg)


def product_stats(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per product: lines, mean line value, stores, last month sold, sold in the latest month."""
    by = list(by)
    per_product = sales.groupBy(*by, "product").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_total").alias("_total"),
        F.count_distinct("store_id").alias("stores"),
        last_month_sold().alias("last_month"),
    )
    out = attach(per_product, latest_month(sales, by), by)
    return out.select(
        *by, "product", "lines",
        (F.col("_total").cast("double") / F.col("lines")).alias("mean_line_value"),
        "stores", "last_month",
        F.coalesce(F.col("last_month") == F.col("latest_month"), F.lit(False)).alias("sold_in_latest_month"),
    )


def store_invoices(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null invoice numbers per store."""
    return sales.groupBy(*by, "store_id").agg(F.count_distinct("invoice_no").alias("store_invoices"))


def _pairs(items: Column) -> Column:
    """All (a, b) with a before b in a sorted, distinct array."""
    return F.flatten(F.transform(
        items,
        lambda a, i: F.transform(
            F.slice(items, i + 2, F.greatest(F.size(items) - i - 1, F.lit(0))),
            lambda b: F.struct(a.alias("product_a"), b.alias("product_b")),
        ),
    ))


def basket_pair_counts(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per store and product pair a < b: invoices containing both, and the store's invoices.

    Counting happens with partial aggregation before the shuffle, so a store
    holding a large share of all lines does not overload one task.
    """
    by = list(by)
    baskets = (
        sales.where(F.col("invoice_no").isNotNull())
        .groupBy(*by, "store_id", "invoice_no")
        .agg(F.sort_array(F.collect_set("product")).alias("items"))
    )
    n = baskets.groupBy(*by, "store_id").agg(F.count(F.lit(1)).alias("store_invoices"))
    pairs = (
        baskets.select(*by, "store_id", F.explode(_pairs(F.col("items"))).alias("p"))
        .groupBy(*by, "store_id", "p.product_a", "p.product_b")
        .agg(F.count(F.lit(1)).alias("pair_invoices"))
    )
    return pairs.join(n, [*by, "store_id"]).select(
        *by, "store_id", "product_a", "product_b", "pair_invoices", "store_invoices"
    )


def frequent_pair_counts(sales: DataFrame, by: Sequence[str], thresholds: Thresholds) -> DataFrame:
    """The pair counts of :func:`basket_pair_counts` that pass the thresholds on counts and share.

    A pair is on no more invoices than either of its products. Products that are on
    too few of a store's invoices are therefore left out before pairs are built.
    """
    t, store = thresholds, [*by, "store_id"]
    enough = lambda count: (count >= t.min_pair_invoices) & (count >= F.lit(t.min_pair_share) * F.col("store_invoices"))
    bought = sales.where(F.col("invoice_no").isNotNull()).select(*store, "invoice_no", "product").distinct()
    busy = store_invoices(sales, by).where(F.col("store_invoices") >= t.min_store_invoices)
    often = bought.groupBy(*store, "product").agg(F.count(F.lit(1)).alias("product_invoices")).join(busy, store)
    baskets = (
        bought.join(often.where(enough(F.col("product_invoices"))), [*store, "product"])
        .groupBy(*store, "store_invoices", "invoice_no")
        .agg(F.sort_array(F.collect_set("product")).alias("items"))
    )
    return (
        baskets.select(*store, "store_invoices", F.explode(_pairs(F.col("items"))).alias("p"))
        .groupBy(*store, "store_invoices", "p.product_a", "p.product_b")
        .agg(F.count(F.lit(1)).alias("pair_invoices"))
        .where(enough(F.col("pair_invoices")))
    )


def _constants(reason: str, curr_period: Column) -> dict[str, Column]:
    return {
        "reason_type": F.lit(reason),
        "period_type": F.lit(NOT_APPLICABLE),
        "observation_type": F.lit(OPPORTUNITY),
        "prev_period": F.lit(NOT_APPLICABLE),
        "curr_period": curr_period,
        "prev_sales": F.lit(0.0),
        "curr_sales": F.lit(0.0),
        "pct_change": F.lit(0.0),
        "analysis_type": F.lit(CROSS_SELLING),
        "priority": F.lit(PRIORITY_HIGH),
    }


def missing_products(
    sales: DataFrame,
    by: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Valuable, widely stocked products that a busy store has never bought.

    Each eligible store meets the list of its scope's eligible products and keeps
    those that are not in the list of what it bought. The catalogue bounds both
    lists, and no pair of store and product is ever shuffled.
    """
    by = list(by)
    t = thresholds
    profiles = store_profiles(sales, by) if profiles is None else profiles
    stores = profiles.where(F.col("invoices") >= t.min_store_invoices).select(
        *by, "store_id", *STORE_ATTRIBUTES, F.col("invoices").alias("n")
    )
    products = product_stats(sales, by).where(
        F.col("sold_in_latest_month")
        & (F.col("stores") >= t.min_product_stores)
        & (F.col("mean_line_value") >= t.min_product_mean)
    ).select(*by, "product", F.col("stores").alias("product_stores"),
             F.col("mean_line_value").alias("m"), F.col("last_month").alias("latest_month"))
    bought = sales.select(*by, "store_id", "product").distinct().groupBy(*by, "store_id").agg(
        F.collect_list("product").alias("_bought")
    )
    offered = F.collect_list(F.struct("product", "product_stores", "m", "latest_month")).alias("_offered")
    offers = products.groupBy(*by).agg(offered) if by else products.agg(offered)
    missing = F.filter("_offered", lambda p: ~F.array_contains(F.col("_bought"), p["product"]))
    ranges = spread(stores.join(bought.hint("merge"), [*by, "store_id"]), *by, "store_id")
    candidates = attach(ranges, offers, by).select(*stores.columns, F.inline(missing))
    impact = F.bround(F.col("m") * F.col("n") * F.lit(t.missing_product_adoption), 0)
    out = candidates.withColumns({
        **_constants(MISSING_PRODUCT, F.col("latest_month")),
        "impact": impact,
        "reason_description": sentence(
            F.col("product"), " sells in ", F.col("product_stores"),
            " stores at an average of ", money(F.bround(F.col("m"), 0)),
            " per line but this store has never bought it; estimated uplift ", money(impact), ".",
        ),
    })
    return out.select(*by, *FINDINGS_COLUMNS)


def bundle_opportunities(
    sales: DataFrame,
    by: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Pairs a store often buys together, scored by the uplift of bundling them on
    its other invoices. Each passing pair yields one row per member, with its partner."""
    by = list(by)
    t = thresholds
    profiles = store_profiles(sales, by) if profiles is None else profiles
    means = product_stats(sales, by).select(*by, "product", F.col("mean_line_value").alias("m"))
    k, n = F.col("pair_invoices"), F.col("store_invoices")
    pairs = frequent_pair_counts(sales, by, t)
    ma = means.select(*by, F.col("product").alias("product_a"), F.col("m").alias("m_a"))
    mb = means.select(*by, F.col("product").alias("product_b"), F.col("m").alias("m_b"))
    scored = (
        pairs.join(ma, [*by, "product_a"]).join(mb, [*by, "product_b"])
        .withColumn("impact", F.bround((F.col("m_a") + F.col("m_b")) * (n - k) * F.lit(t.bundle_conversion), 0))
        .where(F.col("impact") >= t.min_bundle_impact)
    )
    halves = scored.select(
        *by, "store_id", "pair_invoices", "store_invoices", "impact",
        F.explode(F.array(
            F.struct(F.col("product_a").alias("product"), F.col("product_b").alias("partner")),
            F.struct(F.col("product_b").alias("product"), F.col("product_a").alias("partner")),
        )).alias("h"),
    ).select(*by, "store_id", "h.product", "h.partner", "pair_invoices", "store_invoices", "impact")
    attrs = profiles.select(*by, "store_id", *STORE_ATTRIBUTES)
    share = F.format_number(F.bround(k.cast("double") / n * 100, 1), 1)
    out = halves.join(attrs, [*by, "store_id"], "left").withColumns({
        **_constants(BUNDLE, F.lit(NOT_APPLICABLE)),
        "reason_description": sentence(
            F.col("product"), " and ", F.col("partner"), " are bought together on ", k, " of ", n,
            " invoices (", share, "%); bundling them on the rest could add ", money(F.col("impact")), ".",
        ),
    })
    return out.select(*by, *FINDINGS_COLUMNS, "partner", "pair_invoices", "store_invoices")


def cross_sell_findings(
    sales: DataFrame, by: Sequence[str] = (), thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Missing products and bundles, keeping the highest-impact row per store, product and reason.

    A missing product has one row by itself; only bundles can repeat.
    """
    by = list(by)
    profiles = store_profiles(sales, by)
    keys = ("store_id", "product", "reason_type")
    rest = [c for c in FINDINGS_COLUMNS if c not in keys and c != "impact"]
    best = bundle_opportunities(sales, by, thresholds, profiles).groupBy(*by, *keys).agg(
        F.max(F.struct(F.col("impact"), *[F.col(c) for c in rest])).alias("b")
    )
    bundles = best.select(*by, *[F.col(c) if c in keys else F.col(f"b.{c}").alias(c) for c in FINDINGS_COLUMNS])
    return missing_products(sales, by, thresholds, profiles).unionByName(bundles)


# ------------------------------------------------------------- reference SQL
# DuckDB statements over a view named invoice_lines that state what the
# cross-sell queries return, by brute force (self-joins, window ranking).

def sql_profiles() -> str:
    """CTEs first_lines and profiles (one row per store) over a cleaned ``sales`` CTE."""
    attrs_order = ", ".join(f"{c} NULLS LAST" for c in STORE_ATTRIBUTES)
    attrs = ", ".join(STORE_ATTRIBUTES)
    return f"""first_lines AS (
  SELECT store_id, {attrs},
         row_number() OVER (PARTITION BY store_id ORDER BY sale_date, invoice_no NULLS LAST, {attrs_order}) AS rn
  FROM sales),
profiles AS (
  SELECT f.store_id, {", ".join("f." + c for c in STORE_ATTRIBUTES)}, a.first_sale_date, a.invoices, a.lines
  FROM first_lines f JOIN (
    SELECT store_id, min(sale_date) AS first_sale_date,
           count(DISTINCT invoice_no)::BIGINT AS invoices, count(*)::BIGINT AS lines
    FROM sales GROUP BY store_id) a USING (store_id)
  WHERE f.rn = 1)"""


def _sql_common(t: Thresholds = DEFAULT_THRESHOLDS, with_sales: bool = True) -> str:
    """CTEs of the cross-sell statements; ``with_sales`` adds the cleaned sales CTE."""
    sales_cte = f"sales AS ({CLEAN_INVOICE_LINES_SQL}),\n" if with_sales else ""
    return sales_cte + sql_profiles() + f""",
latest_sale_month AS (SELECT max(month) AS latest_month FROM sales),
stats AS (
  SELECT product, count(*)::BIGINT AS lines, sum(line_total)::DOUBLE / count(*) AS mean_line_value,
         count(DISTINCT store_id)::BIGINT AS stores, max(month) AS last_month,
         COALESCE(max(month) = (SELECT latest_month FROM latest_sale_month), false) AS sold_in_latest_month
  FROM sales GROUP BY product),
items AS (SELECT DISTINCT store_id, invoice_no, product FROM sales WHERE invoice_no IS NOT NULL),
store_n AS (SELECT store_id, count(DISTINCT invoice_no)::BIGINT AS store_invoices FROM items GROUP BY store_id),
pair_counts AS (
  SELECT a.store_id, a.product AS product_a, b.product AS product_b, count(*)::BIGINT AS pair_invoices
  FROM items a JOIN items b ON a.store_id = b.store_id AND a.invoice_no = b.invoice_no AND a.product < b.product
  GROUP BY a.store_id, a.product, b.product),
store_pairs AS (SELECT p.*, n.store_invoices FROM pair_counts p JOIN store_n n USING (store_id)),
missing AS (
  SELECT s.store_id, {", ".join("s." + c for c in STORE_ATTRIBUTES)}, p.product, p.stores AS product_stores,
         p.mean_line_value AS m, s.invoices AS n, p.last_month AS latest_month,
         round_even(p.mean_line_value * s.invoices * {t.missing_product_adoption}, 0) AS impact
  FROM profiles s, stats p
  WHERE s.invoices >= {t.min_store_invoices} AND p.sold_in_latest_month
    AND p.stores >= {t.min_product_stores} AND p.mean_line_value >= {t.min_product_mean}
    AND NOT EXISTS (SELECT 1 FROM sales x WHERE x.store_id = s.store_id AND x.product = p.product)),
missing_findings AS (
  SELECT store_id, store_name, region, regional_manager, salesperson_name, product,
         '{MISSING_PRODUCT}' AS reason_type, '{NOT_APPLICABLE}' AS period_type, '{OPPORTUNITY}' AS observation_type,
         '{NOT_APPLICABLE}' AS prev_period, latest_month AS curr_period,
         0.0::DOUBLE AS prev_sales, 0.0::DOUBLE AS curr_sales, 0.0::DOUBLE AS pct_change, impact,
         '{CROSS_SELLING}' AS analysis_type,
         product || ' sells in ' || product_stores || ' stores at an average of '
           || format('{{:,.0f}}', round_even(m, 0)) || ' per line but this store has never bought it; estimated uplift '
           || format('{{:,.0f}}', impact) || '.' AS reason_description,
         '{PRIORITY_HIGH}' AS priority, store_latitude, store_longitude, salesperson_code
  FROM missing),
scored AS (
  SELECT p.*, round_even((ma.mean_line_value + mb.mean_line_value) * (p.store_invoices - p.pair_invoices)
                         * {t.bundle_conversion}, 0) AS impact
  FROM store_pairs p
  JOIN stats ma ON ma.product = p.product_a
  JOIN stats mb ON mb.product = p.product_b
  WHERE p.store_invoices >= {t.min_store_invoices} AND p.pair_invoices >= {t.min_pair_invoices}
    AND p.pair_invoices >= {t.min_pair_share} * p.store_invoices),
halves AS (
  SELECT store_id, product_a AS product, product_b AS partner, pair_invoices, store_invoices, impact
  FROM scored WHERE impact >= {t.min_bundle_impact}
  UNION ALL
  SELECT store_id, product_b, product_a, pair_invoices, store_invoices, impact
  FROM scored WHERE impact >= {t.min_bundle_impact}),
bundle_rows AS (
  SELECT h.store_id, {", ".join("pr." + c for c in STORE_ATTRIBUTES)}, h.product, h.partner,
         h.pair_invoices, h.store_invoices, h.impact
  FROM halves h LEFT JOIN profiles pr USING (store_id)),
bundle_findings AS (
  SELECT store_id, store_name, region, regional_manager, salesperson_name, product,
         '{BUNDLE}' AS reason_type, '{NOT_APPLICABLE}' AS period_type, '{OPPORTUNITY}' AS observation_type,
         '{NOT_APPLICABLE}' AS prev_period, '{NOT_APPLICABLE}' AS curr_period,
         0.0::DOUBLE AS prev_sales, 0.0::DOUBLE AS curr_sales, 0.0::DOUBLE AS pct_change, impact,
         '{CROSS_SELLING}' AS analysis_type,
         product || ' and ' || partner || ' are bought together on ' || pair_invoices || ' of '
           || store_invoices || ' invoices (' || format('{{:,.1f}}', round_even(pair_invoices::DOUBLE / store_invoices * 100, 1))
           || '%); bundling them on the rest could add ' || format('{{:,.0f}}', impact) || '.' AS reason_description,
         '{PRIORITY_HIGH}' AS priority, store_latitude, store_longitude, salesperson_code,
         partner, pair_invoices, store_invoices
  FROM bundle_rows),
cross_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, product, reason_type
                               ORDER BY impact DESC, reason_description DESC) AS rn
  FROM (SELECT {", ".join(FINDINGS_COLUMNS)} FROM missing_findings
        UNION ALL SELECT {", ".join(FINDINGS_COLUMNS)} FROM bundle_findings)),
cross_findings AS (SELECT {", ".join(FINDINGS_COLUMNS)} FROM cross_ranked WHERE rn = 1)"""


def _sql(select: str) -> str:
    return f"WITH {_sql_common()}\n{select}"


# One profile per store from its earliest line.
STORE_PROFILES_SQL = _sql("SELECT * FROM profiles")
# Mean line value, reach and latest-month sales per product.
PRODUCT_STATS_SQL = _sql("SELECT * FROM stats")
# Invoices containing each product pair per store.
BASKET_PAIR_COUNTS_SQL = _sql("SELECT store_id, product_a, product_b, pair_invoices, store_invoices FROM store_pairs")
# Valuable, widely stocked products a busy store never bought.
MISSING_PRODUCTS_SQL = _sql("SELECT * FROM missing_findings")
# Pairs bought together often enough, one row per member.
BUNDLE_OPPORTUNITIES_SQL = _sql("SELECT * FROM bundle_findings")
# Missing products and bundles, best row per store, product and reason.
CROSS_SELL_FINDINGS_SQL = _sql("SELECT * FROM cross_findings")
