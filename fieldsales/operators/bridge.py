"""Why a product's revenue changed: stores, range, volume or price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.config import GRAINS
from fieldsales.operators.harmonise import HARMONISED_SALES_SQL
from fieldsales.operators.periods import grain_label, in_periods, latest_periods
from fieldsales.schema import TOTAL_MONEY

PARTS = ("lost_stores", "dropped", "new_stores", "added", "volume", "price", "other")


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """The change in each product's revenue between the latest two months, quarters and years, in seven parts.

    A store that no longer buys the product counts as lost if it buys nothing at all
    any more, else as having dropped it; new stores and added products likewise. Where
    a store buys it in both periods, the change splits into volume, at the earlier
    price, and price. It is ``other`` where returns leave no quantity to work out a
    price from. The parts add up to the change. A grain with one period gives no rows.

    Lines are added up by store and product first, so neither a large store nor a
    popular product is gathered in one task.
    """
    latest = {p.period_type: p for p in latest_periods(sales).where("previous_period is not null").collect()}
    compared = [(kind, label) for kind, p in latest.items() for label in (p.previous_period, p.current_period)]
    # Stands in for a grain with one period: no line has this label.
    labels = {g: (latest[g.period_type][1:] if g.period_type in latest else ("", "")) for g in GRAINS}
    sides = F.array_compact(F.array(*[
        F.when(grain_label(g).isin(before, after), F.struct(
            F.lit(g.period_type).alias("period_type"), F.lit(before).alias("prev_period"), F.lit(after).alias("curr_period"),
            (grain_label(g) == after).alias("is_cur"),
        )) for g, (before, after) in labels.items()
    ]))
    periods = ["period_type", "prev_period", "curr_period"]
    lines = sales.where(in_periods(compared)).select("store_id", "product", "qty", "line_total", F.inline(sides))

    cur, total = F.col("is_cur"), lambda side, c: F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0))
    cells = lines.groupBy(*periods, "store_id", "product").agg(
        total(~cur, "line_total").alias("r0"), total(cur, "line_total").alias("r1"),
        total(~cur, "qty").alias("q0"), total(cur, "qty").alias("q1"),
        F.max(~cur).alias("before"), F.max(cur).alias("after"),
    )
    # A store has at most one row for each product of the catalogue here.
    store = Window.partitionBy(*periods, "store_id")
    cells = cells.withColumns({"store_before": F.max("before").over(store), "store_after": F.max("after").over(store)})

    r0, r1 = F.col("r0").cast("double"), F.col("r1").cast("double")
    both = F.col("before") & F.col("after")
    priced = both & (F.col("q0") > 0) & (F.col("q1") > 0)
    at_old_price = F.col("q1") * r0 / F.when(priced, F.col("q0"))
    parts = {
        "lost_stores": (~F.col("after") & ~F.col("store_after"), -r0),
        "dropped": (~F.col("after") & F.col("store_after"), -r0),
        "new_stores": (~F.col("before") & ~F.col("store_before"), r1),
        "added": (~F.col("before") & F.col("store_before"), r1),
        "volume": (priced, at_old_price - r0),
        "price": (priced, r1 - at_old_price),
        "other": (both & ~priced, r1 - r0),
    }
    return cells.groupBy(*periods, "product").agg(
        F.sum("r0").cast(TOTAL_MONEY).alias("prev_revenue"), F.sum("r1").cast(TOTAL_MONEY).alias("curr_revenue"),
        *[F.sum(F.when(test, value).otherwise(0.0)).alias(name) for name, (test, value) in parts.items()],
    )


# The same parts, from one full join of each store's products in the two periods (DuckDB, over invoice_lines).
REVENUE_BRIDGE_SQL = f"""WITH harmonised AS MATERIALIZED ({HARMONISED_SALES_SQL}),
grains AS (
  SELECT 'Monthly' AS period_type, month AS period, store_id, product, qty, line_total FROM harmonised
  UNION ALL SELECT 'Quarterly', quarter, store_id, product, qty, line_total FROM harmonised
  UNION ALL SELECT 'Yearly', CAST(year AS VARCHAR), store_id, product, qty, line_total FROM harmonised),
places AS (
  SELECT period_type, period, row_number() OVER (PARTITION BY period_type ORDER BY period DESC) AS place
  FROM (SELECT DISTINCT period_type, period FROM grains)),
pairs AS (
  SELECT p.period_type, p.period AS prev_period, c.period AS curr_period
  FROM places p JOIN places c ON p.period_type = c.period_type AND p.place = 2 AND c.place = 1),
cells AS (SELECT period_type, period, store_id, product, sum(line_total) AS r, sum(qty) AS q FROM grains GROUP BY ALL),
stores AS (SELECT DISTINCT period_type, period, store_id FROM grains),
earlier AS (SELECT c.* FROM cells c JOIN pairs p ON c.period_type = p.period_type AND c.period = p.prev_period),
later AS (SELECT c.* FROM cells c JOIN pairs p ON c.period_type = p.period_type AND c.period = p.curr_period),
changes AS (
  SELECT period_type, store_id, product, e.r AS r0, l.r AS r1, e.q AS q0, l.q AS q1, e.r IS NOT NULL AND l.r IS NOT NULL AS both_sides,
         COALESCE(e.q > 0 AND l.q > 0, false) AS priced
  FROM earlier e FULL JOIN later l USING (period_type, store_id, product)),
marked AS (
  SELECT c.*, p.prev_period, p.curr_period,
         EXISTS (FROM stores s WHERE s.period_type = p.period_type AND s.period = p.prev_period AND s.store_id = c.store_id) AS was_buying,
         EXISTS (FROM stores s WHERE s.period_type = p.period_type AND s.period = p.curr_period AND s.store_id = c.store_id) AS is_buying
  FROM changes c JOIN pairs p USING (period_type))
SELECT period_type, prev_period, curr_period, product,
       COALESCE(sum(r0), 0)::DECIMAL(38,2) AS prev_revenue, COALESCE(sum(r1), 0)::DECIMAL(38,2) AS curr_revenue,
       COALESCE(sum(-r0) FILTER (r1 IS NULL AND NOT is_buying), 0)::DOUBLE AS lost_stores,
       COALESCE(sum(-r0) FILTER (r1 IS NULL AND is_buying), 0)::DOUBLE AS dropped,
       COALESCE(sum(r1) FILTER (r0 IS NULL AND NOT was_buying), 0)::DOUBLE AS new_stores,
       COALESCE(sum(r1) FILTER (r0 IS NULL AND was_buying), 0)::DOUBLE AS added,
       COALESCE(sum((q1 - q0) * r0::DOUBLE / q0) FILTER (priced), 0) AS volume,
       COALESCE(sum(r1::DOUBLE - q1 * r0::DOUBLE / q0) FILTER (priced), 0) AS price,
       COALESCE(sum(r1 - r0) FILTER (both_sides AND NOT priced), 0)::DOUBLE AS other
FROM marked GROUP BY ALL"""
