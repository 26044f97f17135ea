"""Products that a store is likely to take up, judged by what stores with a similar range buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.config import DEFAULT_THRESHOLDS, Thresholds
from fieldsales.functions.scoped import attach, spread
from fieldsales.operators.cross_sell import latest_month, store_invoices
from fieldsales.operators.harmonise import HARMONISED_SALES_SQL


def product_likeness(bought: DataFrame, buyers: DataFrame, candidates: DataFrame) -> DataFrame:
    """How alike each candidate ``product`` and each ``other`` product are: the cosine of the sets of stores buying them.

    ``bought`` has one row per store and product. Pairs are counted before the
    shuffle, so what moves is bounded by the catalogue, not by the stores.
    """
    others = bought.withColumnRenamed("product", "other")
    together = (
        bought.join(candidates.select("product"), "product", "left_semi").join(others, "store_id").where("product <> other")
        .groupBy("product", "other").agg(F.count(F.lit(1)).alias("both"))
    )
    counts = together.join(buyers, "product").join(buyers.select(F.col("product").alias("other"), F.col("buyers").alias("other_buyers")), "other")
    return counts.select("product", "other", (F.col("both") / F.sqrt(F.col("buyers").cast("double") * F.col("other_buyers"))).alias("likeness"))


def recommended_products(sales: DataFrame, n: int = 10, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The ``n`` products that each busy store doesn't buy and that are most like those it buys.

    A product's score is its summed likeness to the store's products. Only products
    that sold in the latest month and that enough stores buy are recommended. Scores
    are rounded to six places; equal ones are ranked by product.
    """
    bought = sales.select("store_id", "product").distinct()
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    current = attach(sales.select("product", "month").distinct(), latest_month(sales), []).where("month = latest_month")
    candidates = buyers.where(F.col("buyers") >= thresholds.min_product_stores).join(current, "product", "left_semi")
    # One row for each product, with what it speaks for. The catalogue bounds this table.
    # Numbers in place of names keep it small enough to be broadcast, and sort as the names do.
    numbered = candidates.select("product", F.row_number().over(Window.orderBy("product")).alias("candidate"))
    speaks_for = product_likeness(bought, buyers, candidates).join(numbered, "product").groupBy(F.col("other").alias("product")).agg(
        F.collect_list(F.struct("candidate", "likeness")).alias("likes")
    )
    busy = store_invoices(sales).where(F.col("store_invoices") >= thresholds.min_store_invoices)
    ranges = bought.join(busy, "store_id", "left_semi")
    scores = (
        attach(spread(ranges, "store_id"), speaks_for, ["product"]).select("store_id", F.inline("likes"))
        .groupBy("store_id", "candidate").agg(F.round(F.sum("likeness"), 6).alias("score")).join(numbered, "candidate").drop("candidate")
    )
    best = Window.partitionBy("store_id").orderBy(F.desc("score"), "product")
    ranked = scores.join(bought, ["store_id", "product"], "left_anti").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= n).join(buyers, "product").select("store_id", "rank", "product", "score", "buyers")


# The same recommendations, from all pairs of products at once (DuckDB, over invoice_lines).
RECOMMENDED_PRODUCTS_SQL = f"""WITH harmonised AS MATERIALIZED ({HARMONISED_SALES_SQL}),
bought AS MATERIALIZED (SELECT DISTINCT store_id, product FROM harmonised),
buyers AS (SELECT product, count(*) AS buyers FROM bought GROUP BY product),
likeness AS MATERIALIZED (
  SELECT a.product AS p, b.product AS q, count(*) / sqrt(any_value(x.buyers)::DOUBLE * any_value(y.buyers)) AS likeness
  FROM bought a JOIN bought b ON a.store_id = b.store_id AND a.product <> b.product
  JOIN buyers x ON x.product = a.product JOIN buyers y ON y.product = b.product GROUP BY p, q),
busy AS (SELECT store_id FROM harmonised GROUP BY store_id HAVING count(DISTINCT invoice_no) >= {DEFAULT_THRESHOLDS.min_store_invoices}),
candidates AS (
  SELECT product, buyers FROM buyers WHERE buyers >= {DEFAULT_THRESHOLDS.min_product_stores}
  AND product IN (SELECT product FROM harmonised WHERE month = (SELECT max(month) FROM harmonised))),
scores AS (
  SELECT s.store_id, c.product, round(sum(l.likeness), 6) AS score, any_value(c.buyers) AS buyers
  FROM busy s JOIN bought o ON o.store_id = s.store_id JOIN likeness l ON l.q = o.product JOIN candidates c ON c.product = l.p
  WHERE NOT EXISTS (FROM bought x WHERE x.store_id = s.store_id AND x.product = c.product)
  GROUP BY s.store_id, c.product)
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY score DESC, product)::INTEGER AS rank, product, score, buyers
FROM scores QUALIFY rank <= 10"""
