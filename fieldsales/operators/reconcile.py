"""Invoices whose lines don't add up to the total that is printed on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.config import RAW_COLUMNS
from fieldsales.functions import parsing as P
from fieldsales.operators.cleaning import sql_date, sql_number, sql_present, sql_strip
from fieldsales.schema import TOTAL_MONEY

INVOICE = ("store_id", "invoice_no")
AMOUNTS = ("analysed_revenue", "repeated_revenue", "dropped_revenue")


def invoice_reconciliation(raw: DataFrame) -> DataFrame:
    """Invoices whose analysed revenue differs from their stated total, and what explains it.

    An invoice is a store and an invoice number, without white space around them.
    Its stated total is the one that most of its different lines carry (on a tie,
    the greatest). Analyses count repeated lines again and leave out lines that
    cleaning drops; ``unexplained`` is what is left of the difference without both.
    ``unreadable_lines`` have no line total that is a number.

    Repeated lines are first folded into one with a count, and lines are added up
    by stated total before invoices are compared, so no invoice is gathered whole.
    """
    kept = P.parse_sale_date("invoice_date").isNotNull() & ~P.is_missing("store_id") & ~P.is_missing("product")
    amount = F.coalesce(P.parse_money("line_total"), F.lit(0))
    lines = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).select(
        *[P.present(P.strip(c)).alias(c) for c in INVOICE], P.parse_money("invoice_total").alias("stated_total"),
        F.when(kept, amount * F.col("copies")).alias("analysed_revenue"),
        F.when(kept, amount * (F.col("copies") - 1)).alias("repeated_revenue"),
        F.when(~kept, amount).alias("dropped_revenue"),
        P.parse_money("line_total").isNull().cast("bigint").alias("unreadable_lines"),
    ).where(F.col("store_id").isNotNull() & F.col("invoice_no").isNotNull())
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL_MONEY).alias(c) for c in AMOUNTS]
    unreadable = F.sum("unreadable_lines").alias("unreadable_lines")
    by_total = lines.groupBy(*INVOICE, "stated_total").agg(F.count(F.lit(1)).alias("lines"), *sums, unreadable)
    commonest = F.max(F.when(F.col("stated_total").isNotNull(), F.struct("lines", "stated_total")))
    invoices = by_total.groupBy(*INVOICE).agg(commonest.stated_total.cast(TOTAL_MONEY).alias("stated_total"), *sums, unreadable)
    difference = F.col("stated_total") - F.col("analysed_revenue")
    found = invoices.withColumn("difference", difference.cast(TOTAL_MONEY)).where("difference is null or difference <> 0")
    unexplained = F.col("difference") + F.col("repeated_revenue") - F.col("dropped_revenue")
    return found.withColumn("unexplained", unexplained.cast(TOTAL_MONEY))


# The same invoices, from all different lines at once (DuckDB, over invoice_lines).
INVOICE_RECONCILIATION_SQL = f"""WITH distinct_lines AS (
  SELECT {", ".join(RAW_COLUMNS)}, count(*) AS copies FROM invoice_lines GROUP BY ALL),
lines AS (
  SELECT {sql_present(sql_strip("store_id"))} AS store, {sql_present(sql_strip("invoice_no"))} AS invoice, copies,
         {sql_number("invoice_total", "DECIMAL(18,2)")} AS stated, {sql_number("line_total", "DECIMAL(18,2)")} AS amount,
         ({sql_date("invoice_date")}) IS NOT NULL AND ({sql_present("store_id")}) IS NOT NULL
           AND ({sql_present("product")}) IS NOT NULL AS kept
  FROM distinct_lines),
votes AS (
  SELECT store, invoice, stated, row_number() OVER (PARTITION BY store, invoice ORDER BY count(*) DESC, stated DESC) AS place
  FROM lines WHERE stated IS NOT NULL GROUP BY store, invoice, stated),
sums AS (
  SELECT store, invoice,
         COALESCE(sum(amount * copies) FILTER (kept), 0) AS analysed, COALESCE(sum(amount * (copies - 1)) FILTER (kept), 0) AS repeated,
         COALESCE(sum(amount) FILTER (NOT kept), 0) AS dropped, count(*) FILTER (amount IS NULL) AS unreadable
  FROM lines WHERE store IS NOT NULL AND invoice IS NOT NULL GROUP BY store, invoice)
SELECT s.store AS store_id, s.invoice AS invoice_no, v.stated::DECIMAL(38,2) AS stated_total, analysed::DECIMAL(38,2) AS analysed_revenue,
       repeated::DECIMAL(38,2) AS repeated_revenue, dropped::DECIMAL(38,2) AS dropped_revenue, unreadable::BIGINT AS unreadable_lines,
       (v.stated - analysed)::DECIMAL(38,2) AS difference, (v.stated - analysed + repeated - dropped)::DECIMAL(38,2) AS unexplained
FROM sums s LEFT JOIN votes v ON v.store = s.store AND v.invoice = s.invoice AND v.place = 1
WHERE v.stated IS NULL OR v.stated <> analysed"""
