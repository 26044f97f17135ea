"""Which salespeople served each store, and when.

A store that changes salesperson splits its revenue across decline groups,
so a reassignment can look like a full drop. This table shows each store's
assignments so such findings can be read in context.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.operators.cleaning import CLEAN_INVOICE_LINES_SQL
from fieldsales.schema import TOTAL_MONEY


def store_assignments(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per store and serving salesperson (code and name, nulls kept as a group).

    first_date and last_date bound the salesperson's lines at the store; lines,
    invoices (distinct non-null) and exact revenue are theirs; salespeople is
    the number of distinct salesperson code-and-name pairs the store had.
    """
    by = list(by)
    per_person = sales.groupBy(*by, "store_id", "salesperson_code", "salesperson_name").agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum("line_total").cast(TOTAL_MONEY).alias("revenue"),
    )
    # A store has few salespeople, so its rows of this table fit into one task.
    people = F.count(F.lit(1)).over(Window.partitionBy(*by, "store_id"))
    return per_person.withColumn("salespeople", people).select(
        *by, "store_id", "salesperson_code", "salesperson_name", "first_date", "last_date",
        "lines", "invoices", "revenue", "salespeople",
    )


# Salesperson assignments per store (DuckDB, over invoice_lines).
STORE_ASSIGNMENTS_SQL = f"""WITH sales AS ({CLEAN_INVOICE_LINES_SQL}),
per_person AS (
  SELECT store_id, salesperson_code, salesperson_name, min(sale_date) AS first_date,
         max(sale_date) AS last_date, count(*)::BIGINT AS lines,
         count(DISTINCT invoice_no)::BIGINT AS invoices, sum(line_total)::DECIMAL(38,2) AS revenue
  FROM sales GROUP BY store_id, salesperson_code, salesperson_name)
SELECT p.*, count(*) OVER (PARTITION BY store_id)::BIGINT AS salespeople FROM per_person p"""
