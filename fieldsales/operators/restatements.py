"""How a month's revenue grows as late uploads come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.schema import TOTAL_MONEY


def upload_restatements(ingested: DataFrame, uploads: DataFrame, repeats: DataFrame) -> DataFrame:
    """What was known of each sales month's revenue after each month in which some of it was uploaded.

    ``ingested`` are the cleaned rows of all ``uploads``; those of ``repeats``, files
    uploaded before, don't count again. ``share_known`` compares the revenue known
    so far with that known today. It is null where today's is 0, and returns that
    came late can take it above 1.

    Rows are added up by file first; a sales month then has one row for each month
    of uploads, so the running sums are small.
    """
    per_file = ingested.groupBy("file_id", "month").agg(F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("revenue"))
    arrivals = uploads.select("file_id", F.date_format("uploaded_at", "yyyy-MM").alias("known_month"))
    counted = per_file.join(arrivals, "file_id").join(repeats.select("file_id"), "file_id", "left_anti")
    months = counted.groupBy(F.col("month").alias("sale_month"), "known_month").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast(TOTAL_MONEY).alias("revenue")
    )
    month = Window.partitionBy("sale_month")
    so_far = F.sum("revenue").over(month.orderBy("known_month")).cast(TOTAL_MONEY)
    in_all = F.sum("revenue").over(month).cast("double")
    return months.withColumn("revenue_so_far", so_far).withColumn(
        "share_known", F.col("revenue_so_far").cast("double") / F.when(in_all != 0, in_all)
    )
