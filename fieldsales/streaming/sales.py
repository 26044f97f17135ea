"""Streaming versions of the headline figures and the monthly revenue table.

Invoice lines arrive as Parquet files in a landing folder. Each job is a
Structured Streaming query with its own checkpoint: progress (which files were
read) and operator state live there, so a stopped job resumes where it left
off. Every sink write is keyed by the micro-batch id and overwrites exactly
that batch's output, so a batch replayed after a failure never counts twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldsales.operators.cleaning import clean_invoice_lines
from fieldsales.operators.kpis import DISTINCT_FIGURES, KPI_COLUMNS
from fieldsales.operators.periods import all_present
from fieldsales.schema import DECLINE_KEYS, RAW_SCHEMA, TOTAL_MONEY


def line_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw invoice lines arriving as Parquet files under ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output to its own folder, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


TOTALS_SCHEMA = T.StructType([
    T.StructField("lines", T.LongType()),
    T.StructField("revenue", TOTAL_MONEY),
    T.StructField("first_date", T.DateType()),
    T.StructField("last_date", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])
DISTINCT_SCHEMA = T.StructType([
    T.StructField("figure", T.StringType()),
    T.StructField("value_count", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def streaming_sales_kpis(
    spark: SparkSession,
    folder: str,
    state: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the headline sales figures current while lines arrive; return the figures so far.

    Two streaming queries share the cleaned line stream: a global aggregate for
    lines, revenue and the date range, and an exact distinct count per figure
    that de-duplicates (figure, value) pairs in the state store — partitioned
    across executors, so no value set is gathered in one place. Runs until the
    files present now are processed (``availableNow``); call again to pick up
    new files. ``state`` holds checkpoints and outputs.
    """
    lines = clean_invoice_lines(line_stream(spark, folder, pattern, max_files_per_trigger))
    totals = lines.groupBy().agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_total").cast(TOTAL_MONEY).alias("revenue"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    figures = F.explode(F.array(*[
        F.struct(F.lit(name).alias("figure"), F.col(col).alias("value")) for name, col in DISTINCT_FIGURES
    ]))
    distinct = (
        lines.select(figures.alias("f")).select("f.figure", "f.value")
        .where(F.col("value").isNotNull())
        .dropDuplicates(["figure", "value"])
        .groupBy("figure").agg(F.count(F.lit(1)).alias("value_count"))
    )
    _run(
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{state}/checkpoints/totals")
        .foreachBatch(lambda df, bid: _write_batch(df, f"{state}/totals", bid))
        .trigger(availableNow=True).start()
    )
    _run(
        distinct.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state}/checkpoints/distinct")
        .foreachBatch(lambda df, bid: _write_batch(df, f"{state}/distinct", bid))
        .trigger(availableNow=True).start()
    )
    return current_sales_kpis(spark, state)


def current_sales_kpis(spark: SparkSession, state: str) -> DataFrame:
    """The latest headline figures written by :func:`streaming_sales_kpis`."""
    totals = _read_or_empty(spark, f"{state}/totals", TOTALS_SCHEMA)
    latest_totals = totals.agg(F.max_by(F.struct("lines", "revenue", "first_date", "last_date"), "batch_id").alias("t"))
    counts = _read_or_empty(spark, f"{state}/distinct", DISTINCT_SCHEMA)
    latest_counts = counts.groupBy("figure").agg(F.max_by("value_count", "batch_id").alias("n"))
    wide = latest_counts.agg(*[
        F.coalesce(F.max(F.when(F.col("figure") == name, F.col("n"))), F.lit(0)).alias(name)
        for name, _ in DISTINCT_FIGURES
    ])
    parts = latest_totals.select(
        F.coalesce(F.col("t.lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("t.revenue"), F.lit(0)).cast(TOTAL_MONEY).alias("revenue"),
        F.col("t.first_date").alias("first_date"), F.col("t.last_date").alias("last_date"),
    ).unionByName(wide, allowMissingColumns=True)
    return parts.agg(*[F.first(c, ignorenulls=True).alias(c) for c in KPI_COLUMNS]).select(
        "lines", "revenue", *[F.col(n).cast("bigint").alias(n) for n, _ in DISTINCT_FIGURES],
        "first_date", "last_date",
    )


PERIOD_KEYS = list(DECLINE_KEYS)
LEDGER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c not in ("store_latitude", "store_longitude") else T.DoubleType())
     for c in PERIOD_KEYS]
    + [T.StructField("invoice_no", T.StringType()), T.StructField("revenue", TOTAL_MONEY),
       T.StructField("period", T.StringType()), T.StructField("batch_id", T.LongType())]
)
MONTHLY_SCHEMA = T.StructType(
    [f for f in LEDGER_SCHEMA.fields if f.name in PERIOD_KEYS]
    + [T.StructField("revenue", TOTAL_MONEY), T.StructField("invoices", T.LongType()),
       T.StructField("period", T.StringType())]
)
MONTHLY_COLUMNS = ("period", *PERIOD_KEYS, "revenue", "invoices")


def streaming_period_revenue(
    spark: SparkSession,
    folder: str,
    state: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain monthly revenue and distinct invoices per decline group as lines arrive.

    Each micro-batch is summed per month, group and invoice and written to a
    ledger partitioned by month and batch (overwriting only that batch's
    partitions, so a replay is harmless). The months the batch touched — late
    lines for old months included — are then recomputed from the ledger and
    replace just those month partitions of the totals table. Returns the totals.
    """
    ledger, totals_path = f"{state}/ledger", f"{state}/monthly"
    lines = clean_invoice_lines(line_stream(spark, folder, pattern, max_files_per_trigger))
    keyed = lines.where(all_present(PERIOD_KEYS)).select(
        F.col("month").alias("period"), *PERIOD_KEYS, "invoice_no", "line_total"
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Hardly two lines share a group and an invoice, so they are shuffled before they are summed.
        partial = batch.repartition("store_id", "product").groupBy("period", *PERIOD_KEYS, "invoice_no").agg(
            F.sum("line_total").cast(TOTAL_MONEY).alias("revenue")
        ).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period", "batch_id").parquet(ledger))
        entries = spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
        touched = entries.where(F.col("batch_id") == batch_id).select("period").distinct()
        recomputed = (
            entries.join(F.broadcast(touched), "period", "left_semi").repartition("store_id", "product")
            .groupBy("period", *PERIOD_KEYS)
            .agg(F.sum("revenue").cast(TOTAL_MONEY).alias("revenue"),
                 F.count_distinct("invoice_no").alias("invoices"))
        )
        (recomputed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period").parquet(totals_path))

    _run(
        keyed.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", f"{state}/checkpoints/monthly")
        .trigger(availableNow=True).start()
    )
    return current_period_revenue(spark, state)


def current_period_revenue(spark: SparkSession, state: str) -> DataFrame:
    """The monthly totals table maintained by :func:`streaming_period_revenue`."""
    return _read_or_empty(spark, f"{state}/monthly", MONTHLY_SCHEMA).select(*MONTHLY_COLUMNS)
