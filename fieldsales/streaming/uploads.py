"""Ingesting uploaded files continuously, and keeping store profiles current.

Uploads arrive as Parquet files (rows of file id, name, time, uploader and the
file's bytes) in a landing folder. The ingest stream writes through Spark's
file sink, whose commit log makes every batch land exactly once even across
restarts; readers of the table see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldsales.operators.cross_sell import first_line_order
from fieldsales.schema import STORE_ATTRIBUTES, UPLOAD_SCHEMA
from fieldsales.sources import uploads as U
from fieldsales.streaming.sales import _read_or_empty, _run


def upload_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upload rows arriving as Parquet files under ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(UPLOAD_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def incremental_upload_ingest(
    spark: SparkSession,
    folder: str,
    table: str,
    state: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest newly arrived uploads into the cleaned table at ``table`` (partitioned by year).

    Each file is decoded and cleaned exactly as :func:`upload_ingest` does; the
    expected columns each file lacks go to ``table + '_missing_columns'``.
    Progress is kept in checkpoints under ``state``, so a stopped job resumes
    without losing or repeating a file. Returns the table as committed so far.
    """
    uploads = upload_stream(spark, folder, pattern, max_files_per_trigger)
    _run(
        U.upload_ingest(uploads).writeStream.format("parquet").partitionBy("year")
        .option("checkpointLocation", f"{state}/checkpoints/ingest")
        .trigger(availableNow=True).start(table)
    )
    _run(
        U.upload_missing_columns(uploads).writeStream.format("parquet")
        .option("checkpointLocation", f"{state}/checkpoints/missing")
        .trigger(availableNow=True).start(f"{table}_missing_columns")
    )
    return spark.read.schema(U.INGEST_SCHEMA).parquet(table).select(*U.INGEST_COLUMNS)


PROFILE_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    *[T.StructField(c, T.DoubleType() if c in ("store_latitude", "store_longitude") else T.StringType())
      for c in STORE_ATTRIBUTES],
    T.StructField("first_sale_date", T.DateType()),
    T.StructField("invoices", T.LongType()),
    T.StructField("lines", T.LongType()),
])
PROFILE_COLUMNS = tuple(PROFILE_SCHEMA.fieldNames())
LEDGER_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("invoice_no", T.StringType()),
    *[f for f in PROFILE_SCHEMA.fields if f.name in STORE_ATTRIBUTES],
    T.StructField("lines", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def upsert_store_profiles(
    spark: SparkSession,
    folder: str,
    state: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge each batch of newly arrived uploads into a store profile table keyed by store id.

    A batch is reduced to one ledger row per store, invoice and attribute set
    (with its line count), written under its batch id so a replay overwrites
    itself. The stores the batch touched are then recomputed from the ledger —
    attributes from the earliest line, first sale date, distinct invoices and
    lines so far — and merged with the untouched stores of the previous table
    version into a new version. Returns the latest version.
    """
    ledger, profiles = f"{state}/ledger", f"{state}/profiles"
    ingested = U.upload_ingest(upload_stream(spark, folder, pattern, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        reduced = batch.groupBy("store_id", "sale_date", "invoice_no", *STORE_ATTRIBUTES).agg(
            F.count(F.lit(1)).alias("lines")
        ).withColumn("batch_id", F.lit(batch_id).cast("long"))
        reduced.drop("batch_id").write.mode("overwrite").parquet(f"{ledger}/batch_id={batch_id}")
        touched = reduced.select("store_id").distinct()
        history = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("batch_id") <= batch_id)
        rows = history.join(touched, "store_id", "left_semi")
        fresh = rows.groupBy("store_id").agg(
            F.min(first_line_order()).alias("f"),
            F.min("sale_date").alias("first_sale_date"),
            F.count_distinct("invoice_no").alias("invoices"),
            F.sum("lines").alias("lines"),
        ).select("store_id", *[F.col(f"f._v_{c}").alias(c) for c in STORE_ATTRIBUTES],
                 "first_sale_date", "invoices", "lines")
        previous = _latest_profiles(spark, profiles, below=batch_id)
        merged = previous.join(touched, "store_id", "left_anti").unionByName(fresh.select(*PROFILE_COLUMNS))
        merged.write.mode("overwrite").parquet(f"{profiles}/version={batch_id}")

    _run(
        ingested.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{state}/checkpoints/profiles")
        .trigger(availableNow=True).start()
    )
    return _latest_profiles(spark, profiles)


def _latest_profiles(spark: SparkSession, profiles: str, below: int | None = None) -> DataFrame:
    versions = _read_or_empty(
        spark, profiles, T.StructType([*PROFILE_SCHEMA.fields, T.StructField("version", T.LongType())])
    )
    if below is not None:
        versions = versions.where(F.col("version") < below)
    latest = versions.agg(F.max("version").alias("version"))
    return versions.join(latest, "version", "left_semi").select(*PROFILE_COLUMNS)
