"""Reading raw invoice-line exports."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.config import EXPORT_HEADERS, RAW_COLUMNS, REPORT_HEADERS

log = logging.getLogger(__name__)

# Compressed lines take few bytes, but each takes long to clean.
CLEANED_BYTES = "32m"


def in_small_scans(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` whose scans give each task at most :data:`CLEANED_BYTES`.

    A task's time then doesn't grow with the export, and no line is shuffled for it. The settings of ``spark`` stay as they are.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.files.maxPartitionBytes", CLEANED_BYTES)
    return own


def read_invoice_lines(spark: SparkSession, path: str, files: Sequence[str] | None = None) -> DataFrame:
    """Raw invoice lines stored as Parquet with every column as text; only those in ``files`` if given."""
    raw = spark.read.parquet(path)
    # Spark leaves out the other files before it plans the scan.
    return spread(conform_raw(raw if files is None else raw.where(F.col("_metadata.file_path").isin(*files))))


def spread(raw: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table written as one file with one row group scans as one task, and
    cleaning is per-row work that then runs on one core. Such input is
    hash-partitioned on invoice, product and store (deterministic, so a retried
    task sees the same rows, and balanced even when one store holds a large
    share of the lines). A large table that already scans as many partitions
    is left as it is, so no extra shuffle is paid at scale. Only the planned
    scan is inspected; no job runs.
    """
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() >= cores:
        return raw
    return raw.repartition(cores, "invoice_no", "product", "store_id")


def missing_columns(df: DataFrame) -> list[str]:
    """Expected export headers whose raw column the DataFrame lacks (no job runs)."""
    have = set(df.columns)
    return [h for h, c in zip(EXPORT_HEADERS, RAW_COLUMNS) if c not in have]


def conform_raw(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project to the raw columns, adding absent ones as null text and warning about them.

    A table that lacks one of ``REPORT_HEADERS`` is refused: it could only give an
    empty report.
    """
    absent = missing_columns(df)
    if absent:
        log.warning("input lacks expected columns: %s", ", ".join(absent))
    lacking = [h for h in REPORT_HEADERS if h in absent]
    if lacking:
        raise ValueError(f"input lacks required columns: {', '.join(lacking)}")
    have = set(df.columns)
    cols = [F.col(c) for c in keep] + [
        F.col(c).cast("string") if c in have else F.lit(None).cast("string").alias(c)
        for c in RAW_COLUMNS
    ]
    return df.select(*cols)
