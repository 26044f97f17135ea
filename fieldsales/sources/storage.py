"""Writing and reading the report's tables.

Output folders live under a base folder the caller passes in. For jobs run
without one, :func:`run_folder` makes a fresh folder per run under the shared
folder the cluster names in ``spark.checkpoint.dir``, so no run overwrites or
deletes another's output and executors on every node can reach it.
"""

from __future__ import annotations

import functools
import hashlib
import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fieldsales.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, FINDINGS_SCHEMA, RAW_SCHEMA
from fieldsales.sources.raw import in_small_scans, read_invoice_lines


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an output folder explicitly")
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/fieldsales/{job}/{uuid.uuid4().hex}"


def folder_name(table_name: str) -> str:
    """A file-system-safe folder name for a report table name."""
    return re.sub(r"[^A-Za-z0-9]+", "_", table_name).strip("_").lower()


def write_snapshot(sales: DataFrame, path: str) -> None:
    """Write cleaned or scoped sales as Parquet partitioned by year."""
    sales.select(*CLEAN_COLUMNS).write.mode("errorifexists").partitionBy("year").parquet(path)


def read_snapshot(spark: SparkSession, path: str | Sequence[str], years: Sequence[int] = ()) -> DataFrame:
    """Read a sales snapshot back with the cleaned columns and types.

    A snapshot may consist of several folders, named ``part=...``, in one place. ``years`` filters on the partition column, so only those folders are read.
    """
    if isinstance(path, str):
        df = spark.read.schema(CLEAN_SCHEMA).parquet(path)
    else:
        df = spark.read.schema(CLEAN_SCHEMA).option("basePath", path[0].rsplit("/", 1)[0]).parquet(*path)
    if years:
        df = df.where(F.col("year").isin(*[int(y) for y in years]))
    return df.select(*CLEAN_COLUMNS)


# CSV options that let every finding survive a round trip: null is an empty field
# and empty text a quoted empty one, fields with commas, quotes or line breaks are
# quoted with doubled quotes, and surrounding spaces are kept (the writer would
# otherwise trim them).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_WRITE = {"nullValue": "", "emptyValue": '""', "lineSep": "\n"}
# An unquoted empty field is null in any case; no text may count as null besides.
CSV_READ = {"nullValue": "\u0000", "multiLine": "true", "mode": "FAILFAST"}


def write_findings_csv(findings: DataFrame, path: str) -> None:
    """Write findings as gzipped CSV files with a header row of the findings column names.

    Findings repeat most of their text, so the files take a fraction of the room.
    """
    findings.write.mode("errorifexists").options(**CSV_OPTIONS, **CSV_WRITE).csv(path, compression="gzip")


def read_findings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported findings with the fixed findings schema (no inference)."""
    return (
        spark.read.schema(FINDINGS_SCHEMA)
        .options(**CSV_OPTIONS, **CSV_READ)
        .csv(path)
    )


def write_tables(
    spark: SparkSession,
    tables: Sequence[tuple[str, DataFrame]],
    base: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Write each non-empty table to its own folder under ``base``; skip empty ones.

    Returns one row per written table: position in ``tables`` (from 1),
    table_name and rows written. Row counts come from the written files'
    metadata, so a table is computed once for writing.
    """
    written = []
    for position, (name, df) in enumerate(tables, start=1):
        if df.isEmpty():
            continue
        target = f"{base}/{folder_name(name)}"
        df.write.mode("errorifexists").format(fmt).save(target)
        rows = spark.read.format(fmt).load(target).count()
        written.append((position, name, rows))
    return spark.createDataFrame(written, "position int, table_name string, rows bigint")


FILE_VERSION = ("file_path", "file_size", "file_modification_time")
# A snapshot is merged into one folder once it has so many.
MOST_FOLDERS = 32


def input_files(spark: SparkSession, path: str) -> DataFrame:
    """The path, size and modification time of every file under ``path``; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(*[F.col(f"_metadata.{c}").alias(c) for c in FILE_VERSION])


def input_fingerprint(files: DataFrame) -> str:
    """A key that changes whenever any of the :func:`input_files` is added, removed or rewritten.

    They are combined by a distributed aggregate, so the listing never gathers on
    the driver.
    """
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*FILE_VERSION).cast("decimal(38,0)")).alias("h"),
        F.sum("file_size").alias("bytes"),
    ).first()
    return f"{row['n']}-{row['bytes']}-{row['h']}".replace("-", "_")


@functools.cache
def rules_fingerprint(spark: SparkSession, clean) -> str:
    """A key that changes whenever ``clean`` would plan other columns, filters or literals.

    It digests the plan that ``clean`` makes for an empty table, without the ids
    that Spark gives its columns in each session. It is worked out once for each
    session and ``clean``.
    """
    plan = clean(spark.createDataFrame([], RAW_SCHEMA))._jdf.queryExecution().analyzed().toJSON()
    stable = re.sub(r'"(id|jvmId|planId|plan-id)":("[^"]*"|\d+)', "", plan)
    return hashlib.sha256(stable.encode()).hexdigest()[:16]


def _last_built(spark: SparkSession, path: str) -> Row | None:
    """The newest snapshot recorded at ``path``: its folders, and where its input files are listed."""
    try:
        return spark.read.parquet(path).orderBy(F.desc("built_at")).first()
    except AnalysisException:
        return None


def cleaned_sales_snapshot(spark: SparkSession, raw_path: str, clean, base: str | None = None) -> DataFrame:
    """The cleaned sales of the raw export at ``raw_path``, materialised once per input version.

    Cleaning parses every text column with regular expressions; analyses that
    read the sales several times would repeat that work in every branch of
    their plan. The cleaned rows are therefore written once as a
    year-partitioned Parquet snapshot under ``base`` (default: the shared
    folder), keyed by :func:`input_fingerprint` and :func:`rules_fingerprint`, and
    later runs with the same input and rules read it.

    Where files were only added since the last snapshot with these rules, they
    alone are cleaned, into a further folder. Once a file was rewritten or removed,
    all are cleaned again. ``clean`` maps raw lines to cleaned sales, each line by itself.

    A snapshot is used only after its write has committed and been recorded;
    concurrent builders each write their own folder, so none ever sees another's
    partial output. One whose input changed meanwhile isn't recorded.
    """
    rules, listing = rules_fingerprint(spark, clean), input_files(spark, raw_path)
    version = input_fingerprint(listing)
    root = f"{base or shared_folder(spark)}/fieldsales/clean_sales"
    ready, history = f"{root}/{version}_{rules}/ready", f"{root}/{hashlib.sha256(raw_path.encode()).hexdigest()[:16]}_{rules}/history"
    built = _last_built(spark, ready)
    if built is not None:
        return read_snapshot(spark, built["folders"])

    build = uuid.uuid4().hex
    listed, target = f"{root}/files/{build}", f"{root}/sales/part={build}"
    files = materialise(spark, listing, listed)
    folders, added = [], None
    earlier = _last_built(spark, history)
    if earlier is not None:
        known = spark.read.schema(files.schema).parquet(earlier["files"])
        if known.join(files, list(FILE_VERSION), "left_anti").isEmpty():
            added = [row["file_path"] for row in files.join(known, list(FILE_VERSION), "left_anti").toLocalIterator()]
            folders = list(earlier["folders"])
    scans = in_small_scans(spark)
    sales = clean(read_invoice_lines(scans, raw_path, added)).select(*CLEAN_COLUMNS)
    if len(folders) >= MOST_FOLDERS:
        sales, folders = sales.unionByName(read_snapshot(scans, folders)), []
    write_snapshot(sales, target)
    folders.append(target)
    if input_fingerprint(input_files(spark, raw_path)) == version:
        record = spark.range(1).select(
            F.array(*map(F.lit, folders)).alias("folders"), F.lit(listed).alias("files"), F.current_timestamp().alias("built_at")
        )
        for place in (ready, history):
            record.write.mode("append").parquet(place)
    return read_snapshot(spark, folders)


def materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and return it read back.

    Used where one result feeds several later steps: they then read files
    instead of recomputing the plan, and the lineage is cut at a table in the
    shared folder that survives the loss of any executor.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
