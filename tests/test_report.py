"""Writing the report: CSV round trip, snapshot, table export and manifest."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fieldsales.plans import report as R
from fieldsales.schema import FINDINGS_COLUMNS, FINDINGS_SCHEMA
from fieldsales.sources import storage
from tests.compare import rows
from tests.golden import golden_sales


def test_findings_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Invented findings whose text fields carry commas, quotes, line breaks, spaces and accents.
    base = [None] * len(FINDINGS_COLUMNS)
    odd = ["a, b", 'say "hi"', "two\nlines", " padded ", "N/A", "", "Ünïcödé"]
    data = []
    for i, text in enumerate(odd):
        r = list(base)
        r[FINDINGS_COLUMNS.index("store_id")] = f"S{i}"
        r[FINDINGS_COLUMNS.index("store_name")] = text
        r[FINDINGS_COLUMNS.index("reason_description")] = text
        r[FINDINGS_COLUMNS.index("impact")] = 1234.5 + i
        data.append(tuple(r))
    df = spark.createDataFrame(data, FINDINGS_SCHEMA)
    path = str(tmp_path / "csv")
    storage.write_findings_csv(df, path)
    back = storage.read_findings_csv(spark, path)
    assert rows(back.collect()) == rows(df.collect())


def test_snapshot_partitions_by_year(spark, tmp_path):
    sales = golden_sales(spark)
    path = str(tmp_path / "snap")
    storage.write_snapshot(sales, path)
    assert sorted(f for f in os.listdir(path) if f.startswith("year=")) == ["year=2023", "year=2024"]
    assert rows(storage.read_snapshot(spark, path).collect()) == rows(sales.collect())
    assert storage.read_snapshot(spark, path, years=[2024]).count() == 5


def test_manifest(spark):
    sales = golden_sales(spark)
    m = R.run_manifest(sales.limit(0).select(F.lit(1).alias("x")), sales, "Salesperson", "Rep R1",
                       [2024, 2023], ["2024Q1"], [12, 1]).first()
    assert (m["role"], m["identity"], m["years"], m["quarters"], m["months"]) == (
        "Salesperson", "Rep R1", "2023, 2024", "2024Q1", "January, December")
    assert m["records"] == 0 and m["first_date"] == dt.date(2023, 12, 5)


def test_table_export_skips_empty(spark, tmp_path):
    sales = golden_sales(spark)
    out = R.report_tables_export(spark, sales, str(tmp_path / "tables"))
    got = {r["table_name"]: (r["position"], r["rows"]) for r in out.collect()}
    assert got["Combined"] == (1, 9) and got["Period Analysis"] == (2, 6) and got["Cross Selling"] == (3, 3)
    assert got["High Potential Regions"] == (6, 2)


def test_sales_report_end_to_end(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/invoice_lines.parquet")
    base = str(tmp_path / "report")
    got = R.sales_report(spark, raw, base, role="Management")
    assert set(os.listdir(base)) >= {"missing_columns", "snapshot", "findings_csv", "tables", "manifest"}
    manifest = spark.read.parquet(f"{base}/manifest").first()
    assert manifest["records"] == got.count()
