"""Tables stored as folders, missing columns, odd findings text and empty scopes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldsales.operators import cleaning as C
from fieldsales.operators import findings as FD
from fieldsales.plans import jobs
from fieldsales.plans.report import export_findings, sales_report
from fieldsales.schema import FINDINGS_SCHEMA
from fieldsales.sources import storage
from tests.compare import rows


@pytest.fixture(scope="module")
def folder_tables(spark, data_dir, tmp_path_factory):
    """The smallest tables, each written as a folder of part files."""
    target = str(tmp_path_factory.mktemp("tables"))
    for name in ("invoice_lines", "upload_files"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(2).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("job, batch_job", [
    (jobs.streaming_sales_kpis, jobs.sales_kpis),
    (jobs.incremental_upload_ingest, jobs.upload_ingest),
])
def test_streams_read_folders_and_single_files(spark, data_dir, folder_tables, job, batch_job):
    want = batch_job(spark, f"{data_dir}/sf0.001")
    for tables in (folder_tables, f"{data_dir}/sf0.001"):
        got = job(spark, tables)
        assert rows(got.select(*want.columns).collect()) == rows(want.collect())
        assert got.count() > 0


def test_snapshot_key_follows_the_cleaning_rules(spark):
    key = storage.rules_fingerprint(spark, C.clean_invoice_lines)
    assert key == storage.rules_fingerprint(spark, C.clean_invoice_lines)
    stricter = storage.rules_fingerprint(spark, lambda raw: C.clean_invoice_lines(raw).where("qty > 1"))
    looser = storage.rules_fingerprint(spark, lambda raw: C.clean_invoice_lines(raw).where("qty > 2"))
    assert len({key, stricter, looser}) == 3


def test_only_added_files_are_cleaned(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "MOST_FOLDERS", 2)
    raw, base = str(tmp_path / "raw lines"), str(tmp_path / "base")
    lines = spark.read.parquet(f"{data_dir}/sf0.001/invoice_lines.parquet").limit(400).cache()
    parts = [lines.where(F.pmod(F.hash("invoice_no", "product"), F.lit(4)) == n).coalesce(1) for n in range(4)]
    reads = []
    read = storage.read_invoice_lines
    monkeypatch.setattr(storage, "read_invoice_lines", lambda spark, path, files=None: reads.append(files) or read(spark, path, files))

    def snapshot():
        return rows(storage.cleaned_sales_snapshot(spark, raw, C.clean_invoice_lines, base).collect())

    for part in parts:
        part.write.mode("append").parquet(raw)
        want = rows(C.clean_invoice_lines(spark.read.parquet(raw)).collect())
        assert snapshot() == want == snapshot()
    assert [files and len(files) for files in reads] == [None, 1, 1, 1]
    parts[0].write.mode("overwrite").parquet(raw)
    assert snapshot() == rows(C.clean_invoice_lines(spark.read.parquet(raw)).collect())
    assert reads[4:] == [None]


def test_report_lists_missing_columns(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/invoice_lines.parquet")
    sales_report(spark, raw.drop("visit_frequency"), str(tmp_path / "report"), run_cross_sell=False, run_scope=False)
    listed = spark.read.parquet(str(tmp_path / "report/missing_columns")).collect()
    assert [row.missing_column for row in listed] == ["Visit Frequency"]
    with pytest.raises(ValueError, match="Product"):
        sales_report(spark, raw.drop("product"), str(tmp_path / "refused"))


def test_absent_columns_leave_the_grouping(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/invoice_lines.parquet")
    full = export_findings(spark, raw, str(tmp_path / "full"))
    assert rows(full.collect()) == rows(FD.combined_findings(C.clean_invoice_lines(raw)).collect())
    absent = ["store_latitude", "store_longitude", "salesperson_code"]
    narrow = export_findings(spark, raw.drop(*absent), str(tmp_path / "narrow"))
    # The same lines with one value in those columns: they no longer tell groups apart.
    same = raw.withColumns({"store_latitude": F.lit("1"), "store_longitude": F.lit("1"), "salesperson_code": F.lit("x")})
    want = FD.combined_findings(C.clean_invoice_lines(same))
    assert rows(narrow.drop(*absent).collect()) == rows(want.drop(*absent).collect())
    assert narrow.where("analysis_type like 'Period%'").count() > 0
    assert [tuple(r) for r in narrow.select(*absent).distinct().collect()] == [(None, None, "")]
    with pytest.raises(ValueError, match="LineTotal"):
        export_findings(spark, raw.drop("line_total"), str(tmp_path / "refused"))


def test_no_request_without_findings_fails(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{tables}/invoice_lines.parquet").write.parquet(str(tmp_path / "invoice_lines.parquet"))
    asked = spark.read.parquet(f"{tables}/report_requests.parquet")
    asked.withColumn("role", F.lit("Nobody")).write.parquet(str(tmp_path / "report_requests.parquet"))
    got = jobs.request_reports(spark, str(tmp_path))
    assert got.columns == ["request_id", *FINDINGS_SCHEMA.fieldNames()] and got.count() == 0


def test_findings_keep_null_empty_and_marker_text_apart(spark, tmp_path):
    texts = [None, "", "\\N", "null", ' "quoted", with comma ', "two\nlines"]
    named = FINDINGS_SCHEMA.fieldNames()
    empty = spark.createDataFrame([tuple([None] * len(named))], FINDINGS_SCHEMA)
    values = spark.createDataFrame([(text,) for text in texts], "region string")
    findings = empty.drop("region").crossJoin(values).select(*named)
    storage.write_findings_csv(findings, str(tmp_path / "csv"))
    back = storage.read_findings_csv(spark, str(tmp_path / "csv"))
    assert rows(back.collect()) == rows(findings.collect())
