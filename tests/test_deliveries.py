"""Reports delivered to folders: which ones arrive, where, and what they hold."""

from __future__ import annotations

import os

import pytest

from fieldsales.operators.findings import combined_findings
from fieldsales.plans import jobs

# Invented deliveries: id, request, folder, format, and the status that each should get.
CASES = [
    (1, 1, "north/weekly", "csv", "delivered"), (2, 1, "north/weekly/", " Parquet ", "delivered"),
    (3, 2, "head office/sales & finance", "CSV", "delivered"), (4, 2, "north/weekly", "parquet", "delivered"),
    (5, None, "north", "csv", "unknown request"), (6, 99, "../x", "csv", "unknown request"),
    (7, 3, "", "csv", "rejected request"), (8, 1, "  ", "xlsx", "bad folder"), (9, 1, None, "csv", "bad folder"),
    (10, 1, "/north", "csv", "bad folder"), (11, 1, "north/../../x", "csv", "bad folder"),
    (12, 1, "north", "xlsx", "unknown format"), (13, 1, "north", None, "unknown format"), (14, 1, "north..x", "csv", "delivered"),
]


def test_delivered_reports_equal_the_requests_reports(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    counts = {row.request_id: row["count"] for row in jobs.request_reports(spark, tables).groupBy("request_id").count().collect()}
    rows = jobs.deliver_reports(spark, tables).collect()
    assert len(rows) == spark.read.parquet(f"{tables}/report_deliveries.parquet").count()
    delivered = [row for row in rows if row.status == "delivered"]
    assert sum(row.findings for row in delivered) > 0
    assert [row.findings for row in delivered] == [counts.get(row.request_id, 0) for row in delivered]
    assert all(row.impact == pytest.approx(0) for row in rows if row.status != "delivered")
