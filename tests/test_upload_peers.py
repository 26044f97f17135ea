"""Peer tables per upload equal those of each file by itself."""

from __future__ import annotations

import pytest
from fieldsales.plans import jobs, report


def test_report_leaves_out_tables_without_their_column(spark, data_dir, tmp_path):
    sales = jobs.sales(spark, f"{data_dir}/sf0.001")
    built_on = {"Visit Optimisation", "Salesperson Productivity"}
    for name, absent, kept in (("whole", [], built_on), ("narrow", ["visit_frequency", "avg_call_duration"], set())):
        _, listing = report.write_report(spark, sales, str(tmp_path / name), False, False, absent=absent)
        assert {row.table_name for row in listing.collect()} & built_on == kept
    with pytest.raises(ValueError, match="Region"):
        report.write_report(spark, sales, str(tmp_path / "none"), absent=["region"])
