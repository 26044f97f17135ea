"""Comparing a report with the one of a month earlier."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldsales.operators.findings import FINDING_KEY, combined_findings, findings_changes
from fieldsales.plans import jobs
from tests.compare import rows


def test_new_ongoing_and_gone(spark):
    """Findings made up for the test."""
    schema = "store_id string, product string, analysis_type string, reason_type string, impact double"
    earlier = [("S1", "Milk", "Period", "Critical", 5.0), ("S1", "Tea", "Period", "Critical", 7.0)]
    current = [("S1", "Milk", "Period", "Full", 9.0), ("S1", "Tea", "Period", "Critical", None)]
    found = findings_changes(spark.createDataFrame(earlier, schema), spark.createDataFrame(current, schema))
    assert rows(found.collect()) == rows([
        ("S1", "Milk", "Period", "Critical", "Gone", 5.0, None),
        ("S1", "Milk", "Period", "Full", "New", None, 9.0),
        ("S1", "Tea", "Period", "Critical", "Ongoing", 7.0, None),
    ])


def test_what_is_not_gone_is_the_current_report(spark, data_dir):
    folder = f"{data_dir}/odd"
    changes = jobs.findings_changes(spark, folder).cache()
    current = combined_findings(jobs.sales(spark, folder)).select(*FINDING_KEY, "impact")
    assert rows(changes.where("status <> 'Gone'").select(*FINDING_KEY, "current_impact").collect()) == rows(current.collect())
    assert changes.where("status = 'Ongoing'").count() > 0


def test_first_month_is_all_new(spark, data_dir):
    sales = jobs.sales(spark, f"{data_dir}/odd")
    none = combined_findings(sales.where(F.lit(False)))
    assert findings_changes(none, combined_findings(sales)).where("status <> 'New'").count() == 0
