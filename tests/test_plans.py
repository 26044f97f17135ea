"""Physical plans: analyses stay JVM-side and scan only the columns they need."""

from __future__ import annotations

import pytest

from fieldsales.operators import benchmarks as B
from fieldsales.operators import cross_sell as X
from fieldsales.operators import decline as D
from fieldsales.operators import findings as FD
from fieldsales.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    return jobs.sales(spark, f"{data_dir}/sf0.001")


@pytest.mark.parametrize("analysis", [
    D.decline_findings, X.cross_sell_findings, B.scope_summary, FD.combined_findings, B.peer_benchmarks,
])
def test_no_python_in_analyses(sales, analysis):
    plan = _plan(analysis(sales))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_snapshot_scan_is_pruned(sales):
    plan = _plan(B.high_potential_regions(sales))
    assert "ReadSchema: struct<store_id:string,region:string,invoice_no:string,line_total:decimal(18,2)>" in plan
