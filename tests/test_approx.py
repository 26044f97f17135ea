"""Approximate figures stay within their stated bounds of the exact ones."""

from __future__ import annotations

import math

import pytest

from fieldsales.operators import benchmarks as B
from fieldsales.operators import kpis as K
from fieldsales.plans import jobs


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    df = jobs.sales(spark, f"{data_dir}/sf0.01").cache()
    yield df
    df.unpersist()


def test_approx_kpis_within_five_percent(sales):
    exact = K.sales_kpis(sales).first()
    approx = K.approx_sales_kpis(sales).first()
    assert (approx["lines"], approx["revenue"], approx["first_date"]) == (
        exact["lines"], exact["revenue"], exact["first_date"])
    for name, _ in K.DISTINCT_FIGURES:
        assert abs(approx[name] - exact[name]) <= 0.05 * exact[name], name


def _nearest_rank(values, q):
    v = sorted(values)
    return v[max(0, math.ceil(q * len(v)) - 1)]


def test_approx_benchmarks_within_rank_bounds(sales):
    approx = B.approx_peer_benchmarks(sales).first()
    populations = {
        "median_cell_revenue": ([r["revenue"] for r in B.region_product_cells(sales).collect()], 0.5),
        "p25_store_invoices": ([r["invoices"] for r in B.store_service(sales).collect()], 0.25),
        "median_visit_freq": ([r["avg_visit_freq"] for r in B._visit_groups(sales, []).collect()], 0.5),
        "median_store_revenue": ([r["revenue"] for r in B._visit_groups(sales, []).collect()], 0.5),
        "median_rev_per_call_min": ([r["rev_per_call_min"] for r in B._people(sales, []).collect()], 0.5),
    }
    for name, (values, q) in populations.items():
        lo, hi = _nearest_rank(values, q - 0.01), _nearest_rank(values, q + 0.01)
        assert lo <= approx[name] <= hi, name
    exact = B.peer_benchmarks(sales).first()["revenue_per_invoice"]
    assert abs(approx["revenue_per_invoice"] - exact) <= 0.02 * exact
