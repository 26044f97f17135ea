"""Every analysis on the hand-checkable table, with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fieldsales.operators import benchmarks as B
from fieldsales.operators import cross_sell as X
from fieldsales.operators import decline as D
from fieldsales.operators import findings as FD
from fieldsales.operators import kpis as K
from tests.golden import golden_sales


@pytest.fixture(scope="module")
def sales(spark):
    df = golden_sales(spark).cache()
    yield df
    df.unpersist()


def test_kpis(sales):
    row = K.sales_kpis(sales).first()
    assert row["revenue"] == Decimal("18012.00")
    assert (row["stores"], row["products"], row["invoices"], row["months"]) == (4, 3, 11, 2)


def test_decline_each_grain(sales):
    rows = D.decline_findings(sales).collect()
    assert len(rows) == 6
    for grain in ("Monthly", "Quarterly", "Yearly"):
        got = {(r["store_id"], r["product"]): (r["reason_type"], r["impact"], r["pct_change"])
               for r in rows if r["period_type"] == grain}
        assert got == {
            ("S1", "A"): ("Critical Decline", 3000.0, -50.0),
            ("S1", "B"): ("Full Sales Drop", 3000.0, -100.0),
        }


def test_period_summary(sales):
    rows = {r["period_type"]: r for r in D.period_summary(sales).collect()}
    assert rows["Yearly"]["previous_period"] == "2023" and rows["Yearly"]["current_period"] == "2024"
    assert rows["Monthly"]["previous_period"] == "2023-12" and rows["Quarterly"]["current_period"] == "2024Q1"
    assert all(r["critical_rows"] == 2 and r["note"] is None for r in rows.values())


def test_missing_product_rounds_half_even(sales):
    rows = X.missing_products(sales).collect()
    assert [(r["store_id"], r["product"], r["impact"], r["curr_period"]) for r in rows] == [
        ("S1", "C", 1252.0, "2024-01")
    ]


def test_bundle(sales):
    rows = X.bundle_opportunities(sales).collect()
    got = sorted((r["product"], r["partner"], r["impact"], r["pair_invoices"], r["store_invoices"]) for r in rows)
    assert got == [("A", "B", 1680.0, 3, 5), ("B", "A", 1680.0, 3, 5)]


def test_combined_and_top_products(sales):
    assert X.cross_sell_findings(sales).count() == 3
    combined = FD.combined_findings(sales)
    assert combined.count() == 9
    top = [(r["rank"], r["product"], r["total_impact"]) for r in FD.top_impact_products(combined).collect()]
    assert top == [(1, "A", 10680.0), (2, "B", 10680.0), (3, "C", 1252.0)]


def test_revenue_growth(sales):
    rows = {(r["region"], r["product"]): r["gap"] for r in B.revenue_growth(sales).collect()}
    assert rows == {("North", "B"): 6.0, ("North", "C"): 5.0}
    assert B.peer_benchmarks(sales).first()["median_cell_revenue"] == 3006.0


def test_under_serviced(sales):
    rows = B.under_serviced(sales).collect()
    assert [(r["store_id"], r["gap_invoices"]) for r in rows] == [("S4", 0.75)]
    assert rows[0]["est_uplift"] == pytest.approx(0.75 * 18012 / 11)
    assert B.peer_benchmarks(sales).first()["p25_store_invoices"] == 1.75


def test_regions(sales):
    rows = {r["region"]: r["rev_per_invoice"] for r in B.high_potential_regions(sales).collect()}
    assert rows["North"] == 1875.125 and rows["South"] == pytest.approx(1003.6667, abs=1e-4)
    assert [r["region"] for r in B.top_regions(B.high_potential_regions(sales)).collect()] == ["North", "South"]


def test_visits(sales):
    rows = {r["store_id"]: (r["visit_gap"], r["priority"]) for r in B.visit_optimisation(sales).collect()}
    assert rows == {"S1": (1.5, "High"), "S2": (0.0, "Normal"), "S3": (0.0, "Normal"), "S4": (0.5, "Normal")}
    bench = B.peer_benchmarks(sales).first()
    assert (bench["median_visit_freq"], bench["median_store_revenue"]) == (2.5, 2506.0)


def test_productivity(sales):
    rows = {r["salesperson_code"]: (r["rev_per_call_min"], r["productivity_gap"])
            for r in B.salesperson_productivity(sales).collect()}
    assert rows["R1"] == (1200.0, 0.0) and rows["R2"] == (150.05, 0.0)
    assert rows["R3"][0] == pytest.approx(67.0333, abs=1e-4) and rows["R3"][1] == pytest.approx(41.5083, abs=1e-4)
    assert rows["R4"] == (0.0, pytest.approx(108.5417, abs=1e-4))


def test_scope_summary(sales):
    row = B.scope_summary(sales).first()
    assert row["total_revenue_gap"] == 11.0 and (row["gap_regions"], row["gap_products"]) == (1, 2)
    assert row["under_serviced_stores"] == 1 and row["best_region"] == "North"
    assert row["high_priority_stores"] == 1 and row["below_median_salespeople"] == 2
