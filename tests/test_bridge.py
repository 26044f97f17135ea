"""The parts of a revenue change: on a table worked out by hand, and against plain SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldsales.operators.bridge import PARTS, REVENUE_BRIDGE_SQL, revenue_bridge
from fieldsales.plans import jobs
from tests.compare import duck
from tests.golden import golden_sales

# Invented lines: store, invoice, date, product, line total. Each has quantity 1 unless changed below.
LINES = [
    ("S1", "I1", "2023-12-05", "A", "100"), ("S1", "I2", "2024-01-09", "A", "120"), ("S1", "I3", "2024-01-10", "A", "120"),
    ("S2", "I4", "2023-12-06", "A", "50"),
    ("S3", "I5", "2023-12-07", "A", "30"), ("S3", "I6", "2024-01-11", "B", "40"),
    ("S4", "I7", "2024-01-12", "B", "7"),
]


def parts(row):
    return {name: row[name] for name in PARTS if row[name]}


def test_each_part(spark):
    sales = golden_sales(spark, LINES)
    rows = {(r.period_type, r.product): r for r in revenue_bridge(sales).collect()}
    assert len(rows) == 6
    for grain in ("Monthly", "Quarterly", "Yearly"):
        assert parts(rows[grain, "A"]) == {"lost_stores": -50.0, "dropped": -30.0, "volume": 100.0, "price": 40.0}
        assert parts(rows[grain, "B"]) == {"added": 40.0, "new_stores": 7.0}
    assert (rows["Quarterly", "A"].prev_period, rows["Quarterly", "A"].curr_period) == ("2023Q4", "2024Q1")


def test_returns_leave_no_price(spark):
    returned = golden_sales(spark, LINES).withColumn("qty", F.when(F.col("invoice_no") == "I1", -1.0).otherwise(F.col("qty")))
    row = revenue_bridge(returned).where("period_type = 'Yearly' and product = 'A'").first()
    assert parts(row) == {"lost_stores": -50.0, "dropped": -30.0, "other": 140.0}


@pytest.mark.parametrize("where", ["year = 2023", "false"])
def test_one_period_has_nothing_to_compare(spark, where):
    assert revenue_bridge(golden_sales(spark, LINES).where(where)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_against_plain_sql(spark, data_dir, tables):
    got = jobs.revenue_bridge(spark, f"{data_dir}/{tables}").collect()
    found = duck(f"{data_dir}/{tables}").sql(REVENUE_BRIDGE_SQL)
    assert found.columns == list(got[0].asDict())
    want = {(row[0], row[3]): row for row in found.fetchall()}
    assert len(got) == len(want)
    for row in got:
        expected = want[row.period_type, row.product]
        assert tuple(row[:6]) == expected[:6]
        assert list(row[6:]) == pytest.approx(expected[6:], abs=0.001)
        assert sum(row[6:]) == pytest.approx(float(row.curr_revenue - row.prev_revenue), abs=0.01)
