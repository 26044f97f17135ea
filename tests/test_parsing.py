"""Parsing of dirty export values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldsales.functions import parsing as P

DATES = [
    ("03/04/2024", dt.date(2024, 4, 3)),
    ("03/04/2024 10:00", dt.date(2024, 4, 3)),
    ("3/4/2024", dt.date(2024, 4, 3)),
    ("03/04/2024 9:05:33", dt.date(2024, 4, 3)),
    ("2024-03-04", dt.date(2024, 3, 4)),
    ("  2024-03-25 ", dt.date(2024, 3, 25)),
    ("31/02/2024", None),
    ("30/13/2023", None),
    ("00/00/0000", None),
    ("soon", None),
    ("TBD", None),
    ("", None),
    ("N/A", None),
    ("2024/03/04", None),
    ("03/04/2024abc", None),
    (None, None),
]

VISITS = [
    ("3x", 3.0), ("2/week", 2.0), ("1.5", 1.5), ("-2", 2.0), ("5 / month", 5.0),
    ("weekly", 0.0), ("approx. 3", 0.0), ("1.2.3", 0.0), ("", 0.0), (None, 0.0), ("NA", 0.0),
]

CALLS = [
    ("00:12:30", 12.5), ("5:30", 330.0), ("15", 15.0), ("15.5", 15.5), ("1:00:00:99", 60.0),
    (" 12:30 ", 750.0), ("1:", 0.0), ("1:02:xx", 0.0), ("15 min", 0.0), ("5d", 0.0),
    ("", 0.0), (None, 0.0), ("n/a", 0.0), ("1e1:00", 600.0),
]

MEASURES = [
    ("-50", -50.0), ("1e3", 1000.0), ("  120.50", 120.5), ("1,250.00", 0.0), ("abc", 0.0),
    ("-", 0.0), ("", 0.0), (None, 0.0), ("None", 0.0), ("+7", 7.0), ("nan", 0.0), ("inf", 0.0),
]


def _apply(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r[0] for r in df.select(expr(F.col("raw"))).collect()]


@pytest.mark.parametrize("table,expr", [
    (DATES, P.parse_sale_date),
    (VISITS, P.parse_visit_count),
    (CALLS, P.parse_call_minutes),
    (MEASURES, P.coerce_number),
])
def test_dirty_values(spark, table, expr):
    got = _apply(spark, [v for v, _ in table], expr)
    assert got == [want for _, want in table]


def test_missing_tokens(spark):
    values = ["N/A", "NA", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A", "<NA>", "", None, " NA", "x"]
    got = _apply(spark, values, P.is_missing)
    assert got == [True] * 12 + [False, False]


def test_money_is_exact(spark):
    got = _apply(spark, ["131072.01", "0.10", "1e3", "abc"], P.coerce_money)
    assert [str(v) for v in got] == ["131072.01", "0.10", "1000.00", "0.00"]


def test_coordinates_are_null_when_unreadable(spark):
    assert _apply(spark, ["12.5", " -7.25 ", "12,5", "", None], P.parse_coordinate) == [12.5, -7.25, None, None, None]
