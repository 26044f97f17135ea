"""The distributed exact quantile against a brute-force one, including ties and small groups."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldsales.functions.quantiles import exact_quantile


def brute(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_textbook_quartile(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert exact_quantile(df, "x", 0.25).first()[0] == 1.75


def test_many_groups_with_heavy_ties(spark):
    rng = np.random.default_rng(3)
    rows = [("hot", float(v)) for v in rng.integers(0, 4, 5000)]
    rows += [("wide", float(v)) for v in rng.normal(size=3000)]
    rows += [("one", 5.0), ("two", 1.0), ("two", 2.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    for q in (0.25, 0.5):
        got = {r["g"]: r["quantile"] for r in exact_quantile(df, "x", q, ["g"]).collect()}
        assert "nulls" not in got
        for g in ("hot", "wide", "one", "two"):
            assert got[g] == brute([x for k, x in rows if k == g], q)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60), st.sampled_from([0.25, 0.5]))
def test_matches_brute_force(spark, values, q):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    assert exact_quantile(df, "x", q).first()[0] == brute([float(v) for v in values], q)
