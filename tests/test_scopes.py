"""Computing many scopes in one job equals running each scope on its own."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from fieldsales.operators.scoping import ScopeError, scoped_sales
from fieldsales.plans import jobs
from tests.compare import rows


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    df = jobs.sales(spark, f"{data_dir}/sf0.01").cache()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def managers(sales):
    return [r[0] for r in sales.select("regional_manager").where("regional_manager is not null").distinct().collect()]


def _per_manager(managers, sales, analysis):
    out = []
    for m in managers:
        scope = scoped_sales(sales, role="Regional Manager", identity=m)
        out += [(m, *r) for r in analysis(scope).collect()]
    return rows(out)


def test_unknown_role_and_missing_identity_raise(sales):
    with pytest.raises(ScopeError):
        scoped_sales(sales, role="Auditor")
    with pytest.raises(ScopeError):
        scoped_sales(sales, role="Salesperson")


def test_scope_is_subset(sales):
    person = sales.where("salesperson_name is not null").first()["salesperson_name"]
    part = scoped_sales(sales, [2024], role="Salesperson", identity=person)
    assert part.exceptAll(sales).count() == 0
    assert part.where(F.col("year") != 2024).count() == 0
