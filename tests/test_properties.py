"""Results do not depend on row order or partitioning, and basic laws hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldsales.operators import benchmarks as B
from fieldsales.operators import cross_sell as X
from fieldsales.operators import decline as D
from fieldsales.operators import findings as FD
from fieldsales.operators.cleaning import clean_invoice_lines, cleaning_rejects
from fieldsales.plans import jobs
from tests.compare import rows


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    df = jobs.raw_lines(spark, f"{data_dir}/odd").cache()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def sales(raw):
    df = clean_invoice_lines(raw).cache()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def shuffled(sales):
    df = sales.orderBy(F.xxhash64(*sales.columns)).repartition(5).cache()
    yield df
    df.unpersist()


@pytest.mark.parametrize("analysis", [
    D.decline_findings, X.cross_sell_findings, B.under_serviced, B.visit_optimisation, FD.combined_findings,
])
def test_order_and_partitioning_do_not_matter(sales, shuffled, analysis):
    assert rows(analysis(sales).collect()) == rows(analysis(shuffled).collect())


def test_cleaning_accounts_for_every_row(raw, sales):
    assert sales.count() + cleaning_rejects(raw).count() == raw.count()


def test_gaps_never_negative_and_keys_unique(sales):
    assert B.revenue_growth(sales, keep_all=True).where("gap < 0").count() == 0
    assert B.salesperson_productivity(sales).where("productivity_gap < 0").count() == 0
    decl = D.decline_findings(sales)
    assert decl.count() == decl.select("store_id", "product", "analysis_type").distinct().count()
    cross = X.cross_sell_findings(sales)
    assert cross.count() == cross.select("store_id", "product", "reason_type").distinct().count()
    pairs = X.basket_pair_counts(sales)
    assert pairs.where("pair_invoices > store_invoices OR product_a >= product_b").count() == 0
