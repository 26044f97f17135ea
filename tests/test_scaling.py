"""Plans that must not grow faster than the tables they read."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldsales.functions.scoped import attach
from fieldsales.operators import assignments, cross_sell, decline, periods, recommend
from fieldsales.operators.cleaning import clean_invoice_lines
from fieldsales.schema import CLEAN_SCHEMA, DECLINE_KEYS, FINDINGS_COLUMNS, RAW_SCHEMA
from fieldsales.sources import storage
from fieldsales.sources.raw import CLEANED_BYTES


@pytest.fixture(scope="module")
def sales(spark):
    """Made-up lines: three stores, each with two products on four invoices of three months."""
    empty = dict.fromkeys(CLEAN_SCHEMA.names)
    rows = []
    for store in range(3):
        for n, month in enumerate((1, 1, 2, 3)):
            for product in ("tea", "rice"):
                rows.append(empty | {
                    "store_id": f"S{store}", "store_name": "shop", "region": "North", "regional_manager": "Ann", "salesperson_name": f"Bo{n % 2}",
                    "salesperson_code": f"P{n % 2}", "store_latitude": 1.0, "store_longitude": 2.0, "product": product, "invoice_no": f"I{store}{n // 2}",
                    "line_total": Decimal(10), "sale_date": date(2024, month, 5), "year": 2024, "quarter": "2024Q1", "month": f"2024-0{month}", "month_num": month,
                })
    return spark.createDataFrame([tuple(row[c] for c in CLEAN_SCHEMA.names) for row in rows], CLEAN_SCHEMA)


def plan(df, executed: bool = False) -> str:
    query = df._jdf.queryExecution()
    return (query.executedPlan() if executed else query.optimizedPlan()).toString()


def replicates(df) -> bool:
    return "explode(sequence" in plan(df) or "_salt" in plan(df)


def test_per_scope_tables_are_joined_as_they_are(spark):
    per_scope = spark.createDataFrame([("a", 1)], "scope string, figure int")
    rows = spark.createDataFrame([("a", "x"), ("b", "y")], "scope string, name string")
    joined = attach(rows, per_scope, ["scope"], "left")
    assert not replicates(joined)
    assert {tuple(r) for r in joined.select("name", "figure").collect()} == {("x", 1), ("y", None)}


def test_assignments_need_no_join(sales):
    found = assignments.store_assignments(sales)
    assert "Join" not in plan(found)
    assert {r.salespeople for r in found.collect()} == {2}


def test_recommendations_do_not_replicate_the_catalogue(sales):
    assert not replicates(recommend.recommended_products(sales))


def test_missing_products_shuffle_no_candidates(sales):
    assert "LeftAnti" not in plan(cross_sell.missing_products(sales))


def test_periods_are_summed_after_one_shuffle(sales):
    found = periods.store_product_period_revenue(sales)
    assert plan(found, executed=True).count("Exchange") == 1
    quarterly = {(r.period, r.invoices, r.revenue) for r in found.where("period_type = 'Quarterly'").collect()}
    assert quarterly == {("2024Q1", 2, Decimal(20))}


def test_decline_shuffles_lines_not_their_expansion(sales):
    text = plan(decline.decline_history(sales), executed=True)
    moved = [line for line in text.splitlines() if "Exchange hashpartitioning" in line and "invoice_no" in line]
    assert not moved


@pytest.mark.parametrize("columns", [["*"], ["month", *DECLINE_KEYS, "invoice_no", "line_total"]])
def test_cleaning_is_compiled_by_the_jvm(spark, columns):
    """The JVM only interprets methods of more than 8000 bytes."""
    lines = clean_invoice_lines(spark.createDataFrame([], RAW_SCHEMA).select("*", F.rand().alias("_r")).drop("_r")).select(*columns)
    code = spark._jvm.PythonSQLUtils.explainString(lines._jdf.queryExecution(), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)), default=0) < 8000


def test_lines_of_many_periods_stay_spread(spark, sales):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert periods.store_product_period_revenue(sales).rdd.getNumPartitions() == parts

def test_cleaning_scans_exports_in_small_tasks(spark, tmp_path):
    raw = spark.createDataFrame([("S1", "tea", "2024-05-06")], "store_id string, product string, invoice_date string")
    for c in RAW_SCHEMA.names:
        raw = raw if c in raw.columns else raw.withColumn(c, F.lit(None).cast("string"))
    raw.write.parquet(f"{tmp_path}/lines")
    before, limits = spark.conf.get("spark.sql.files.maxPartitionBytes"), set()

    def clean(lines):
        limits.add(lines.sparkSession.conf.get("spark.sql.files.maxPartitionBytes"))
        assert lines.sparkSession.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
        return clean_invoice_lines(lines)

    assert storage.cleaned_sales_snapshot(spark, f"{tmp_path}/lines", clean, f"{tmp_path}/kept").count() == 1
    assert CLEANED_BYTES in limits
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before

def test_findings_csv_takes_a_fraction_of_its_text(spark, sales, tmp_path):
    found = cross_sell.missing_products(sales).select(*FINDINGS_COLUMNS)
    texts = spark.range(2000).select(*[F.lit("the same text").cast(f.dataType).alias(f.name) if f.dataType.typeName() == "string" else F.lit(1.0).alias(f.name) for f in found.schema])
    storage.write_findings_csv(texts, f"{tmp_path}/findings")
    assert sum(f.stat().st_size for f in (tmp_path / "findings").glob("part-*")) < 2000 * 50
    assert storage.read_findings_csv(spark, f"{tmp_path}/findings").exceptAll(texts).isEmpty()
    assert storage.read_findings_csv(spark, f"{tmp_path}/findings").count() == 2000


def test_declines_shuffle_lines_without_their_store_attributes(spark, sales):
    pairs = spark.createDataFrame([("Monthly", "2024-01", "2024-03")], list(decline.PAIR_COLUMNS))
    found = decline.decline_groups(sales, pairs)
    shuffled = re.findall(r"RepartitionByExpression.*\n.*Project \[(.*)\]", plan(found))
    carried = re.sub(r"\(.*?\)", "", str(shuffled))
    assert shuffled and not any(c in carried for c in ("store_name#", "region#", "store_latitude#"))
    assert found.columns == [*decline.PAIR_COLUMNS, *DECLINE_KEYS, "prev", "cur", "prev_invoices", "cur_invoices"]


def test_product_figures_do_not_sort_lines(spark, sales):
    assert "SortAggregate" not in plan(cross_sell.product_stats(sales), executed=True)
