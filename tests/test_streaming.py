"""Streaming jobs end equal to their batch versions, across restarts and replays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldsales.operators import cleaning as C
from fieldsales.operators import kpis as K
from fieldsales.operators import periods as PR
from fieldsales.streaming import sales as ST
from tests.compare import rows


def _waves(df, n):
    return df.randomSplit([1.0] * n, seed=7)


def _land(df, folder, i):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/wave={i}")


def _same(a, b):
    assert rows(a.collect()) == rows(b.select(*a.columns).collect())


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.001/invoice_lines.parquet").cache()
    yield df
    df.unpersist()


def test_kpis_resume_and_replay(spark, raw, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    waves = _waves(raw, 3)
    _land(waves[0], landing, 0)
    _land(waves[1], landing, 1)
    ST.streaming_sales_kpis(spark, landing, state, max_files_per_trigger=1)
    _land(waves[2], landing, 2)
    ST.streaming_sales_kpis(spark, landing, state, max_files_per_trigger=1)
    again = ST.streaming_sales_kpis(spark, landing, state, max_files_per_trigger=1)
    _same(again, K.sales_kpis(C.clean_invoice_lines(raw)))


def test_monthly_revenue_accepts_late_lines(spark, raw, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    clean = C.clean_invoice_lines(raw)
    # Late lines: the last wave holds the oldest months, arriving after newer ones.
    cut = clean.agg(F.percentile_approx("sale_date", 0.3)).first()[0]
    dates = raw.withColumn("_d", C._typed_columns()["sale_date"])
    _land(dates.where(F.col("_d").isNull() | (F.col("_d") >= cut)).drop("_d"), landing, 0)
    ST.streaming_period_revenue(spark, landing, state)
    _land(dates.where(F.col("_d") < cut).drop("_d"), landing, 1)
    got = ST.streaming_period_revenue(spark, landing, state)
    want = PR.store_product_period_revenue(clean).where(F.col("period_type") == "Monthly").drop("period_type")
    _same(got, want)


@pytest.fixture(scope="module")
def uploads(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/upload_files.parquet")
