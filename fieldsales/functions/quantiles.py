"""Exact and approximate quantiles per scope, without gathering a population in one task.

Spark's exact ``percentile`` merges every value of a group in one task. Peer
benchmarks are taken over stores, cells and salespeople, whose number grows
with the data, so the exact quantile here works in three distributed steps:

1. a mergeable sketch (``percentile_approx``) brackets the wanted rank with two
   values a little below and above it;
2. one aggregation counts the values below the bracket and checks that the
   bracket really holds the wanted ranks (if not, the whole population is used);
3. only the distinct values inside the bracket, with their counts, are ranked
   by a running sum — a tiny slice of the population, ties collapsed.

The answer is the linearly interpolated quantile at position ``q * (N - 1)`` of
the ascending values, the usual "exact" definition (1, 2, 3, 10 give 1.75 at
0.25). Several quantiles — of different columns, tables or fractions — are
computed together in one pass over a long table of (name, value) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.functions.scoped import attach

SKETCH_ACCURACY = 10000
BRACKET = 0.002


def _pick(qs: list[float], by_q: Column, values: list[Column]) -> Column:
    out = values[0]
    for q, v in zip(qs[1:], values[1:]):
        out = F.when(by_q == F.lit(q), v).otherwise(out)
    return out


def _quantiles(v: DataFrame, keys: list[str], qs: list[float]) -> DataFrame:
    """Exact quantiles of ``_v`` per ``keys``; each row's fraction ``_q`` is one of ``qs``."""
    brackets = [x for q in qs for x in (max(0.0, q - BRACKET), min(1.0, q + BRACKET))]
    b = F.col("_b")
    stats = v.groupBy(*keys, "_q").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", brackets, SKETCH_ACCURACY).alias("_b"),
    ).select(
        *keys, "_q", "_n",
        _pick(qs, F.col("_q"), [b[2 * i] for i in range(len(qs))]).alias("_b0"),
        _pick(qs, F.col("_q"), [b[2 * i + 1] for i in range(len(qs))]).alias("_b1"),
        (F.col("_q") * (F.col("_n") - 1)).alias("_pos"),
    ).withColumns({"_lo_rank": F.floor("_pos"), "_hi_rank": F.ceil("_pos")}).drop("_q")
    with_bounds = attach(v.drop("_q"), stats, keys)
    check = with_bounds.groupBy(*keys).agg(
        F.count_if(F.col("_v") < F.col("_b0")).alias("_below"),
        F.count_if(F.col("_v") <= F.col("_b1")).alias("_upto"),
        F.first("_lo_rank").alias("_lo_rank"),
        F.first("_hi_rank").alias("_hi_rank"),
    ).select(
        *keys,
        ((F.col("_below") <= F.col("_lo_rank")) & (F.col("_upto") > F.col("_hi_rank"))).alias("_ok"),
        "_below",
    )
    scoped = attach(with_bounds, check, keys)
    in_bracket = F.when(
        F.col("_ok"), F.col("_v").between(F.col("_b0"), F.col("_b1"))
    ).otherwise(F.lit(True))
    offset = F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0))
    counts = (
        scoped.where(in_bracket)
        .groupBy(*keys, "_v")
        .agg(
            F.count(F.lit(1)).alias("_c"),
            F.first(offset).alias("_off"),
            F.first("_lo_rank").alias("_lo_rank"),
            F.first("_hi_rank").alias("_hi_rank"),
            F.first("_pos").alias("_pos"),
        )
    )
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_end", F.col("_off") + F.sum("_c").over(w))
    picked = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_end") > F.col("_lo_rank"), F.col("_v"))).alias("_lo"),
        F.min(F.when(F.col("_end") > F.col("_hi_rank"), F.col("_v"))).alias("_hi"),
        F.first(F.col("_pos") - F.col("_lo_rank")).alias("_frac"),
    )
    return picked.select(*keys, (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias("_value"))


def long_values(df: DataFrame, specs: Sequence[tuple[str, str, float]], by: Sequence[str] = ()) -> DataFrame:
    """Rows (``by``, _name, _q, _v): one per row of ``df`` and (name, column, q) spec."""
    arr = F.array(*[
        F.struct(F.lit(name).alias("_name"), F.lit(float(q)).alias("_q"), F.col(col).cast("double").alias("_v"))
        for name, col, q in specs
    ])
    return df.select(*by, F.explode(arr).alias("_s")).select(*by, "_s._name", "_s._q", "_s._v")


def exact_quantiles(
    long: DataFrame, names: Sequence[str], fractions: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """One row per scope with one column per name, from a long table (see :func:`long_values`).

    ``fractions`` lists every ``_q`` the table holds. Scopes are those with at
    least one value of some name; a name without values in a scope is null.
    """
    by = list(by)
    qs = sorted({float(q) for q in fractions})
    result = _quantiles(long.where(F.col("_v").isNotNull()), [*by, "_name"], qs)
    aggs = [F.max(F.when(F.col("_name") == F.lit(n), F.col("_value"))).alias(n) for n in names]
    return result.groupBy(*by).agg(*aggs) if by else result.agg(*aggs)


def exact_quantile(
    values: DataFrame,
    value: str,
    q: float,
    by: Sequence[str] = (),
    out: str = "quantile",
) -> DataFrame:
    """One row per scope with the exact interpolated ``q`` quantile of ``value``.

    Null values are ignored; scopes without values get no row.
    """
    by = list(by)
    long = long_values(values, [(out, value, q)], by).where(F.col("_v").isNotNull())
    result = _quantiles(long, [*by, "_name"], [float(q)])
    return result.select(*by, F.col("_value").alias(out))


def exact_median(values: DataFrame, value: str, by: Sequence[str] = (), out: str = "median") -> DataFrame:
    return exact_quantile(values, value, 0.5, by, out)


def approx_quantile(
    values: DataFrame,
    value: str,
    q: float,
    by: Sequence[str] = (),
    out: str = "quantile",
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """One row per scope with a sketch-based ``q`` quantile (rank error about 1/accuracy)."""
    by = list(by)
    return values.groupBy(*by).agg(
        F.percentile_approx(F.col(value).cast("double"), q, accuracy).alias(out)
    )
