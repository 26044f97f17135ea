"""Bringing rows with equal keys together in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_COLUMNS = ("key", "low", "high")


def comparison_blocks(rows: DataFrame, spread_by: Column, part_rows: int) -> DataFrame:
    """Rows placed so that every two rows with the same ``key`` share a block.

    Rows whose key is unique are left out. A key with more than ``part_rows``
    rows is dealt into parts by a hash of ``spread_by``, and each pair of parts
    is a block of its own, so one hot key becomes many tasks of bounded size.
    The result has the columns of ``rows`` and ``part``, ``low``, ``high``: the
    row's own part and the two parts that the block compares. Each partition is
    sorted by :data:`BLOCK_COLUMNS`.
    """
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    parts = F.ceil(F.col("_rows") / F.lit(part_rows)).cast("int")
    placed = rows.join(sizes, "key").withColumn("part", F.pmod(F.xxhash64(spread_by), parts).cast("int"))
    paired = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
    return (
        paired.withColumn("low", F.least("part", "_other"))
        .withColumn("high", F.greatest("part", "_other"))
        .drop("_other", "_rows")
        .repartition(*BLOCK_COLUMNS)
        .sortWithinPartitions(*BLOCK_COLUMNS)
    )


def whole_blocks(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...], least_rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``least_rows`` rows that never cut a run of equal ``columns`` in two.

    ``batches`` is a sorted partition. Only the last table may be smaller.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < least_rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        starts = run_starts(table, columns)
        done = 0
        while (cut := next_cut(starts, done, least_rows)) is not None:
            yield table.slice(done, cut - done)
            done = cut
        held = table.slice(done).to_batches()
        rows = table.num_rows - done
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def run_starts(table: pa.Table, columns: tuple[str, ...]) -> np.ndarray:
    """The positions at which a new run of equal values in ``columns`` begins."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for name in columns:
        values = table[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def next_cut(starts: np.ndarray, done: int, least_rows: int) -> int | None:
    """The first run start that leaves at least ``least_rows`` rows after ``done``."""
    at = np.searchsorted(starts, done + least_rows)
    return int(starts[at]) if at < len(starts) else None
