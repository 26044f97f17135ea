"""Arrow batches of fewer rows than Spark sends."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a task holds the results of few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
