"""Checks and Arrow conversion of embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for a vector that has components, all of them finite numbers."""
    values = F.transform(vector, lambda x: x.cast("double"))
    # Only finite numbers give 0 here; null and NaN don't equal it.
    return F.coalesce((F.size(vector) > 0) & F.forall(values, lambda x: F.coalesce(x * 0.0 == 0.0, F.lit(False))), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
