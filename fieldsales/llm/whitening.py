"""Whitening of embeddings: uncorrelated components of equal variance.

The vectors are whole numbers, as quantised embeddings are, so that equal vectors
can be told and sums are exact however the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.workspace import Workspace

# Directions whose variance is a smaller part of the largest one are rounding errors.
LEAST_VARIANCE = 1e-13
SCHEMA = "vec_id bigint, deviation decimal(38,0), whitened array<double>"


@dataclass
class Centre:
    """The mean of ``count`` vectors: a whole part, and a rest to be divided by ``count``."""

    count: int
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.whole) - self.rest / self.count

    def deviations(self, rows: np.ndarray) -> list[int]:
        """Each row's squared distance from the mean times ``count`` squared, which is a whole number."""
        near = rows - self.whole
        squares, products = (near * near).sum(axis=1).tolist(), (near @ self.rest).tolist()
        last = sum(rest * rest for rest in self.rest.tolist())
        return [self.count * (self.count * square - 2 * product) + last for square, product in zip(squares, products)]


def whiten(vectors: DataFrame, workspace: Workspace, components: int = 16) -> DataFrame:
    """Every vector's first ``components`` whitened components, learned from the distinct vectors.

    ``vectors`` needs ``vec_id`` and ``embedding``, an array of whole numbers. Rows
    whose embedding is null, empty or holds a null are left out, and so are those of
    another length than most have (on a tie, the longest). Repeated vectors count
    once in the fit; all of their rows are returned. Returns ``vec_id``, ``n``
    (distinct vectors), ``deviation`` (n² times the squared distance from the
    mean), ``whitened``, and for the whole fit ``explained`` (each component's share
    of the variance) and ``identity_error`` (how far the covariance of the whitened
    distinct vectors is from the identity). Components with no variance are left
    out, so there are none if all vectors are equal.
    """
    whole = F.col("embedding").cast("array<bigint>").alias("embedding")
    rows = vectors.select(F.col("vec_id").cast("bigint"), whole).where((F.size("embedding") > 0) & F.forall("embedding", F.isnotnull))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    rows = rows.where(F.size("embedding") == length)
    distinct = workspace.keep(rows.select("embedding").distinct(), "distinct_vectors")

    count = distinct.count()
    sums = add_up(distinct, lambda x: x.sum(axis=0), length, "bigint")
    centre = Centre(count, *np.divmod(sums, max(count, 1)))
    scatter = add_up(distinct, lambda x: _products(centre.centred(x)), length * length, "double").reshape(length, length)
    variances, directions = principal_components(scatter / max(count, 1))
    explained = variances / max(variances.sum(), 1e-300)
    scaled = (directions / np.sqrt(variances))[:, :components]
    spread = add_up(distinct, lambda x: _products(centre.centred(x) @ scaled), scaled.shape[1] ** 2, "double")
    error = np.abs(spread / max(count, 1) - np.eye(scaled.shape[1]).ravel()).max(initial=0.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["embedding"], length)
            deviations = pa.array(centre.deviations(x), pa.decimal128(38, 0))
            whitened = pa.array(list(centre.centred(x) @ scaled), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], deviations, whitened], ["vec_id", "deviation", "whitened"])

    return rows.mapInArrow(project, SCHEMA).select(
        "vec_id", F.lit(count).cast("bigint").alias("n"), "deviation", "whitened",
        F.lit([float(x) for x in explained[:components]]).cast("array<double>").alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _products(x: np.ndarray) -> np.ndarray:
    return (x.T @ x).ravel()


def add_up(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum of ``values``, ``size`` numbers for a matrix of vectors, over all of ``vectors``.

    Each task adds up its own vectors; executors then add up the tasks, so the
    driver gets ``size`` numbers whatever the number of tasks.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = values(_matrix(batch["embedding"], batch["embedding"].value_lengths()[0].as_py()))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "value"])

    sums = vectors.mapInArrow(scan, f"at bigint, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    added = np.zeros(size, np.int64 if kind == "bigint" else np.float64)
    for row in sums.collect():
        added[row["at"]] = row["value"]
    return added


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues by falling size, and their unit eigenvectors as columns.

    The covariance is first factored, then the factor's columns are turned until
    they are orthogonal. Their norms are the roots of the eigenvalues, which
    keeps small ones as accurate as large ones. The largest entry of each
    eigenvector is positive.
    """
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    norms = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norms, kind="stable")
    directions = columns[:, order] / norms[order]
    if directions.size:
        largest = np.abs(directions).argmax(axis=0)
        directions *= np.sign(directions[largest, np.arange(len(order))])
    return norms[order] ** 2, directions


def pivoted_cholesky(covariance: np.ndarray) -> np.ndarray:
    """A factor whose product with its own transpose is ``covariance``.

    Each step takes the row with the largest variance left. With the rows in the
    order in which they were taken the factor is lower triangular; here they stay
    in place. It has as many columns as the covariance has directions.
    """
    left = covariance.diagonal().copy()
    floor = left.max(initial=0.0) * LEAST_VARIANCE
    factor = np.zeros((len(left), 0))
    while factor.shape[1] < len(left) and left.max() > floor:
        row = int(left.argmax())
        column = (covariance[:, row] - factor @ factor[row]) / np.sqrt(left[row])
        column[left == -np.inf] = 0
        factor = np.column_stack([factor, column])
        left = left - column**2
        left[row] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray, most_sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated, two at a time, until all are orthogonal (one-sided Jacobi).

    In a sweep every two columns meet once. Pairs that share no column are
    turned together.
    """
    turned = factor.copy()
    # An odd column out meets nobody; its number is one too high.
    seats = np.arange(factor.shape[1] + factor.shape[1] % 2)
    half = len(seats) // 2
    for _ in range(most_sweeps):
        worst = 0.0
        for _ in range(len(seats) - 1):
            one, other = seats[:half], seats[: half - 1 : -1]
            real = np.maximum(one, other) < factor.shape[1]
            one, other = one[real], other[real]
            a, b = turned[:, one], turned[:, other]
            products = (a * b).sum(axis=0)
            sizes = (a * a).sum(axis=0), (b * b).sum(axis=0)
            slants = np.abs(products) / np.sqrt(np.maximum(sizes[0] * sizes[1], 1e-300))
            worst = max(worst, slants.max(initial=0.0))
            ratio = (sizes[1] - sizes[0]) / (2 * np.where(products == 0, 1.0, products))
            tangent = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1.0, ratio))
            tangent = np.where(slants > 1e-16, tangent, 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            turned[:, one], turned[:, other] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            seats[1:] = np.roll(seats[1:], 1)
        if worst < 1e-15:
            break
    return turned
