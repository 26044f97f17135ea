"""Bounded samples of labelled documents for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its doc_id's digits, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(labelled: DataFrame, label: str, per_label: int, most_labels: int = 1000, seed: int = 11) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each label value (all, if there are fewer), and the number of rows of each value.

    Rows are chosen by a hash of their doc_id, the same in every run. The counts
    of the ``most_labels`` commonest values come to the driver; rarer values of a
    column with more of them, which are errors rather than labels, have no part.
    """
    common = labelled.groupBy(label).count().orderBy(F.desc("count"), label).limit(most_labels)
    counts = {row[label]: row["count"] for row in common.collect()}
    if not counts:
        return labelled, counts
    share = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, min(1.0, per_label / n))])
    draw = F.xxhash64(F.lit(seed), "doc_id").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return labelled.where(draw < F.try_element_at(share, F.col(label))), counts
