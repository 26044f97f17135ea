"""Sampling documents so that sources, languages and topics reach target shares."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.workspace import Workspace

NONE = "(none)"


def sample_to_targets(
    docs: DataFrame,
    workspace: Workspace,
    margins: dict[str, Column],
    flatten: float = 0.5,
    keep: float = 0.5,
    passes: int = 10,
    seed: int = 7,
    targets: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """A sample of ``docs`` whose token shares follow a target for every margin.

    ``margins`` maps a name (such as source, language or topic) to the
    expression of its value. ``targets`` may give a table ``value``, ``share`` for
    a margin; elsewhere a value's target share is its present share to the power
    ``flatten``, scaled to sum to 1, which lifts rare values. The sample is to
    hold the part ``keep`` of all tokens.

    Documents are counted by cell (one value of each margin), and the cells'
    token weights are fitted to one margin after the other, ``passes`` times,
    never beyond the tokens that a cell has. A document is then taken if a hash
    of its doc_id falls below its cell's weight divided by the cell's tokens, so
    a run can be repeated, and repeated rows are taken or left together.

    Returns the sampled rows with all their columns and ``mix_tokens``,
    ``mix_probability`` and one column ``mix_<name>`` for each margin, replacing
    columns of those names. A token is a word; a text without words counts as
    one. A null margin value is a value of its own. An empty table gives no rows.
    """
    names = [f"mix_{name}" for name in margins]
    values = [F.coalesce(value.cast("string"), F.lit(NONE)).alias(n) for n, value in zip(names, margins.values())]
    marked = docs.select(F.struct("*").alias("row"), *values, token_count(F.col("text")).alias("mix_tokens"))
    cells = workspace.keep(marked.groupBy(*names).agg(F.sum("mix_tokens").cast("double").alias("tokens")), "cells")
    given = {f"mix_{name}": table for name, table in (targets or {}).items()}
    shares = [
        workspace.keep(given.get(n, _flattened(cells, n, flatten)).select(F.col("value").alias(n), "share"), "targets")
        for n in names
    ]
    fitted = fit_cells(cells, workspace, names, shares, keep, passes)
    chances = fitted.select(*names, (F.col("weight") / F.col("tokens")).alias("mix_probability"))
    draw = F.xxhash64(F.lit(seed), F.col("row.doc_id")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    added = [*names, "mix_tokens", "mix_probability"]
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return marked.join(chances, names).where(draw < F.col("mix_probability")).select(*own, *added)


def token_count(text: Column) -> Column:
    """The number of words in a text, at least 1."""
    return F.greatest(F.size(F.split(F.trim(F.coalesce(text.cast("string"), F.lit(""))), r"\s+")), F.lit(1)).cast("bigint")


def _flattened(cells: DataFrame, name: str, power: float) -> DataFrame:
    return cells.groupBy(F.col(name).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))


def fit_cells(
    cells: DataFrame, workspace: Workspace, names: Sequence[str], shares: Sequence[DataFrame], keep: float, passes: int, tolerance: float = 0.001
) -> DataFrame:
    """Iterative proportional fitting of the cells' ``tokens`` to the margins' ``share``.

    Returns ``cells`` with ``weight``, at most ``tokens``. Values without a
    target get nothing. Each pass is written, so its plan stays short; there are
    ``passes`` of them, or fewer if one moves no weight by more than ``tolerance``
    of its cell's tokens.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    fitted = cells.withColumn("weight", F.col("tokens") * F.lit(keep))
    for name, share in zip(names, shares):
        whole = share.agg(F.sum("share")).first()[0] or 1.0
        goal = share.select(name, (F.col("share") * F.lit(keep * total / whole)).alias(f"_goal_{name}"))
        fitted = fitted.join(goal, name, "left")
    for _ in range(passes):
        fitted = fitted.withColumn("_before", F.col("weight"))
        for name in names:
            now = fitted.groupBy(name).agg(F.sum("weight").alias("_now"))
            factor = F.coalesce(F.try_divide(f"_goal_{name}", "_now"), F.lit(0.0))
            fitted = fitted.join(now, name).withColumn("weight", F.least("tokens", F.col("weight") * factor)).drop("_now")
        fitted = workspace.keep(fitted, "fitted")
        moved = fitted.agg(F.max(F.abs(F.col("weight") - F.col("_before")) / F.col("tokens"))).first()[0]
        if not moved or moved < tolerance:
            break
    return fitted.select(*names, "tokens", "weight")


def vocabulary_topic(text: Column, topics: int = 8, least_chars: int = 7) -> Column:
    """A topic for texts that come without one: the group that most of a text's long words belong to.

    Words are dealt to ``topics`` groups by a hash. The words that a text repeats
    decide its group, so texts about the same things tend to share it. Texts
    without long words, and null, have no topic (null).
    """

    @F.pandas_udf("string")
    def topic(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([_leading_topic(text or "", topics, least_chars) for text in batch], dtype=object)

    return topic(text)


def _leading_topic(text: str, topics: int, least_chars: int) -> str | None:
    counts = [0] * topics
    for word in text.lower().split():
        if len(word) >= least_chars:
            counts[crc32(word.encode()) % topics] += 1
    return f"topic {counts.index(max(counts))}" if any(counts) else None
