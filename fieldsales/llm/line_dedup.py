"""Removing lines that an earlier document already holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.text_parts import comparison_key, gather_positions, key_hashes, rebuild_texts, text_or_empty, without_end_blanks, without_parts
from fieldsales.llm.workspace import Workspace

HASHES = ["h1", "h2"]


class LineIndex:
    """The keys of all lines seen so far, as levels of sorted runs.

    Each batch adds one run to the first level. Before the next batch is compared,
    a level that has ``fan_in`` runs is merged into one run of the next level. A key
    is thus rewritten only as often as there are levels, a search reads few runs
    however many batches came, and nothing is merged that no batch will search.
    """

    def __init__(self, workspace: Workspace, fan_in: int = 2):
        self.workspace = workspace
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = [[]]

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` whose hashes are in no run."""
        self._compact()
        for run in (run for level in self.levels for run in level):
            keys = keys.join(run, HASHES, "left_anti")
        return keys

    def add(self, keys: DataFrame) -> DataFrame:
        """Store keys that are in no run yet as a run, and return them."""
        run = self._write(keys)
        self.levels[0].append(run.select(*HASHES))
        return run

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) < self.fan_in:
                return
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(reduce(DataFrame.union, runs)))
            self.levels[level] = []

    def _write(self, keys: DataFrame) -> DataFrame:
        return self.workspace.keep(keys.repartition(*HASHES).sortWithinPartitions(*HASHES), "line_run")


def drop_repeated_lines(
    docs: DataFrame, workspace: Workspace, least_chars: int = 10, batches: int = 4
) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``.

    A line's key is the line without white space at its ends and with A-Z in
    lower case. Of a key with at least ``least_chars`` characters, only the
    lines in the document with the smallest ``doc_id`` stay, including repeats
    within that document. All columns are kept; ``n_lines`` (before) and
    ``n_dropped`` are added, replacing columns of those names.

    Documents are taken in ``batches`` ranges of ascending ``doc_id``. Each batch
    is compared with the :class:`LineIndex` of the earlier ones and then added.

    Null and empty texts are one empty line. A row whose doc_id is null keeps all
    its lines and removes none elsewhere. Repeated rows lose the same lines.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    index = LineIndex(workspace)
    dropped = None
    for within in doc_ranges(texts, batches):
        lines = workspace.keep(_long_lines(texts.where(within), least_chars), "lines")
        first = lines.groupBy(*HASHES).agg(F.min("doc_id").alias("doc_id"))
        kept = index.add(index.unseen(first))
        gone = lines.join(kept, [*HASHES, "doc_id"], "left_anti").select("doc_id", "text_hash", "at")
        dropped = gone if dropped is None else dropped.union(gone)
    dropped = workspace.keep(gather_positions(dropped), "dropped_lines")
    lines = F.split("text", "\n")
    counts = {"n_lines": F.size(lines), "n_dropped": F.coalesce(F.size("gone"), F.lit(0))}
    return rebuild_texts(docs, dropped, without_parts(lines, F.col("gone"), "\n"), counts)


def doc_ranges(docs: DataFrame, ranges: int) -> list:
    """Conditions that cut the documents into ranges of ascending doc_id of about equal size."""
    shares = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(docs.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", shares, 0.01)))
    at = F.col("doc_id")
    bounds = [None, *cuts, None]
    return [
        (F.lit(True) if low is None else at > low) & (F.lit(True) if high is None else at <= high)
        for low, high in zip(bounds, bounds[1:])
    ]


def _long_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """Each line with a key of ``least_chars`` or more: its document, position and hashes."""
    # A text is hashed before it is cut, not again for each of its lines.
    named = docs.where("doc_id is not null").withColumn("text_hash", F.xxhash64("text"))
    lines = named.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    long = lines.where(F.length(without_end_blanks(F.col("line"))) >= least_chars)
    keys = long.select("doc_id", "text_hash", "at", comparison_key(F.col("line")).alias("line_key"))
    return keys.select("doc_id", "text_hash", "at", *key_hashes(F.col("line_key")))
