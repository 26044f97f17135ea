"""Stretches of a text that repeat the same words over and over, and texts without them.

Scraped and generated texts often get stuck in a loop. A run is a stretch of
consecutive words in which each word equals the one a fixed number of words
before it, for at least three such periods.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = 3
RUN = "struct<start: bigint, length: bigint, period: bigint>"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Run(NamedTuple):
    """``length`` words from word ``start`` (from 0) on, which repeat every ``period`` words."""

    start: int
    length: int
    period: int


def collapse_runs(docs: DataFrame, least_words: int = 24) -> DataFrame:
    """The runs of every document, and its words with only the first period of each run.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored. Returns one row per row of ``docs``: ``doc_id``, ``runs`` by start and
    period, ``strongest`` (the run with the most periods; of equal ones the first,
    then the one with the shortest period; null without runs) and ``collapsed``,
    the remaining words joined by single spaces. Runs have at least
    ``least_words`` words and three periods, and no neighbouring word continues
    them. Words are parted by ASCII white space and compared as they are.

    Null, empty and blank texts have no runs and an empty ``collapsed``. Repeated
    rows and null doc_ids are kept.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, strongest, collapsed = [], [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                found = find_runs(words, least_words)
                runs.append([run._asdict() for run in found])
                strongest.append(max(found, key=_strength)._asdict() if found else None)
                collapsed.append(b" ".join(without_repeats(words, found)).decode())
            columns = [batch["doc_id"], pa.array(runs, pa.list_(RUN_TYPE)), pa.array(strongest, RUN_TYPE), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "strongest", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, f"doc_id bigint, runs array<{RUN}>, strongest {RUN}, collapsed string")


def _strength(run: Run) -> tuple[Fraction, int, int]:
    return Fraction(run.length, run.period), -run.start, -run.period


def find_runs(words: list[bytes], least_words: int) -> list[Run]:
    """All runs of a text, in n log n steps for n words.

    Looking at all earlier occurrences of each word takes n * n steps in a text
    that repeats one word. An occurrence therefore only counts if the words
    around it agree as well: windows of ``width`` words are compared, for every
    power of two. In a run whose period is at most ``width``, the nearest earlier
    occurrence of a window lies exactly one period back, so that one is enough.
    """
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
    windows = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    # Every run has this many words that equal the one a period before, and more if its period is longer.
    narrowest = 1 << max((2 * least_words // 3).bit_length() - 1, 0)
    runs, width = [], 1
    # Once all windows differ, so do all wider ones.
    while len(windows) and windows.max() + 1 < len(windows):
        if width >= narrowest:
            shortest = 1 if width == narrowest else width // 2 + 1
            for run in _diagonals(windows.tolist(), width):
                if shortest <= run.period <= width and run.length >= max(least_words, PERIODS * run.period):
                    runs.append(run)
        pairs = windows[:-width] * len(words) + windows[width:]
        windows = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    return sorted(runs, key=lambda run: (run.start, run.period))


def _diagonals(windows: list[int], width: int) -> Iterator[Run]:
    """Stretches of windows that all equal the one ``period`` before; each is given out when it ends."""
    latest: dict[int, int] = {}
    lag = matches = 0
    for at, window in enumerate([*windows, -1]):
        back = at - latest.get(window, at)
        latest[window] = at
        if back != lag:
            if lag:
                yield Run(at - matches - lag, matches + lag + width - 1, lag)
            lag, matches = back, 0
        matches += 1


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that lie in no run, or only in the first period of those they lie in."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        change[run.start + run.period] += 1
        change[run.start + run.length] -= 1
    return [words[at] for at in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
