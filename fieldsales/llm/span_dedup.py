"""Removing passages that an earlier document already holds."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.llm.text_parts import BLANKS, rebuild_texts, text_or_empty
from fieldsales.llm.workspace import Workspace

# Cuts after the white space behind a sentence's end and after a line break. Java and Python read it alike.
SENTENCE_CUT = r"(?:(?<=[.!?][ \t\n])|(?<=\n))"
SPAN = ["h1", "h2"]
IS_BLANK = np.isin(np.arange(256), list(BLANKS.encode()))


def drop_repeated_spans(
    docs: DataFrame, workspace: Workspace, sentences: int = 2, least_words: int = 10, passage_words: int = 50
) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``.

    There are two kinds of spans. One is a run of whole sentences: ``sentences`` of
    them, and as many more as it takes to reach ``least_words`` words. The other
    is a row of words, wherever sentences begin or end, chosen so that every
    passage of ``passage_words`` words holds at least one. Two spans are equal if
    their sentences or words are, apart from white space around them and the
    case of A-Z. The first span, by doc_id and then by position, stays; all text
    that any other one covers goes, within the same document too. All columns are
    kept; ``n_sentences`` (before) and ``n_removed`` (those that lost text) are
    added, replacing columns of those names.

    Null and empty texts are one empty sentence. A row whose doc_id is null keeps
    all its text and removes none elsewhere. Repeated rows lose the same text.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    # The spans take more room than the texts, so they are made and shuffled only once.
    spans = text_spans(texts, sentences, least_words, passage_words)
    # Repeated rows of a document share the first place, and keep the span.
    place = F.rank().over(Window.partitionBy(*SPAN).orderBy("doc_id", "at"))
    repeated = spans.select("*", place.alias("place")).where("place > 1")
    ranges = repeated.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("at", "end")).alias("gone"))
    removed = workspace.keep(ranges, "removed_spans")

    @F.pandas_udf("text string, sentences bigint")
    def shorten(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if text is None else without_ranges(text, *ranges) for text, *ranges in zip(texts, starts, ends)]
        return pd.DataFrame(rows, columns=["text", "sentences"])

    shorter = shorten(F.when(F.col("gone").isNotNull(), F.col("text")), F.col("gone.at"), F.col("gone.end"))
    counts = {"n_sentences": F.size(F.split("text", SENTENCE_CUT)), "n_removed": shorter["sentences"]}
    return rebuild_texts(docs, removed, shorter["text"], counts)


def text_spans(texts: DataFrame, sentences: int, least_words: int, passage_words: int) -> DataFrame:
    """Every span's document, range of bytes in the text, and hashes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_spans_of(text.as_py().encode(), sentences, least_words, passage_words) for text in batch["text"]]
            counts = [len(places) for places, _ in found]
            places = np.concatenate([places for places, _ in found] or [np.zeros((0, 2), np.int32)])
            hashes = np.frombuffer(b"".join(digests for _, digests in found), np.int64).reshape(-1, 2)
            owner = [np.repeat(batch[name].to_numpy(), counts) for name in ("doc_id", "text_hash")]
            columns = [*owner, places[:, 0], places[:, 1], hashes[:, 0], hashes[:, 1]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "text_hash", "at", "end", *SPAN])

    rows = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(scan, "doc_id bigint, text_hash bigint, at int, end int, h1 bigint, h2 bigint")


def _spans_of(text: bytes, sentences: int, least_words: int, passage_words: int) -> tuple[np.ndarray, bytes]:
    """Start and end of each span, and their 128-bit hashes one after the other."""
    places, spans = _sentence_runs(text, sentences, least_words)
    word_places, word_spans = _word_rows(text, passage_words)
    digests = [xxhash.xxh3_128_digest(span) for span in spans + word_spans]
    return np.concatenate([places, word_places]).astype(np.int32), b"".join(digests)


def sentence_starts(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """The sentences, and where each starts; the text's end comes last."""
    parts = re.split(SENTENCE_CUT.encode(), text)
    return parts, np.cumsum([0, *map(len, parts)])


def _sentence_runs(text: bytes, sentences: int, least_words: int) -> tuple[np.ndarray, list[bytes]]:
    """The shortest long enough run from each sentence on, and the shortest up to each.

    Together they cover every sentence of a repeated passage, its last short ones too.
    """
    parts, starts = sentence_starts(text)
    keys = [part.strip().lower() for part in parts]
    full = np.array([at for at, key in enumerate(keys) if key], np.int64)
    keys = [key for key in keys if key]
    words = np.cumsum([0, *(key.count(b" ") + 1 for key in keys)])
    at = np.arange(len(words))
    ends = np.maximum(np.searchsorted(words, words + least_words), at + sentences)
    begins = np.minimum(np.searchsorted(words, words - least_words, "right") - 1, at - sentences)
    onward, back = ends < len(words), begins >= 0
    runs = np.unique(np.concatenate([at[onward] << 32 | ends[onward], begins[back] << 32 | at[back]]))
    begins, ends = runs >> 32, runs & 0xFFFFFFFF
    places = np.stack([starts[full[begins]], starts[full[ends - 1] + 1]], axis=1)
    return places, [b"\n".join(keys[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]


def _word_rows(text: bytes, passage_words: int) -> tuple[np.ndarray, list[bytes]]:
    """Rows of a little over half of ``passage_words`` words; see :func:`chosen_rows`."""
    words = text.lower().split()
    if len(words) < passage_words:
        return np.zeros((0, 2), np.int64), []
    length = passage_words // 2 + 1
    chosen = chosen_rows(row_values(words, length), passage_words - length + 1)
    ink = ~IS_BLANK[np.frombuffer(text, np.uint8)]
    starts = np.append(np.flatnonzero(ink & np.append(True, ~ink[:-1])), len(text))
    return np.stack([starts[chosen], starts[chosen + length]], axis=1), [b" ".join(words[at : at + length]) for at in chosen.tolist()]


def row_values(words: list[bytes], length: int) -> np.ndarray:
    """A number for each row of ``length`` consecutive words that depends on these words alone."""
    sums = np.cumsum(np.array([0, *map(xxhash.xxh3_64_intdigest, words)], np.uint64))
    values = (sums[length:] - sums[:-length]) * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def chosen_rows(values: np.ndarray, window: int) -> np.ndarray:
    """Places whose value is the smallest of some ``window`` consecutive ones.

    Equal passages have equal values, so the same places are chosen in each copy,
    and at least one in every ``window``.
    """
    least = _sliding(np.minimum, values, window)
    return np.flatnonzero(_sliding(np.maximum, np.pad(least, window - 1), window) == values)


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` over every ``width`` consecutive values, joined from doubled widths."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def without_ranges(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[str, int]:
    """``text`` without these ranges of its bytes, and the number of sentences that lost some."""
    data = text.encode()
    kept, done = [], 0
    for start, end in sorted(zip(starts.tolist(), ends.tolist())):
        kept.append(data[done:start])
        done = max(done, end)
    kept.append(data[done:])
    parts, at = sentence_starts(data)
    change = np.zeros(len(parts) + 1, np.int64)
    np.add.at(change, np.searchsorted(at[:-1], starts, "right") - 1, 1)
    np.add.at(change, np.searchsorted(at[:-1], ends), -1)
    return b"".join(kept).decode(), int((np.cumsum(change) > 0).sum())
