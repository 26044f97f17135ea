"""Column expressions that take some parts out of a text cut into parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def without_end_blanks(part: Column) -> Column:
    return F.trim(part, F.lit(BLANKS))


def comparison_key(part: Column) -> Column:
    """A part of a text without white space at its ends and with A-Z in lower case."""
    bare = without_end_blanks(part)
    # lower() also changes letters beyond A-Z, but is faster where there are none.
    plain = F.length(bare) == F.octet_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def key_hashes(key: Column) -> list[Column]:
    """Two independent 64-bit hashes, so that different keys never meet in practice."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def without_parts(parts: Column, dropped: Column, separator: str) -> Column:
    """``parts`` joined again without those at the positions in ``dropped`` (from 0).

    Takes time in proportion to the number of parts: array_except hashes the
    positions, and the outer transform keeps ``parts`` from being worked out
    again for each of them.
    """
    def join(whole: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(whole) - 1), dropped)
        return F.array_join(F.transform(kept, lambda at: F.get(whole, at)), separator)

    return F.transform(F.array(parts), join)[0]


def text_or_empty() -> Column:
    """The text of a document; null counts as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def gather_positions(dropped: DataFrame) -> DataFrame:
    """One row per text with all its dropped positions, from rows of ``doc_id``, ``text_hash`` and ``at``.

    The hash tells rows apart that share a doc_id but not a text.
    """
    return dropped.distinct().groupBy("doc_id", "text_hash").agg(F.collect_list("at").alias("gone"))


def rebuild_texts(docs: DataFrame, dropped: DataFrame, shorter: Column, counts: dict[str, Column]) -> DataFrame:
    """``docs`` with ``shorter`` in place of each text that has positions in ``dropped``.

    ``shorter`` is worked out from ``text`` and ``gone``, its positions. So are the
    bigint columns that ``counts`` adds; they replace columns of the same names.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc"), text_or_empty().alias("text"))
    gone = dropped.select(F.col("doc_id").alias("gone_doc"), F.col("text_hash").alias("gone_hash"), "gone")
    joined = rows.join(gone, (F.col("doc") == F.col("gone_doc")) & (F.xxhash64("text") == F.col("gone_hash")), "left")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(shorter)
    kept = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in counts]
    return joined.select(*kept, *[value.cast("bigint").alias(name) for name, value in counts.items()])
