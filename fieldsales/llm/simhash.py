"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of the document's word
shingles, so texts that share most shingles differ in few bits. Documents whose
fingerprints differ in at most a given number of bits are linked.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.components import block_roots, connected_components
from fieldsales.llm.groups import BLOCK_COLUMNS, comparison_blocks, whole_blocks
from fieldsales.llm.workspace import Workspace

HASH_SEED = 42
WORD_SPACE = re.compile(rb"[\x20\x09-\x0D]")
PIECE_BYTES = 1 << 20
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BYTE_PLACES = np.arange(8, dtype=np.int64) * 256

# Rows that are compared all with all at once, and rows of one part of a hot key.
BLOCK_ROWS = 1024
PART_ROWS = 8192


def simhash_groups(
    docs: DataFrame, workspace: Workspace, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Each document's fingerprint and near-duplicate group.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored. Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (a
    signed 64-bit integer) and ``component_id``, the smallest doc_id that can be
    reached over links of at most ``max_distance`` differing bits.

    Null, empty and blank texts have the fingerprint 0, which links like any
    other. Repeated rows are returned as often as they occur. A row whose doc_id
    is null is in the group of the documents with its fingerprint; without any, its
    group is null.
    """
    prints = workspace.keep(fingerprints(docs, shingle_words), "fingerprints")
    # Equal fingerprints are one node, named after its smallest document.
    nodes = workspace.keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    edges = near_pairs(nodes.where("node is not null"), max_distance)
    roots = connected_components(edges, workspace)
    named = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` without the documents that aren't the first of their group.

    ``groups`` comes from :func:`simhash_groups`. Of rows that share a doc_id one
    stays, and so does one row of each text without a doc_id.
    """
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_later")).distinct()
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text_hash"))
    first = rows.join(later, F.col("doc_id") == F.col("_later"), "left_anti").dropDuplicates(["doc_id", "text_hash"])
    return first.select("row.*")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or "", shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, "doc_id bigint, fingerprint bigint")


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of one text: A-Z lower-cased, words parted by ASCII white space."""
    votes = np.zeros((8, 8), np.int64)
    total = 0
    for hashes in _shingle_hashes(text.encode().lower(), shingle_words):
        values = hashes.view(np.uint8).reshape(-1, 8) + BYTE_PLACES
        votes += np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
        total += len(hashes)
    return int(np.packbits((2 * votes > total).ravel(), bitorder="little").view(np.uint64)[0])


def _shingle_hashes(data: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Hashes of all word shingles, piece by piece so that a long text needs little memory."""
    kept: list[bytes] = []
    start, first = 0, True
    while start < len(data):
        space = WORD_SPACE.search(data, start + PIECE_BYTES)
        end = space.start() if space else len(data)
        words = kept + data[start:end].split()
        start = end
        if len(words) < shingle_words:
            kept = words
            continue
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        yield np.array([xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], np.uint64)
        kept, first = words[len(words) - shingle_words + 1 :], False
    if first and kept:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(kept), HASH_SEED)], np.uint64)


def near_pairs(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits.

    ``nodes`` has distinct ``fingerprint`` values and their ``node``. The 64 bits
    are cut into ``max_distance`` + 3 pieces. Two near fingerprints differ in at
    most ``max_distance`` pieces, so they agree in some choice of three, and each
    such choice is a key under which they meet.
    """
    pieces = max_distance + 3
    edges_at = [64 * i // pieces for i in range(pieces + 1)]
    masks = [sum((1 << edges_at[i + 1]) - (1 << edges_at[i]) for i in chosen) for chosen in itertools.combinations(range(pieces), 3)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = F.array(*[F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(mask))) for n, mask in enumerate(signed)])
    rows = nodes.select("node", "fingerprint", F.explode(keys).alias("key"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_blocks(batches, BLOCK_COLUMNS, BLOCK_ROWS):
            ids = block["node"].to_numpy()
            values, first = np.unique(block["fingerprint"].to_numpy().view(np.uint64), return_index=True)
            ids = ids[first]
            roots = block_roots(within_distance(values, max_distance))
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[roots[linked]])], ["a", "b"])

    return comparison_blocks(rows, F.col("fingerprint"), PART_ROWS).mapInArrow(compare, "a bigint, b bigint")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows, one for each bit: the bit of every value, packed into 64-bit words."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def within_distance(values: np.ndarray, max_distance: int, slice_rows: int = 1024) -> np.ndarray:
    """A bit matrix of the other values that differ from each value in at most ``max_distance`` bits.

    The values are stored as bit planes, so one machine word holds one bit of 64
    values. For a slice of values, the planes are added up in carry-save
    counters that start so high that they overflow just beyond the distance. A
    value is given up once its distance to all others has overflowed.
    """
    planes = bit_planes(values)
    ones = ~np.uint64(0)
    near = np.zeros((len(values), planes.shape[1]), np.uint64)
    digits = max_distance.bit_length()
    start = (1 << digits) - 1 - max_distance
    lanes = np.arange(len(values))
    for begin in range(0, len(values), slice_rows):
        rows = lanes[begin : begin + slice_rows]
        over = np.zeros((len(rows), planes.shape[1]), np.uint64)
        over[rows - begin, rows // 64] = np.uint64(1) << (rows % 64).astype(np.uint64)
        if len(values) % 64:
            over[:, -1] |= ones << np.uint64(len(values) % 64)
        counters = [np.full_like(over, ones if start >> digit & 1 else 0) for digit in range(digits)]
        for bit in range(64):
            flipped = np.where(values[rows] >> np.uint64(bit) & np.uint64(1), ones, np.uint64(0))
            carry = planes[bit] ^ flipped[:, None]
            for counter in counters:
                counter ^= carry
                carry &= ~counter
            over |= carry
            if bit % 8 == 7:
                open_rows = (over != ones).any(axis=1)
                if not open_rows.all():
                    rows, over = rows[open_rows], over[open_rows]
                    counters = [counter[open_rows] for counter in counters]
                if not len(rows):
                    break
        near[rows] = ~over
    return near
