"""Token ids in binary shards, with constant-time access by document.

A shard is a file of raw little-endian token ids, documents in ascending
doc_id order, which a training job can map into memory as it is. Beside the shards
lie two tables: ``shards`` (each file's place in the sequence of all ids) and
``index``, a minimal perfect hash from doc_id to the document's place.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

KEYS_PER_BUCKET = 4096
SLOT = np.dtype([("check", "<u4"), ("shard", "<i4"), ("first", "<i8"), ("tokens", "<i8")])


class TextEncoder:
    """Encodes one text after the other, without special tokens, into ids of type ``kind``."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def encode(self, text: str) -> bytes:
        # The batch call leaves out the offsets that a single one works out for each token.
        found, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, self.kind).tobytes()


@dataclass
class TokenShards:
    """A finished set of shards. ``kind`` is the type of an id in the files."""

    shards: DataFrame
    index: DataFrame
    buckets: int
    kind: np.dtype


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path within it; each executor opens its own."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{os.path.abspath(path)}")


def write_token_shards(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str) -> TokenShards:
    """Tokenize whole texts and write shards, their table and their index under ``folder``.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored. ``tokenizer_json`` is the content of a tokenizer file; ``end_id`` is
    appended to every document. Null and empty texts hold only that id.

    Documents are sorted by range, so one task writes one shard and no task
    sees more than its range. A repeated task writes a new file, and only the
    files that finished tasks report are in the tables. Rows without a doc_id come
    first in the sequence but not in the index; of rows that share a doc_id, the
    index has the first.
    """
    spark = docs.sparkSession
    encoder_kind = TextEncoder(tokenizer_json).kind

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json)
        store, base = open_store(f"{folder}/ids")
        store.create_dir(base, recursive=True)
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}.bin"
        end, done = np.array([end_id], encoder.kind).tobytes(), 0
        with store.open_output_stream(f"{base}/{name}") as file:
            for batch in batches:
                sizes = []
                for text in batch["text"]:
                    ids = encoder.encode(text.as_py() or "") + end
                    file.write(ids)
                    sizes.append(len(ids) // encoder.kind.itemsize)
                sizes = np.array(sizes, np.int64)
                first = done + np.cumsum(sizes) - sizes
                done += int(sizes.sum())
                same = [pa.array([value] * len(sizes), kind) for value, kind in ((shard, pa.int32()), (name, pa.string()))]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *same, pa.array(first), pa.array(sizes)], ["doc_id", "shard", "file", "first", "tokens"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "doc_id bigint, shard int, file string, first bigint, tokens bigint").write.parquet(f"{folder}/documents")
    places = spark.read.schema("doc_id bigint, shard int, file string, first bigint, tokens bigint").parquet(f"{folder}/documents")
    # One row for each file: few enough to be put in order in one task.
    shards = places.groupBy("shard", "file").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards.withColumn("start", F.coalesce(before, F.lit(0))).write.parquet(f"{folder}/shards")
    keys = places.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.struct("shard", "first", "tokens")).alias("place"))
    buckets = max(1, -(-keys.count() // KEYS_PER_BUCKET))
    build_index(keys.select("doc_id", "place.*"), buckets).write.parquet(f"{folder}/index")
    return TokenShards(spark.read.parquet(f"{folder}/shards"), spark.read.parquet(f"{folder}/index"), buckets, encoder_kind)


def bucket_of(buckets: int):
    return F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int")


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A hash of 64-bit keys that is different for each level; different keys stay different."""
    values = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


@dataclass
class PerfectHash:
    """A minimal perfect hash: n keys to the numbers 0 to n - 1.

    Each level is a row of bits. A key belongs to the first level in which no
    other key that got that far shares its bit; its number is the rank of that bit.
    """

    levels: list[np.ndarray]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """For distinct ``keys``."""
        levels: list[np.ndarray] = []
        while len(keys):
            places = mixed(keys, len(levels)) % np.uint64(2 * len(keys))
            taken = np.bincount(places.astype(np.int64), minlength=2 * len(keys))
            levels.append(taken == 1)
            keys = keys[taken[places.astype(np.int64)] > 1]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for a key that was not among those given."""
        found = np.full(len(keys), -1, np.int64)
        before = 0
        for level, bits in enumerate(self.levels):
            open_keys = np.flatnonzero(found < 0)
            places = (mixed(keys[open_keys], level) % np.uint64(len(bits))).astype(np.int64)
            here = bits[places]
            found[open_keys[here]] = before + np.cumsum(bits)[places[here]] - 1
            before += int(bits.sum())
        return found


def build_index(keys: DataFrame, buckets: int) -> DataFrame:
    """One row for each bucket of keys: the hash's levels and a slot for each key.

    A slot has the key's fingerprint, by which unknown keys are told apart, and its place.
    """

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["doc_id"].to_numpy(np.int64)
        levels = PerfectHash.of(ids)
        slots = np.zeros(len(ids), SLOT)
        at = levels.numbers(ids)
        slots["check"][at] = mixed(ids, -1 & 0xFF) >> np.uint64(32)
        for name in ("shard", "first", "tokens"):
            slots[name][at] = rows[name].to_numpy()
        sizes = [len(bits) for bits in levels.levels]
        packed = [np.packbits(bits).tobytes() for bits in levels.levels]
        return pd.DataFrame({"bucket": [key[0]], "sizes": [sizes], "levels": [packed], "slots": [slots.tobytes()]})

    schema = "bucket int, sizes array<int>, levels array<binary>, slots binary"
    return keys.withColumn("bucket", bucket_of(buckets)).groupBy("bucket").applyInPandas(build, schema)


def find_documents(wanted: DataFrame, stored: TokenShards) -> DataFrame:
    """The place of each distinct ``doc_id`` in ``wanted`` that the index has.

    Returns ``doc_id``, ``shard``, ``first`` (the position in the shard) and ``tokens``.
    """

    def look_up(key: tuple, rows: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        ids = rows["doc_id"].to_numpy(np.int64)
        if not len(index) or not len(ids):
            return pd.DataFrame(columns=["doc_id", "shard", "first", "tokens"])
        row = index.iloc[0]
        bits = [np.unpackbits(np.frombuffer(level, np.uint8))[:size].astype(bool) for level, size in zip(row["levels"], row["sizes"])]
        slots = np.frombuffer(row["slots"], SLOT)
        at = PerfectHash(bits).numbers(ids)
        known = (at >= 0) & (slots["check"][at] == mixed(ids, -1 & 0xFF) >> np.uint64(32))
        found = slots[at[known]]
        return pd.DataFrame({"doc_id": ids[known], **{name: found[name] for name in ("shard", "first", "tokens")}})

    keys = wanted.where("doc_id is not null").select(F.col("doc_id").cast("bigint")).distinct()
    asked = keys.withColumn("bucket", bucket_of(stored.buckets)).groupBy("bucket")
    return asked.cogroup(stored.index.groupBy("bucket")).applyInPandas(look_up, "doc_id bigint, shard int, first bigint, tokens bigint")


def read_documents(places: DataFrame, stored: TokenShards, folder: str, fold: Callable[[np.ndarray], int]) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``value`` from the shards.

    ``value`` is what ``fold`` makes of a document's ids. Each file is read in
    order of position, by the tasks that hold its rows.
    """
    kind = stored.kind

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(f"{folder}/ids")
        name, file = None, None
        for batch in batches:
            values = []
            for wanted, first, tokens in zip(batch["file"].to_pylist(), batch["first"].to_pylist(), batch["n_tokens"].to_pylist()):
                if wanted != name:
                    name, file = wanted, store.open_input_file(f"{base}/{wanted}")
                file.seek(first * kind.itemsize)
                values.append(fold(np.frombuffer(file.read(tokens * kind.itemsize), kind)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(values, pa.int64())], ["doc_id", "start", "n_tokens", "value"]
            )

    files = stored.shards.select("shard", "file", F.col("start").alias("shard_start"))
    rows = places.join(files, "shard").select(
        "doc_id", (F.col("shard_start") + F.col("first")).alias("start"), F.col("tokens").alias("n_tokens"), "file", "first"
    )
    ordered = rows.repartitionByRange("file", "first").sortWithinPartitions("file", "first")
    return ordered.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, value bigint")


def ids_checksum(ids: np.ndarray) -> int:
    """The CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return crc32(ids.astype("<u4").tobytes())
