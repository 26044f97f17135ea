"""Byte-level BPE encoding and decoding of whole texts."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.batches import small_batches

# How the ranks' vocabulary cuts a text into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A place where a piece always ends, whatever stands around it: no piece goes on
# from a character that isn't white space to one that is.
SAFE_CUT = re.compile(r"(?<=\S)(?=[ \n])")

LEAF_CHARS = 1 << 15
FIRST_WINDOW = 64


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """An encoding from the lines of a rank file: base64 of a token's bytes, a space, its id."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={},
    )


@dataclass
class Encoded:
    """A stretch of text and its token ids."""

    text: str
    ids: np.ndarray


class TreeCodec:
    """Encodes a text as the join of its halves, down to leaves of bounded length."""

    def __init__(self, encoding: tiktoken.Encoding, leaf_chars: int = LEAF_CHARS):
        self.encoding = encoding
        self.leaf_chars = leaf_chars

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.uint32)

    def encode(self, text: str) -> np.ndarray:
        """The ids that the encoding gives for the whole text."""
        return self._tree(text).ids

    def _tree(self, text: str) -> Encoded:
        if len(text) <= self.leaf_chars:
            return Encoded(text, self._ids(text))
        middle = len(text) // 2
        return self.join(self._tree(text[:middle]), self._tree(text[middle:]))

    def join(self, left: Encoded, right: Encoded) -> Encoded:
        """The encoding of two neighbours. Joining is associative, with the empty text as its unit.

        The window around the seam grows on each side until it ends at a safe
        cut. Tokens beyond such a cut can't depend on what lies within, so only
        the window is encoded anew.
        """
        end, start = self._last_cut(left.text), self._first_cut(right.text)
        tail, head = left.text[end:], right.text[:start]
        before = left.ids[: len(left.ids) - len(self._ids(tail))]
        after = right.ids[len(self._ids(head)) :]
        return Encoded(left.text + right.text, np.concatenate([before, self._ids(tail + head), after]))

    @staticmethod
    def _last_cut(text: str) -> int:
        window = FIRST_WINDOW
        while window < len(text):
            cuts = [found.start() for found in SAFE_CUT.finditer(text, len(text) - window)]
            if cuts:
                return cuts[-1]
            window *= 2
        return 0

    @staticmethod
    def _first_cut(text: str) -> int:
        found = SAFE_CUT.search(text)
        return found.start() if found else len(text)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens: those of both halves, one after the other."""
        if len(ids) <= self.leaf_chars:
            return self.encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_documents(docs: DataFrame, ranks: bytes, decode: bool = False) -> DataFrame:
    """``doc_id`` and ``token_ids`` (ids as little-endian unsigned 32-bit integers) of every text.

    ``ranks`` is the content of a rank file. Null texts count as empty and have
    no ids. Repeated rows and null doc_ids are kept; other columns are left out.
    With ``decode``, the ids are decoded again in the same pass, into ``decoded`` as
    :func:`decode_documents` does, which saves a second Python worker for each task.
    """
    names = ["doc_id", "token_ids", *(["decoded"] if decode else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(load_encoding(ranks))
        for batch in small_batches(batches):
            ids = [codec.encode(text.as_py() or "").astype("<u4") for text in batch["text"]]
            columns = [batch["doc_id"], pa.array([each.tobytes() for each in ids], pa.binary())]
            if decode:
                columns.append(pa.array([codec.decode(each) for each in ids], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id bigint, token_ids binary" + ", decoded binary" * decode)


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (``doc_id``, ``token_ids``) with ``decoded``, the bytes that the ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(load_encoding(ranks))
        for batch in small_batches(batches):
            texts = [codec.decode(np.frombuffer(ids.as_py() or b"", "<u4")) for ids in batch["token_ids"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["token_ids"], pa.array(texts, pa.binary())], ["doc_id", "token_ids", "decoded"]
            )

    return encoded.select("doc_id", "token_ids").mapInArrow(decode, "doc_id bigint, token_ids binary, decoded binary")
