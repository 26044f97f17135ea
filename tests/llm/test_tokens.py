from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldsales.llm.byte_bpe import TreeCodec, decode_documents, encode_documents, load_encoding
from fieldsales.llm.token_index import PerfectHash, find_documents, ids_checksum, read_documents, write_token_shards

RANKS = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
WORDS = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
ENCODING = load_encoding(RANKS)


@settings(deadline=None, max_examples=300)
@given(st.text(st.sampled_from("ab'slred \n\t 　é1,.日"), max_size=60))
def test_joined_halves_equal_the_whole(text):
    codec = TreeCodec(ENCODING, leaf_chars=3)
    ids = codec.encode(text)
    assert ids.tolist() == ENCODING.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


def test_documents_round_trip(odd_docs, clashing_docs, odd_rows, no_docs):
    want = sorted((text or "", ENCODING.encode_ordinary(text or "")) for _, text, *_ in odd_rows)
    for docs in (odd_docs, clashing_docs):
        rows = decode_documents(encode_documents(docs, RANKS), RANKS).collect()
        assert sorted((bytes(row.decoded).decode(), np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows) == want
    assert encode_documents(no_docs, RANKS).count() == 0


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_perfect_hash_numbers_keys_without_gaps(count):
    keys = np.random.default_rng(count).choice(1 << 40, count, replace=False).astype(np.int64) - (1 << 39)
    assert sorted(PerfectHash.of(keys).numbers(keys)) == list(range(count))


def test_shards_hold_every_document_in_order(spark, clashing_docs, odd_rows, no_docs, workspace):
    plain = Tokenizer.from_str(WORDS)
    rows = [row for row in dict.fromkeys(odd_rows) if row[:2] != (6, odd_rows[7][1])]
    docs = clashing_docs.dropDuplicates(["doc_id", "text"]).where("doc_id is null or doc_id <> 6 or text like 'The same%'")
    folder = workspace.path("tokens")
    stored = write_token_shards(docs, WORDS, 1, folder)
    places = find_documents(docs.select("doc_id").union(spark.range(100, 200).toDF("doc_id")), stored)
    found = sorted(tuple(row) for row in read_documents(places, stored, folder, ids_checksum).collect())
    want, start = [], 0
    for doc, text, *_ in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1])
        if doc is not None:
            want.append((doc, start, len(ids), ids_checksum(ids)))
        start += len(ids)
    assert found == want
    nothing = workspace.path("no_tokens")
    stored = write_token_shards(no_docs, WORDS, 1, nothing)
    assert read_documents(find_documents(no_docs, stored), stored, nothing, ids_checksum).count() == 0
