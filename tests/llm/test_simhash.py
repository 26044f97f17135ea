from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from fieldsales.llm.simhash import keep_one_per_group, simhash_groups, within_distance
from tests.llm.conftest import components


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(docs) -> dict:
    docs = sorted(docs)
    prints = [plain_fingerprint(text) for _, text in docs]
    near = [(i, j) for i in range(len(docs)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    roots = components(len(docs), near)
    return {doc: (prints[i], docs[roots[i]][0]) for i, (doc, _) in enumerate(docs)}


def found_groups(groups) -> dict:
    return {row.doc_id: (row.fingerprint & (1 << 64) - 1, row.component_id) for row in groups.collect()}


def test_groups_equal_comparing_all_pairs(spark, data_dir, workspace):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    want = plain_groups([tuple(row) for row in docs.collect()])
    assert found_groups(simhash_groups(docs, workspace)) == want
    assert any(group != doc for doc, (_, group) in want.items())


def test_odd_rows(odd_docs, clashing_docs, odd_rows, no_docs, workspace):
    named = {row[0]: row[1] for row in odd_rows if row[0] not in (None, 6)}
    for docs in (odd_docs, clashing_docs):
        groups = simhash_groups(docs, workspace)
        assert groups.count() == len(odd_rows)
        found = found_groups(groups)
        assert {doc: found[doc] for doc in named} == plain_groups(named.items())
    kept = keep_one_per_group(clashing_docs, simhash_groups(clashing_docs, workspace))
    assert kept.columns == clashing_docs.columns
    # Texts 1 and 2 are equal; 3, 4 and 5 have no words.
    assert sorted(row.doc_id for row in kept.where("doc_id is not null").collect()) == [1, 3, 6, 7, 8]
    assert simhash_groups(no_docs, workspace).count() == 0


def test_bit_sliced_distances_equal_counted_bits():
    chance = np.random.default_rng(1)
    base = chance.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << chance.integers(0, 64, (4, 40), dtype=np.uint64)
    values = np.concatenate([base, base ^ flips[0], base ^ flips[0] ^ flips[1], base ^ flips[0] ^ flips[1] ^ flips[2] ^ flips[3]])
    for distance in range(5):
        near = np.unpackbits(within_distance(values, distance, 50).view(np.uint8), axis=1, bitorder="little")[:, : len(values)]
        want = np.bitwise_count(values[:, None] ^ values) <= distance
        np.fill_diagonal(want, False)
        assert (near.astype(bool) == want).all()


def test_a_hot_key_is_compared_in_parts(spark, workspace, monkeypatch):
    """Fingerprints that all share most bits, more than fit in one part."""
    monkeypatch.setattr("fieldsales.llm.simhash.PART_ROWS", 20)
    from fieldsales.llm.components import connected_components
    from fieldsales.llm.simhash import near_pairs

    nodes = spark.range(200).select(F.col("id").alias("node"), F.col("id").alias("fingerprint"))
    found = {row.node: row.component for row in connected_components(near_pairs(nodes, 2), workspace).collect()}
    assert found == {node: 0 for node in range(1, 200)}
