from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldsales.llm.embedding_dedup import link_near_vectors
from fieldsales.llm.top_k import best_in_block, exact_top_k
from tests.llm.conftest import components

SCHEMA = "vec_id bigint, embedding array<float>, node string, key string"


@pytest.fixture(scope="module")
def clustered():
    """Random directions, each with neighbours around the cosine 0.95, and one large group."""
    chance = np.random.default_rng(2)
    centres = chance.standard_normal((150, 24))
    near = centres[:, None] + chance.standard_normal((150, 4, 24)) * chance.uniform(0, 0.45, (150, 4, 1))
    crowd = chance.standard_normal(24) + chance.standard_normal((400, 24)) * 0.05
    return np.concatenate([near.reshape(-1, 24), crowd, crowd[:5]]).astype(np.float32)


def test_links_are_right_and_nearly_complete(spark, clustered, workspace, monkeypatch):
    monkeypatch.setattr("fieldsales.llm.embedding_dedup.PART_ROWS", 100)
    rows = [(i, [float(x) for x in vector], "mine", "mine") for i, vector in enumerate(clustered)]
    found = sorted(link_near_vectors(spark.createDataFrame(rows, SCHEMA), workspace).collect())
    unit = clustered.astype(float) / np.linalg.norm(clustered.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    counts = np.array([row.n_links for row in found])
    assert (counts <= linked.sum(axis=1)).all()
    assert counts.sum() >= 0.97 * linked.sum()
    roots = np.array(components(len(rows), zip(*np.nonzero(linked))))
    assert np.mean([row.component_id for row in found] == roots) > 0.97


def test_odd_vectors_link_with_nothing(spark, workspace):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 1.0], [2.0, 2.0], [1.0, 1.0, 0.0], [1.0, 1.0]]
    rows = spark.createDataFrame([(i, v, "", "") for i, v in enumerate(vectors)], SCHEMA)
    found = {row.vec_id: (row.n_links, row.component_id, row.kept) for row in link_near_vectors(rows, workspace).collect()}
    assert found == {i: (0, i, True) for i in (0, 1, 2, 3, 4, 5, 8)} | {6: (2, 6, True), 7: (2, 6, False), 9: (2, 6, False)}
    assert link_near_vectors(rows.limit(0), workspace).count() == 0
    best = exact_top_k(rows, F.col("vec_id") == 6, k=2, scale=1).collect()
    assert [(row.query_id, row.rank, row.vec_id, row.score) for row in best] == [(6, 1, 7, 4), (6, 2, 9, 2)]
    assert exact_top_k(rows.limit(0), F.lit(True)).count() == 0


def plain_top(rows: np.ndarray, query: int, k: int) -> list:
    scores = rows @ rows[query]
    order = [at for at in np.lexsort((np.arange(len(rows)), -scores)) if at != query][:k]
    return [(at, int(scores[at])) for at in order]


@pytest.mark.parametrize("spread", [0.3, 40])
def test_search_equals_scoring_everything(spark, clustered, spread):
    rows = np.floor(clustered.astype(float) * spread)
    asked = np.arange(0, len(rows), 7)
    (query, ids, scores), = [[np.concatenate(part) for part in zip(*best_in_block(asked, rows[asked], np.arange(len(rows)), rows, 9))]]
    for at in asked:
        assert list(zip(ids[query == at], scores[query == at])) == plain_top(rows, at, 9)


def test_search_over_blocks(spark, clustered, monkeypatch):
    for name, most in (("QUERY_ROWS", 20), ("CANDIDATE_ROWS", 300)):
        monkeypatch.setattr(f"fieldsales.llm.top_k.{name}", most)
    frame = spark.createDataFrame([(i, [float(x) for x in v], "", "") for i, v in enumerate(clustered)], SCHEMA)
    found = exact_top_k(frame, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    rows = np.floor(clustered.astype(float) * 64)
    want = [(at, *hit) for at in range(0, len(rows), 20) for hit in plain_top(rows, at, 5)]
    assert [(row.query_id, row.vec_id, row.score) for row in found] == want


def test_repeated_rows_are_searched_for_once(spark, clustered):
    rows = [(i, [float(x) for x in v], "", "") for i, v in enumerate(clustered[:60])]
    once, twice = (
        [tuple(row) for row in exact_top_k(spark.createDataFrame(given, SCHEMA), F.col("vec_id") % 20 == 0, k=8).orderBy("query_id", "rank").collect()]
        for given in (rows, [*rows, rows[0], rows[20]])
    )
    assert len({row[0] for row in twice}) == 3 and len(twice) == 24
    # Only the other queries can find the repeated rows, and then find both copies.
    for query, copied in ((0, 20), (20, 0)):
        plain = [row[2:] for row in once if row[0] == query]
        want = [hit for hit in plain for _ in range(1 + (hit[0] == copied))][:8]
        assert [row[2:] for row in twice if row[0] == query] == want
