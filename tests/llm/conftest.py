"""Small document tables with the odd rows that every operation must take."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldsales.llm.workspace import Workspace

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def workspace(spark):
    return Workspace(spark, "tests")


@pytest.fixture(scope="session")
def odd_rows():
    """Invented documents: null, empty and blank texts, repeated rows, a null and a repeated doc_id, one long text."""
    story = "The quick brown fox jumps over the lazy dog near the river bank. It then sleeps for a very long time. "
    return [
        (1, story * 2, "en", "a", 1),
        (2, story * 2, None, "a", None),
        (2, story * 2, None, "a", None),
        (3, None, "en", None, 0),
        (4, "", "en", "b", 0),
        (5, " \n\t\n ", None, None, 5),
        (None, "A line without any document id.\nAnother line here.", "en", "b", 9),
        (6, "A line without any document id.\nAnother line here.", "en", "b", 9),
        (6, "The same id but another text, which is allowed.", "en", "b", 9),
        (7, "word " * 50_000 + "\n" + story, "en", "c", 9),
        (8, "Größe, naïve café; 日本語 und émigré.\r\n" + story.upper(), "de", "c", 9),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def clashing_docs(odd_docs):
    """The odd documents with extra columns that bear names used inside the operations."""
    names = ["row", "doc", "gone", "text_hash", "at", "h1", "key", "node", "component", "fingerprint", "n_lines", "tokens", "score"]
    return odd_docs.withColumns({name: F.lit("mine") for name in names})


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def components(count: int, pairs) -> list[int]:
    """For each of ``count`` nodes the smallest node that it is connected to."""
    parent = list(range(count))

    def root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in pairs:
        a, b = root(int(a)), root(int(b))
        parent[max(a, b)] = min(a, b)
    return [root(node) for node in range(count)]
