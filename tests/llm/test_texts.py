"""Line and passage removal against plain versions over the same rows."""

from __future__ import annotations

import hashlib
import re

from fieldsales.llm.line_dedup import LineIndex, drop_repeated_lines
from fieldsales.llm.span_dedup import SENTENCE_CUT, drop_repeated_spans, row_values

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def line_key(line: str) -> str:
    return line.strip(" \t\n\x0b\f\r").translate(LOWER)


def without_repeated_lines(docs) -> list:
    first: dict[str, int] = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            if doc is not None:
                first[line_key(line)] = min(doc, first.get(line_key(line), doc))
    kept = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        stay = [line for line in lines if doc is None or len(line_key(line)) < 10 or first[line_key(line)] == doc]
        kept.append((doc, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return kept


def without_repeated_spans(docs) -> list:
    def spans(text):
        data, places = text.encode(), set()
        parts = [(m.start(), m.end()) for m in re.finditer(rb"(?s).+?(?:(?<=[.!?][ \t\n])|(?<=\n)|\Z)", data)]
        full = [(a, b, data[a:b].strip().lower()) for a, b in parts if data[a:b].strip()]
        for i in range(len(full)):
            onward = (full[i:j] for j in range(i + 2, len(full) + 1))
            back = (full[j : i + 1] for j in range(i - 1, -1, -1))
            for runs in (onward, back):
                run = next((run for run in runs if sum(len(key.split(b" ")) for *_, key in run) >= 10), None)
                if run:
                    places.add((run[0][0], run[-1][1], b"\n".join(key for *_, key in run)))
        words = [(m.start(), m.group().lower()) for m in re.finditer(rb"[^ \t\n\x0b\f\r]+", data)] + [(len(data), b"")]
        values = row_values([word for _, word in words[:-1]], 26).tolist() if len(words) > 50 else []
        for i in range(len(values) - 24):
            least = min(values[i : i + 25])
            for at in (at for at in range(i, i + 25) if values[at] == least):
                places.add((words[at][0], words[at + 26][0], b" ".join(word for _, word in words[at : at + 26])))
        return places

    found = [(doc, text or "", spans(text or "") if doc is not None else ()) for doc, text in docs]
    first: dict = {}
    for doc, _, places in found:
        for at, _, key in places:
            first[key] = min((doc, at), first.get(key, (doc, at)))
    kept = []
    for doc, text, places in found:
        data = text.encode()
        gone = bytearray(len(data))
        for a, b, key in places:
            if first[key] != (doc, a):
                gone[a:b] = b"\1" * (b - a)
        sizes = [len(part.encode()) for part in re.split(SENTENCE_CUT, text)]
        lost = sum(any(gone[sum(sizes[:i]) : sum(sizes[: i + 1])]) for i in range(len(sizes))) if any(gone) else 0
        kept.append((doc, len(sizes), lost, bytes(c for c, out in zip(data, gone) if not out).decode()))
    return kept


def digests(found) -> list:
    return sorted((doc is None, doc or 0, *counts, hashlib.md5(text.encode()).hexdigest()) for doc, *counts, text in found)


def test_lines_equal_a_plain_version(spark, data_dir, workspace, odd_docs, clashing_docs, no_docs):
    tables = (spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), odd_docs, clashing_docs)
    for docs in tables:
        found = drop_repeated_lines(docs, workspace, batches=3)
        assert [c for c in docs.columns if c != "n_lines"] == [c for c in found.columns if c not in ("n_lines", "n_dropped")]
        rows = [tuple(row) for row in docs.select("doc_id", "text").collect()]
        assert digests(found.select("doc_id", "n_lines", "n_dropped", "text").collect()) == digests(without_repeated_lines(rows))
    assert drop_repeated_lines(no_docs, workspace).count() == 0


def test_passages_equal_a_plain_version(spark, data_dir, workspace, odd_docs, clashing_docs, no_docs):
    tables = (spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), odd_docs, clashing_docs)
    for docs in tables:
        found = drop_repeated_spans(docs, workspace)
        rows = [tuple(row) for row in docs.select("doc_id", "text").collect()]
        want = digests(without_repeated_spans(rows))
        assert digests(found.select("doc_id", "n_sentences", "n_removed", "text").collect()) == want
        assert any(row[3] for row in want)
    assert drop_repeated_spans(no_docs, workspace).count() == 0


def test_long_passages_go_whatever_their_sentences(spark, workspace):
    # Made-up texts: one long sentence set into others, and a passage of very short sentences.
    long = " ".join(f"word{i}" for i in range(70))
    short = " ".join(f"Go{i}!!" for i in range(60))
    rows = [(1, f"Some start {long} and an end."), (2, f"Other words before {long} then more"), (3, f"{short}\n"), (4, f"Mine.\n{short}\nOwn end.")]
    found = {row.doc_id: row.text for row in drop_repeated_spans(spark.createDataFrame(rows, "doc_id int, text string"), workspace).collect()}
    assert (found[1], found[3], found[4]) == (rows[0][1], rows[2][1], "Mine.\nOwn end.")
    assert found[2].startswith("Other words before ") and found[2].endswith(" then more")
    assert len(found[2].split()) <= 5 + 70 - 26


def test_later_batches_search_merged_runs(spark, workspace):
    index = LineIndex(workspace)
    runs = []
    for batch in range(6):
        keys = spark.range(batch * 10, batch * 10 + 20).selectExpr("id as h1", "-id as h2", "id as doc_id")
        new = index.unseen(keys)
        runs.append([len(level) for level in index.levels])
        assert sorted(row.h1 for row in index.add(new).collect()) == list(range(batch * 10 + (10 if batch else 0), batch * 10 + 20))
    assert runs == [[0], [1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]


def test_spans_are_made_once(spark, workspace, monkeypatch):
    plans = []
    keep = workspace.keep

    def kept(rows, name):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return keep(rows, name)

    monkeypatch.setattr(workspace, "keep", kept)
    drop_repeated_spans(spark.createDataFrame([(1, "One. Two.")], "doc_id int, text string"), workspace)
    assert [text.count("MapInArrow") for text in plans] == [1]
