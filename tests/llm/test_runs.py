"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random

from fieldsales.llm.periodic_runs import Run, collapse_runs, find_runs, without_repeats


def plain_runs(words: list, least: int) -> list[Run]:
    """Every stretch that no word continues, for each period; of equal stretches the one with the shortest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for at in range(period, len(words) + 1):
            same = at < len(words) and words[at] == words[at - period]
            if same and start is None:
                start = at - period
            elif not same and start is not None:
                if at - start >= max(least, 3 * period):
                    found.setdefault((start, at - start), period)
                start = None
    return sorted((Run(*stretch, period) for stretch, period in found.items()), key=lambda run: (run.start, run.period))


def test_runs_equal_a_search_over_all_periods():
    chance, found = random.Random(3), 0
    for _ in range(600):
        words = []
        while len(words) < chance.randint(0, 200):
            loop = chance.choices([b"a", b"b", b"c"][: chance.randint(1, 3)], k=chance.randint(1, 40))
            words += (loop * 6)[: chance.randint(1, 120)]
        for least in (4, 24):
            runs = find_runs(words, least)
            assert runs == plain_runs(words, least)
            found += len(runs)
            gone = {at for run in runs for at in range(run.start + run.period, run.start + run.length)}
            assert without_repeats(words, runs) == [word for at, word in enumerate(words) if at not in gone]
    assert found > 1000


def test_odd_documents(odd_docs, clashing_docs, no_docs):
    found = collapse_runs(odd_docs)
    rows = {row.doc_id: row for row in found.collect()}
    assert found.count() == 11 and None in rows
    assert rows[7].strongest.asDict() == {"start": 0, "length": 50_000, "period": 1}
    assert rows[7].collapsed.startswith("word The quick brown fox")
    assert all(rows[at].runs == [] and rows[at].strongest is None and rows[at].collapsed == "" for at in (3, 4, 5))
    assert rows[8].collapsed.startswith("Größe, naïve café; 日本語 und émigré. THE QUICK")
    assert collapse_runs(clashing_docs).count() == 11 and collapse_runs(no_docs).count() == 0


def test_ties_take_the_first_run(spark):
    """Invented loops: two of equal strength, then a weaker one."""
    text = " ".join(["a b c"] * 8 + ["x"] + ["d e f"] * 8 + ["y"] + ["g h i j k"] * 5)
    row = collapse_runs(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert [(run.start, run.length, run.period) for run in row.runs] == [(0, 24, 3), (25, 24, 3), (50, 25, 5)]
    assert row.strongest.start == 0 and row.collapsed == "a b c x d e f y g h i j k"
