"""Periodic runs against a version that tries every lag over whole texts."""

from __future__ import annotations

import random

from strata.llm.periodic import periodic_runs, split_words


def plain_runs(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(shortest, 2 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive_text(rng: random.Random) -> str:
    words, size, letters = [], rng.randint(0, 80), rng.choice([1, 2, 3, 9, 60])
    while len(words) < size:
        period = [str(rng.randrange(letters)) for _ in range(rng.randint(1, 9))]
        words += (period * rng.randint(1, 8))[:rng.randint(1, 50)] if rng.random() < 0.4 else period
    return rng.choice([" ", "\n", " \t"]).join(words)


def test_runs_equal_those_of_all_lags(spark):
    rng = random.Random(8)
    texts = [repetitive_text(rng) for _ in range(1500)]
    texts += ["", None, " \n", "a\xa0b " * 7, "row " * 30_000, "one two three " * 5_000 + "end"]
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs int, collapsed string")
    docs = docs.unionByName(docs.limit(2)).unionByName(docs.filter("doc_id = 5").selectExpr(
        "null as doc_id", "text", "runs", "collapsed"))
    for shortest in (12, 6):
        rows = periodic_runs(docs, shortest=shortest).collect()
        assert len(rows) == len(texts) + 3
        for row in rows:
            words = split_words(texts[5 if row.doc_id is None else row.doc_id] or "")
            if len(words) > 1000:
                period = len(set(words[:3]))
                expected = [(0, len(words) - (words[-1] == "end"), period)]
            else:
                expected = plain_runs(words, shortest)
            assert [tuple(run) for run in row.runs] == expected
            repeated = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert periodic_runs(docs.limit(0)).count() == 0
