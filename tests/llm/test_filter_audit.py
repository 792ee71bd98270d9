"""The filter audit against filters that are applied one after another."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from strata.llm.filter_audit import audit_orders, failure_masks


def test_every_order_equals_filters_applied_one_by_one(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["a", "b", "Cc", "d#", *map(str, range(rng.choice([1, 400])))],
                                  k=rng.randint(150, 260))) for _ in range(60)]
    texts = [*texts, *texts[:20], "", None, "", "WORD " * 300, "\xa0" * 300]
    rows = [(i % 80 if i < 84 else i, t, rng.choice(["x", "y", None, ""]), 1) for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[0], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mask int")
    good, toxic = {i for i in range(0, 90, 3)}, {i for i in range(0, 90, 7)}
    found = audit_orders(failure_masks(docs), "ABCDE", F.coalesce("source", F.lit("")),
                         F.col("doc_id").isin(good), F.col("doc_id").isin(toxic)).collect()

    def failures(doc_id, text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        copy = doc_id is not None and any((t or "") == text and i is not None and i < doc_id for i, t, *_ in rows)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                "E": copy}

    expected = {}
    for part in {r[2] or "" for r in rows}:
        own = [(i, failures(i, t or "")) for i, t, source, _ in rows if (source or "") == part]
        totals = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if f[letter]]
                left = [(i, f) for i, f in left if not f[letter]]
                totals[letter] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(f[letter] for _, f in own) - len(gone),
                    sum(f[letter] and sum(f.values()) == 1 for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(totals[order[step - 1]])
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in found} == expected
    assert len(found) == len(expected)
    assert audit_orders(failure_masks(docs.limit(0)), "ABCDE", F.col("source"), F.lit(True), F.lit(None)).count() == 0
