"""Personal data: the usual shapes against plain regular expressions, and patterns that lead to others.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from strata.llm.private_data import KINDS, find_private_data, passes_luhn, well_formed

PARTS = ["a", "Z", "7", "12", "255", "256", "@", ".", "-", " ", "+", "+1", "(", ")", "_", "%", "é", "b.c", "4111",
         "1111", "x@y.z", "1.2.3.4"]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, shape in enumerate([r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                                  r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
                                  r"\+[0-9][\x20().0-9-]+[0-9]"]):
        for m in re.finditer(shape, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == 0 or kind == 1 and max(map(int, m.group().split("."))) <= 255
                    or kind == 2 and 13 <= len(digits) <= 19 and passes_luhn(digits)
                    or kind == 3 and 9 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return found


def test_usual_shapes_equal_plain_expressions():
    rng = random.Random(4)
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    for _ in range(30_000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 14)))
        assert well_formed(text) == plain_spans(text), text
    for text in ("a" * 200_000, "7" * 200_000, "1." * 100_000, "a@" * 100_000, "+7 " * 70_000):
        well_formed(text)


def test_patterns_discover_identifiers_that_no_shape_would(spark):
    rng = random.Random(9)

    def number(start: str) -> str:
        return f"{start}{rng.randint(10, 99)} {rng.randint(1000, 9999)} {rng.randint(10, 99)}"

    shared = number("0")
    texts = [f"Some words, phone: {number('+49 ')} and more" for _ in range(12)]
    texts += [f"Some words, phone: {n} and more" for n in (shared, number("0"), number("0"))]
    # The second pattern announces only what the first one has led to, and one number more.
    texts += [f"dial {n} at night" for n in [re.search("0[0-9 ]+[0-9]", t).group() for t in texts[12:15]]]
    texts += [f"dial {number('0')} at night"]
    clean = [f"in the year {1900 + i} the mill made 1250 300 2{i} bags" for i in range(40)]
    odd = ["", None, "phone: ", clean[0], clean[0], "phone"]
    rows = [(i, t, "x") for i, t in enumerate([*texts, *clean, *odd])]
    docs = spark.createDataFrame([*rows, rows[0], (None, texts[13], "x")], "doc_id long, text string, spans string")
    found = find_private_data(docs).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        text = rows[13 if row.doc_id is None else row.doc_id][1] or ""
        assert [tuple(s) for s in row.spans] == plain_spans(text)
        numbers = re.findall(r"(?:phone: |dial )(0[0-9 ]+[0-9])", text)
        assert [(KINDS[s.kind], text[s.start:s.end]) for s in row.discovered] == [("phone", n) for n in numbers]
    once = find_private_data(docs, rounds=1).filter("size(discovered) > 0").collect()
    assert max(r.doc_id for r in once if r.doc_id) == 17
    assert find_private_data(docs.limit(0)).count() == 0
