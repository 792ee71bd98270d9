"""The operators that read texts, against plain versions of themselves and odd rows."""

from __future__ import annotations

import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import byte_bpe, language_id, licenses, line_dedup, near_dedup, packing, quality, quality_rules

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made up for the tests: parts that tokenizers and splitters treat specially.
PARTS = ["'", "s", "T", "re", "ve", " ", "  ", "\n", "\t", "x", "7", "!", "É", "中", "'s", "\x1c", "Σ", "İ",
         "<|endoftext|>", ".", "|", "#", "́", "\xa0"]
DOCS = "doc_id long, text string, source string, score string, found string"


def _file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _texts(n: int, longest: int = 30) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, longest))) for _ in range(n)]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", "x", "y") for i, t in enumerate(texts)], DOCS)


def test_byte_bpe_equals_the_tiktoken_library_and_decodes_exactly(spark):
    data = _file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(data), special_tokens={})
    texts = [*_texts(3000), "", None, "long " * 50_000, "a" * 20_000]
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(_docs(spark, texts), data), data).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
    assert byte_bpe.encode_texts(_docs(spark, texts).limit(0), data).count() == 0


def test_packing_holds_every_token_once_without_gaps(spark):
    data = _file("word_bpe_49k.json").decode()
    library = Tokenizer.from_str(data)
    library.encode_special_tokens = True
    texts = [*_texts(400), "", None, "word and " * 9000]
    pieces = packing.pack(packing.tokenize(_docs(spark, texts).repartition(5), data, end_id=1), length=64).toPandas()
    for doc_id, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
    assert pieces["doc_id"].nunique() == len(texts)
    sizes = pieces.groupby("sequence_id")["length"].sum().sort_index()
    assert (sizes[:-1] == 64).all() and sizes.iloc[-1] <= 64
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
    joined = packing.join_pieces(spark.createDataFrame(pieces)).count()
    assert joined == len(sizes)


def test_rule_measurements_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) + "\n" * rng.randint(0, 2) for _ in range(300)]
    texts += ["x y z\n" * 30, " \n\t", "", None, "#|<\n#|<\n ", "one two three four five six seven eight"]
    for row in quality_rules.ledger(_docs(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(covered), len(lines) - len(set(lines)))


def test_ablations_read_the_bits_alone(spark):
    rows = spark.createDataFrame([(0,), (1,), (3,), (2,), (2,)], "failed long")
    found = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablations(rows, "base").collect()}
    assert found == {"few_words": (2, 1), "repeated_words": (3, 2)}


def _similar(a: str, b: str) -> float:
    sets = [{tuple(t.split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in (a, b)]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_near_duplicates_equal_the_classes_of_all_pairs(spark):
    rng = random.Random(11)
    texts = []
    for group in range(12):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.randint(60, 200))]
        for copy in range(6):
            words = base[:]
            for _ in range(copy):
                words[rng.randrange(len(words))] = f"x{rng.randrange(4000)}"
            texts.append(" ".join(words))
    texts += [texts[0], texts[0], "", "", "short text", "short text", None, None]
    up = list(range(len(texts)))

    def root(i):
        return i if up[i] == i else root(up[i])

    for i, a in enumerate(texts):
        for j in range(i):
            b = texts[j]
            if a is not None and b is not None and (a == b or (a and b and _similar(a, b) >= 0.8)):
                low, high = sorted((root(i), root(j)))
                up[high] = low
    docs = _docs(spark, texts)
    docs = docs.unionByName(docs.limit(3)).unionByName(spark.createDataFrame([(None, "x", "a", "", "")], DOCS))
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: root(i) for i in range(len(texts))}
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_successive_versions_of_a_text_share_a_class(spark):
    rng, texts = random.Random(5), []
    for chain in range(60):
        words = [f"w{rng.randrange(10**6)}" for _ in range(154)]
        for _ in range(20):
            at = rng.randrange(4, 142)
            words[at:at + 8] = [f"w{rng.randrange(10**6)}" for _ in range(8)]
            texts.append(" ".join(words))
    assert all(_similar(a, b) >= 0.8 for i, (a, b) in enumerate(zip(texts, texts[1:])) if i % 20 < 19)
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(_docs(spark, texts)).collect()}
    assert found == {i: i - i % 20 for i in range(len(texts))}


def test_repeated_rows_and_copies_without_an_id_stay_once(spark):
    rows = [(1, "one text"), (1, "one text"), (2, "one text"), (3, "another"), (None, "no id"), (None, "no id"),
            (None, "no id either")]
    docs = spark.createDataFrame([(*row, "a", "x", "y") for row in rows], DOCS)
    found = Counter((r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert found == Counter({(1, "one text"), (3, "another"), (None, "no id"), (None, "no id either")})


def test_darts_agree_as_often_as_weighted_sets_overlap():
    owner, elements = np.array([0, 0, 1, 1]), np.array([5, 6, 5, 6], np.uint64)
    found = near_dedup.throw_darts(owner, elements, np.array([3, 1.5, 1.5, 1.5]), 3, coordinates=4000)
    assert abs((found[0] == found[1]).mean() - 3 / 4.5) < 0.03
    assert not found[2].any()


def test_boilerplate_lines_go_and_content_stays(spark):
    menu, rows = "Home | News", []
    rows += [(i, f"{menu}\ncontent {i} of this page\n", "a", "x", "y") for i in range(20)]
    rows += [(i, "a copied page\nof two lines", "b", "x", "y") for i in range(20, 40)]
    rows += [(40, f"{menu}\nelsewhere", "c", "x", "y"), (41, None, "a", "x", "y"), (42, "", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    cleaned = line_dedup.drop_boilerplate(docs)
    found = {r.doc_id: r.text for r in cleaned.collect()}
    assert cleaned.columns == docs.columns
    assert found == {r[0]: r[1].replace(menu + "\n", "") if r[2] == "a" and r[1] else r[1] for r in rows}
    assert line_dedup.drop_boilerplate(docs.limit(0)).count() == 0


def test_short_pages_lose_a_long_frame_and_copied_pages_stay(spark):
    # Made up for the test: a frame longer than its content, and a page with small edits in every copy.
    top, end = [f"a long menu entry {i}" for i in range(4)], ["a long notice", "an even longer notice"]
    rows = [(i, "\n".join([*top, f"text {i}", *end]), "a", "x", "y") for i in range(30)]
    copied = [f"line {i} of a copied page" for i in range(12)]
    edited = ["\n".join([*copied[:i % 12], f"edit {i}", *copied[i % 12 + 1:]]) for i in range(30)]
    rows += [(30 + i, "\n".join([*top, text]) if i % 2 else text, "b", "x", "y") for i, text in enumerate(edited)]
    rows += [(60 + i, "\n".join([*top, f"other {i}"]), "b", "x", "y") for i in range(40)]
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == ({i: f"text {i}" for i in range(30)} | {30 + i: text for i, text in enumerate(edited)}
                     | {60 + i: f"other {i}" for i in range(40)})


def test_frame_lines_of_a_few_pages_in_a_hundred_go(spark):
    # Made up for the test: notices on 2, 3 and 5 % of a host's pages, above or below the content.
    notices = ["two"] * 10 + ["three"] * 15 + ["five"] * 25 + [None] * 450
    rows = []
    for i, notice in enumerate(notices):
        lines = [f"text {i}", f"more {i}"]
        if notice:
            lines.insert(i % 2 * 2, notice)
        rows.append((i, "\n".join(lines), "a", "x", "y"))
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i: f"text {i}\nmore {i}" for i in range(500)}


def test_license_rules_take_the_longest_row_of_sentences(spark):
    known = licenses.SENTENCES
    bsd = [known[s] + "." for s in ("bsd_grant", "bsd_source", "bsd_binary", "bsd_names")]
    texts = ["\n".join(bsd), " ".join(bsd[:3]), "Intro. Released under the MIT License! Then text.", "mit license",
             "", None, "All rights reserved.\nLicensed under the Apache License, Version 2.0."]
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(_docs(spark, texts)).collect()}
    assert found == {0: ["BSD-3-Clause"], 1: ["BSD-2-Clause"], 2: ["MIT"], 3: [], 4: [], 5: [],
                     6: ["Apache-2.0", "all-rights-reserved"]}


def test_license_notices_in_headers_and_wrapped_over_lines_are_found(spark):
    known = licenses.SENTENCES
    mit = "Copyright (c) A. Body\n\n" + textwrap.fill(known["mit_grant"] + ":", 70) + "\n\nThe above"
    bsd = "\n".join(textwrap.fill(f"{i}. {known[s]}.", 70, subsequent_indent="   ") for i, s in
                    enumerate(("bsd_source", "bsd_binary", "bsd_names"), 1))
    bsd = "Copyright A. Body\nAll rights reserved.\n\n" + textwrap.fill(known["bsd_grant"] + ":", 70) + "\n" + bsd
    gpl = [textwrap.fill(known["gpl_free"].replace("software you", f"software{mark} you", 1) + ".", 70)
           for mark in ":;"]
    commented = "/*\n * A tool\n *\n" + textwrap.indent(gpl[0], " * ") + "\n */"
    apache = ('Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in\n'
              "compliance with the License. You may obtain a copy of the License at\n\n    an address")
    texts = ["# SPDX-License-Identifier: MIT\nimport os", "// SPDX-License-Identifier: Apache-2.0", mit, bsd, *gpl,
             commented, apache]
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(_docs(spark, texts)).collect()}
    assert found == dict(enumerate([["MIT"], ["Apache-2.0"], ["MIT"], ["BSD-3-Clause", "all-rights-reserved"],
                                    *[["GPL-3.0-or-later"]] * 3, ["Apache-2.0"]]))


def test_license_expressions_and_other_families_are_found(spark):
    free = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as "
            "published by the Free Software Foundation; either version {} of the License, or (at your option) any later "
            "version.")
    texts = {
        "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause": ["Apache-2.0", "BSD-3-Clause", "MIT"],
        "# SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0\nx": ["GPL-2.0-or-later"],
        textwrap.fill(free.format("program", "General Public", 2), 72): ["GPL-2.0-or-later"],
        textwrap.fill(free.format("library", "Lesser General Public", "2.1"), 72): ["LGPL-2.1-or-later"],
        textwrap.fill(free.format("program", "Affero General Public", 3), 72): ["AGPL-3.0-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "SPDX-License-Identifier: no such licence": [],
        "a text about the MIT OR Apache-2.0": [],
    }
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(_docs(spark, list(texts))).collect()}
    assert found == dict(enumerate(texts.values()))
    own = licenses.LicenseTable({"house": "house rules apply"}, (("House", ("house",)),))
    assert licenses.scan_licenses(_docs(spark, ["House rules apply!"]), table=own).first().licenses == ["House"]


# Made up for the tests: syllables of two invented languages.
LANGUAGES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ein", "ver"]}


def _invented(language: str, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(LANGUAGES[language], k=3)) for _ in range(rng.randint(3, 60)))


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, _invented(lang, rng), lang) for i in range(300) for lang in LANGUAGES]
    docs = spark.createDataFrame([*rows, (0, None, "aa"), (0, "katomi", None)], "doc_id long, text string, lang string")
    models = language_id.train(docs, F.col("text"), F.col("lang"))
    held = [(lang, _invented(lang, rng)) for _ in range(100) for lang in LANGUAGES]
    odd = [("und", None), ("und", ""), ("und", "12 !?")]
    asked = spark.createDataFrame([*held, *odd], "lang string, text string")
    found = asked.withColumn("got", language_id.identify(asked, models, F.col("text"))).collect()
    assert all(r.got.language == r.lang for r in found)
    assert [r.got.rejected for r in found] == [False] * len(held) + [True] * len(odd)
    assert language_id.train(docs.limit(0), F.col("text"), F.col("lang")).predict(["a"])["rejected"].all()


def test_quality_is_learnt_from_document_labels(spark):
    rng = random.Random(4)

    def text(good: bool) -> str:
        pages = [_invented("aa", rng) for _ in range(8)]
        if not good:
            pages[rng.randrange(8)] = "BUY!! NOW!! " * 40
        return "\n".join(pages)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(450)]
    docs = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, label int")
    model = quality.train(docs.select("doc_id", "text"), docs.filter("doc_id < 300").select("doc_id", "label"))
    found = docs.withColumn("p", quality.score(docs, model, F.col("text"))).filter("doc_id >= 300").toPandas()
    assert found["p"].between(0, 1).all()
    known = found.dropna(subset=["label"])
    assert ((known["p"] >= 0.5) == (known["label"] == 1)).mean() >= 0.95
    empty = quality.train(docs.select("doc_id", "text"), docs.select("doc_id", "label").limit(0))
    assert empty.predict(["a", ""]).tolist() == pytest.approx([0.5, 0.5])
