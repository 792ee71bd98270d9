"""The corpus operators applied to whole tables, against plain versions and held-out rows."""

from __future__ import annotations

import hashlib
import os
import struct
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import queries
from strata.llm.byte_bpe import read_ranks
from tests.conftest import data_root
from tests.llm.test_periodic import plain_runs
from tests.llm.test_private_data import KINDS, plain_spans

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _table(name: str, dataset: str = "sf0.001") -> pd.DataFrame:
    return pd.read_parquet(f"{data_root()}/{dataset}/{name}.parquet")


def _texts() -> dict[int, str]:
    docs = _table("documents")
    return dict(zip(docs["doc_id"], docs["text"].fillna("")))


def _file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _fold(ids: pd.Series, folds: int) -> np.ndarray:
    return np.array([zlib.crc32(str(i).encode()) % folds for i in ids])


def test_quality_and_language_are_right_on_rows_they_never_saw(spark):
    folder = f"{data_root()}/sf0.01"
    scored = queries.score_quality(spark, folder).toPandas().merge(_table("labels", "sf0.01"), on="doc_id", how="left")
    assert (scored["held_out"] == (_fold(scored["doc_id"], 3) == 1)).all()
    assert (scored["predicted"] == (scored["score"] >= 0.5)).all() and scored["score"].between(0, 1).all()
    known = scored[scored["held_out"]].dropna(subset=["quality"])
    assert (known["predicted"] == known["quality"]).mean() > 0.9

    docs = _table("documents", "sf0.01")
    found = queries.identify_languages(spark, folder).toPandas().merge(docs, on="doc_id")
    assert len(found) == len(docs) and (found["held_out"] == (_fold(found["doc_id"], 4) == 2)).all()
    known = found[found["held_out"]].dropna(subset=["lang"])
    assert (known["lang_pred"] == known["lang"]).mean() > 0.95


def test_tokens_equal_those_of_the_libraries(spark):
    folder, texts = f"{data_root()}/sf0.001", _texts()
    words = Tokenizer.from_str(_file(queries.WORD_TOKENIZER).decode())
    words.encode_special_tokens = True
    pieces = queries.pack_documents(spark, folder).toPandas().sort_values(["doc_id", "start"])
    assert set(pieces["doc_id"]) == set(texts)
    for doc_id, own in pieces.groupby("doc_id"):
        ids = [*words.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        for row in own.itertuples():
            part = ids[row.start:row.start + row.length]
            assert row.doc_tokens == len(ids) and row.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))

    library = tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={}, mergeable_ranks=read_ranks(_file(queries.BYTE_RANKS)))
    for row in queries.encode_documents(spark, folder).collect():
        ids = library.encode_ordinary(texts[row.doc_id])
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), _sha(struct.pack(f"<{len(ids)}I", *ids)), _sha(texts[row.doc_id]))


def test_rules_runs_and_personal_data_equal_plain_versions(spark):
    folder, texts = f"{data_root()}/sf0.001", _texts()
    for row in queries.judge_documents(spark, folder).collect():
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert not (row.kept and row.base_failed)
    for row in queries.find_private_data(spark, folder).collect():
        spans = plain_spans(texts[row.doc_id])
        listed = [f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in range(4)]
        assert row.base_sha256 == _sha(",".join(listed)) and set(listed) <= set(row.spans.split(",")) | {""}
    short = {i: text for i, text in texts.items() if len(text.split()) < 800}
    docs = spark.createDataFrame([*short.items(), (-1, "a b c " * 9 + "d")], "doc_id long, text string")
    for row in queries.digest_runs(docs).collect():
        runs = plain_runs((short.get(row.doc_id) or "a b c " * 9 + "d").split(), 12)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == _sha("".join(f"{s},{n},{p}\n" for s, n, p in runs))


def _shingles(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def test_near_duplicate_classes_equal_those_of_all_pairs(spark):
    texts = _texts()
    sets = {i: _shingles(text) for i, text in texts.items()}
    up = {i: i for i in texts}

    def root(i):
        return i if up[i] == i else root(up[i])

    for a in texts:
        for b in texts:
            if a < b and (texts[a] == texts[b] or (sets[a] & sets[b]).total() >= 0.8 * (sets[a] | sets[b]).total()):
                low, high = sorted((root(a), root(b)))
                up[high] = low
    found = {r.doc_id: r.class_id for r in queries.classify_near_duplicates(spark, f"{data_root()}/sf0.001").collect()}
    assert found == {i: root(i) for i in texts}


def test_formatted_chats_read_back_as_they_were(spark):
    rows = _table("conversations")
    frame = spark.read.parquet(f"{data_root()}/sf0.001/conversations.parquet")
    found = {r.conv_id: r for r in queries.digest_chats(frame).collect()}
    assert set(found) == set(rows["conv_id"])
    for conv_id, own in rows.assign(text=rows["text"].fillna("")).sort_values("turn").groupby("conv_id"):
        learnt = "".join(own.loc[own["role"] == "assistant", "text"])
        row = found[conv_id]
        assert row.n_turns == len(own)
        assert row.turns_sha256 == _sha("".join(f"{r.role}\n{r.text}\n" for r in own.itertuples()))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), _sha(learnt))


def test_nearest_vectors_are_those_of_a_full_search(spark):
    rows = _table("embeddings").dropna()
    vectors = np.array(rows["embedding"].tolist(), float)
    ids = rows["vec_id"].to_numpy()
    whole = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
    ids, vectors = ids[whole], vectors[whole]
    found = queries.nearest_vectors(spark, f"{data_root()}/sf0.001").toPandas()
    asked, hits = ids[ids % 20 == 0], 0
    assert set(found["query_id"]) == set(asked)
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = vectors @ vectors[ids == query][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        assert own["score"].to_numpy() == pytest.approx(scores[[np.flatnonzero(ids == i)[0] for i in own["vec_id"]]])
        assert own["rank"].tolist() == list(range(1, len(order) + 1))
        hits += len(set(ids[order]) & set(own["vec_id"]))
    assert hits >= 0.95 * len(found)


def test_cleaned_lines_and_licences_keep_every_document(spark):
    folder, texts = f"{data_root()}/sf0.001", _texts()
    cleaned = {r.doc_id: r.text or "" for r in queries.clean_lines(spark, folder).collect()}
    assert set(cleaned) == set(texts)
    for doc_id, text in cleaned.items():
        assert not Counter(text.split("\n")) - Counter([*texts[doc_id].split("\n"), ""])
    assert {r.doc_id for r in queries.scan_licenses(spark, folder).collect()} == set(texts)


def test_the_pipeline_packs_what_every_stage_keeps(spark):
    folder = f"{data_root()}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, folder)
        assert after.columns == docs.columns
        kept = {r.doc_id for r in after.select("doc_id").collect()}
        assert kept <= {r.doc_id for r in left.select("doc_id").collect()} and kept
        left = after
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert set(pieces["doc_id"]) == kept
    assert (pieces.groupby("doc_id")["length"].sum() == pieces.groupby("doc_id")["doc_tokens"].first()).all()
