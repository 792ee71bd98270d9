"""Chat formatting from reply trees, and nearest neighbours, against plain versions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from strata.llm import chat, vantage

MESSAGES = "tree long, message long, parent long, role string, text string, score double"
# Made up for the test: a text that quotes the template's own marks.
QUOTED = r"\<turn></turn>\\<says> <\turn> ok"


def test_every_branch_is_a_conversation_and_the_best_come_first(spark):
    # Made-up messages: 1 has two answers, 2-1 answers an unknown one, tree 3 is a circle.
    rows = [(1, 1, None, "user", QUOTED, None), (1, 2, 1, "assistant", "b", 1.0), (1, 3, 1, "assistant", QUOTED, 5.0),
            (1, 4, 3, None, None, 0.0), (2, 1, 9, "user", "x", 0.0), (3, 1, 2, "user", "x", 0.0), (3, 2, 1, "user", "x", 0.0)]
    messages = spark.createDataFrame(rows, MESSAGES)
    chats = chat.format_chats(messages, branches=None).withColumn("turns", chat.read_turns(F.col("formatted")))
    chats = chats.withColumn("learnt", chat.read_loss(F.col("formatted"), F.col("loss")))
    found = {(r.tree, r.leaf): ([tuple(t) for t in r.turns], r.learnt) for r in chats.collect()}
    assert found == {
        (1, 2): ([("user", QUOTED), ("assistant", "b")], ["b"]),
        (1, 4): ([("user", QUOTED), ("assistant", QUOTED), ("", "")], [QUOTED]),
        (2, 1): ([("user", "x")], [])}
    assert {r.leaf for r in chat.format_chats(messages, branches=1).filter("tree = 1").collect()} == {4}
    assert chat.format_chats(messages.limit(0)).count() == 0


def test_long_conversations_keep_their_order(spark):
    turns = spark.range(300).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                    F.col("id").cast("string").alias("text"))
    row = chat.format_chats(chat.threads(turns)).select(chat.read_turns(F.col("formatted")).alias("turns")).first()
    assert [t.text for t in row.turns] == [str(i) for i in range(300)]


def test_factor_one_finds_exactly_the_nearest(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 8)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[1000:1500] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3001, None), (3002, [0.0] * 8), (3003, [float("nan")] * 8), (3004, [None] * 8), (None, [1.0] * 8), rows[0]]
    table = spark.createDataFrame([*rows, *odd], "id long, vector array<double>")
    found = vantage.nearest(table, table.filter("id % 100 = 0"), k=20, factor=1.0).toPandas()
    assert found["query_id"].nunique() == 30
    for query, own in found.groupby("query_id"):
        scores = np.einsum("d,vd->v", vectors[query], vectors)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        assert own.sort_values("rank")["id"].tolist() == best.tolist()
        assert np.allclose(own.sort_values("rank")["score"], scores[best])
    assert vantage.nearest(table.limit(0), table.limit(0)).count() == 0


def test_turns_without_a_conversation_id_are_formatted(spark):
    # Made up for the test: chat turns.
    turns = spark.createDataFrame([(None, 1, "user", "hi"), (None, 2, "assistant", "yes"), ("a", 1, "user", "no")],
                                  "conv_id string, turn long, role string, text string")
    formatted = chat.format_chats(chat.threads(turns))
    found = {r.tree: [tuple(t) for t in r.turns]
             for r in formatted.select("tree", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert found == {None: [("user", "hi"), ("assistant", "yes")], "a": [("user", "no")]}
