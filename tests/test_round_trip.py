"""Nesting flat child rows into creature documents and shredding them back is exact."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from strata.plans import shred
from strata.sources import schemas
from strata.sources.responses import with_document

STAMP = dt.datetime(2024, 5, 6, 7, 8, 9)

# Made-up child rows; creature 3 has no moves, creature 2 repeats a move entry.
TYPES = [(1, "ember", 1), (1, "gale", 2), (2, "tide", 1), (3, "stone", 1)]
STATS = [(1, "hp", 45, 0), (1, "speed", 60, 1), (2, "hp", 50, 2), (3, "attack", None, 0)]
ABILITIES = [(1, "blaze", False, 1), (2, "swim", None, 1), (2, "mist", True, 3), (3, "rock", False, 1)]
MOVES = [(1, "tackle", [("level-up", 1), ("level-up", 1)]), (1, "ember", [("machine", 0)]),
         (2, "splash", [("egg", 0), ("level-up", 12), ("level-up", 12)])]


def _documents(spark):
    types = spark.createDataFrame(TYPES, "id long, name string, slot long").groupBy("id").agg(
        F.collect_list(F.struct("slot", F.struct("name").alias("type"))).alias("types"))
    stats = spark.createDataFrame(STATS, "id long, name string, base long, effort long").groupBy(
        "id").agg(F.collect_list(F.struct(F.col("base").alias("base_stat"), "effort",
                                          F.struct("name").alias("stat"))).alias("stats"))
    abilities = spark.createDataFrame(
        ABILITIES, "id long, name string, hidden boolean, slot long").groupBy("id").agg(
        F.collect_list(F.struct(F.col("hidden").alias("is_hidden"), "slot",
                                F.struct("name").alias("ability"))).alias("abilities"))
    moves = spark.createDataFrame(
        [(i, m, [{"level_learned_at": lv, "move_learn_method": {"name": how},
                  "version_group": {"name": f"v{n}"}} for n, (how, lv) in enumerate(v)])
         for i, m, v in MOVES],
        "id long, name string, versions array<struct<level_learned_at:long,"
        "move_learn_method:struct<name:string>,version_group:struct<name:string>>>")
    moves = moves.groupBy("id").agg(F.collect_list(F.struct(
        F.struct("name").alias("move"), F.col("versions").alias("version_group_details")))
        .alias("moves"))
    docs = (types.join(stats, "id", "full").join(abilities, "id", "full")
            .join(moves, "id", "left")
            .withColumn("moves", F.coalesce("moves", F.array().cast(moves.schema["moves"].dataType)))
            .withColumn("extra", F.lit("ignored")))
    body = F.to_json(F.struct(*[F.col(c) for c in docs.columns]))
    return docs.select(F.col("id").alias("creature_id"), body.alias("body"),
                       F.lit(STAMP).alias("fetched_at"))


def test_shredding_nested_documents_returns_the_flat_rows(spark):
    parsed = with_document(_documents(spark), schemas.CREATURE_DOC).filter(
        F.col("doc").isNotNull())
    got = {table: Counter(tuple(r)[:-1] for r in rows(parsed).collect())
           for table, rows in shred.CHILD_TABLES.items()}
    assert got["creature_types"] == Counter((i, n, s) for i, n, s in TYPES)
    assert got["creature_stats"] == Counter(STATS)
    assert got["creature_abilities"] == Counter(ABILITIES)
    assert got["creature_moves"] == Counter(
        (i, m, how, lv) for i, m, versions in MOVES for how, lv in versions)
    ids = sorted(r.creature_id for r in shred.details_rows(parsed).collect())
    assert ids == [1, 2, 3]
