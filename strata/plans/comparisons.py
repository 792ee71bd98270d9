"""Creatures compared with all others: similar move sets, unbeaten stats, and a team that covers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.graph import materialize
from strata.operators.similar_sets import similar_pairs
from strata.operators.skyline import unbeaten
from strata.plans.gold import PIVOT_STATS, Gold, set_effectiveness, type_sets
from strata.sources import schemas
from strata.sources.warehouse import Warehouse

# Creatures play alike if they share this part of the moves that either of them knows.
ALIKE = 0.5

TEAM = T.StructType([
    T.StructField("pick", T.IntegerType()), T.StructField("creature_id", T.LongType()),
    T.StructField("species_name", T.StringType()), T.StructField("bst", T.LongType()),
    T.StructField("n_new", T.LongType()), T.StructField("n_left", T.LongType())])


def pick_team(profile: DataFrame, types: DataFrame, relations: DataFrame) -> DataFrame:
    """Members that together threaten every creature that can be threatened, the most helpful first.

    A creature threatens those that take more than the usual damage from one of its types.  Whom it
    threatens depends on type sets alone, so each set is weighed once, by the number of
    creatures that have it, and stands for its strongest member.  Every pick reads only the table of
    sets that threaten each other; the driver gets one row for each pick.
    """
    spark = profile.sparkSession
    sets = type_sets(types)
    typed = profile.select("creature_id", "species_name", "bst").join(sets, "creature_id")
    strongest = F.max_by(F.struct("creature_id", "species_name", "bst"),
                         F.struct(F.col("bst").isNotNull(), "bst", -F.col("creature_id")))
    members = typed.groupBy("type_set").agg(F.count("*").alias("n"), strongest.alias("member"))
    weak = (set_effectiveness(sets, types, relations).filter("final_damage_multiplier > 1")
            .select(F.col("type_set").alias("target"), "attacker"))
    hits = (members.select("type_set", "member", F.explode("type_set").alias("attacker")).join(weak, "attacker")
            .select("type_set", "member", "target").distinct())
    open_hits = materialize(hits.join(members.select(F.col("type_set").alias("target"), "n"), "target"))
    team, left = [], profile.count()
    while True:  # ends: every pick removes at least one target
        best = (open_hits.groupBy("type_set", "member").agg(F.sum("n").alias("n_new"))
                .orderBy(F.desc("n_new"), F.desc_nulls_last("member.bst"), "member.creature_id").first())
        if best is None:
            return spark.createDataFrame(team, TEAM)
        left -= best["n_new"]
        team.append((len(team) + 1, *best["member"], best["n_new"], left))
        covered = open_hits.filter(F.col("type_set") == F.lit(best["type_set"])).select("target")
        open_hits = materialize(open_hits.join(covered, "target", "left_anti"))


# ------------------------------------------------------------- entry points

def similar_movesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of creatures that share at least half of the moves they know together."""
    moves = Warehouse.read_only(spark, data_dir).history("creature_moves")
    pairs = similar_pairs(moves, "creature_id", "move_name", ALIKE)
    return pairs.select(F.col("a").alias("creature_id"), F.col("b").alias("other_id"), "n_shared", "similarity")


def unbeaten_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatures that no other one beats across all six stats."""
    stats = materialize(Gold(Warehouse.read_only(spark, data_dir)).stats_pivot())
    return unbeaten(stats, list(PIVOT_STATS.values())).select(*schemas.STATS_PIVOT.fieldNames())


def covering_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """A small team that can hit the weakness of every creature, in the order of picking."""
    gold = Gold(Warehouse.read_only(spark, data_dir))
    return pick_team(materialize(gold.profile()), gold.silver("types"), gold.silver("relations"))
