"""Checks of the silver layer for rows that the gold layer would drop or misread.

Every check tells for each item (a row or a key) whether it fails.  The keys of
all failures go to a quarantine table, and the report counts them per check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.gold import PIVOT_STATS, Gold
from strata.sources.warehouse import Warehouse, new_run_id

# Multipliers that damage relations can carry.
KNOWN_MULTIPLIERS = [0.0, 0.5, 1.0, 2.0]

CHECKS = ["species_without_details", "details_without_species", "edge_unresolved", "stat_unlisted",
          "stat_incomplete", "slot_conflict", "type_unloaded", "multiplier_unknown"]

FAILURES = T.StructType([T.StructField("check_name", T.StringType()), T.StructField("item", T.StringType())])


def _absent(items: DataFrame, key: str, others: DataFrame, other_key: str) -> DataFrame:
    """``items`` with ``_failed``: true where no row of ``others`` has the key."""
    known = others.select(F.col(other_key).alias("_key")).distinct()
    return items.join(known, F.col(key) == F.col("_key"), "left").withColumn("_failed", F.col("_key").isNull())


def _unlisted(column: str, values: list) -> Column:
    return ~F.coalesce(F.col(column).isin(values), F.lit(False))


def checked_items(gold: Gold) -> DataFrame:
    """(check_name, item, failed) for every item of every check; ``item`` is its key as JSON."""
    species, details = gold.silver("species").select("creature_id"), gold.silver("details").select("creature_id")
    stats, types = gold.silver("stats"), gold.silver("types")
    edges, relations = gold.silver("chains"), gold.silver("relations")
    listed = F.when(F.col("base_stat").isNotNull() & F.col("stat_name").isin(list(PIVOT_STATS)), F.col("stat_name"))
    checks = {
        "species_without_details": (["creature_id"], _absent(species, "creature_id", details, "creature_id")),
        "details_without_species": (["creature_id"], _absent(details, "creature_id", species, "creature_id")),
        "edge_unresolved": (["chain_id", "from_creature", "to_creature"], edges.withColumn(
            "_failed", F.col("from_creature").isNull() | F.col("to_creature").isNull())),
        "stat_unlisted": (["creature_id", "stat_name"], stats.withColumn(
            "_failed", _unlisted("stat_name", list(PIVOT_STATS)))),
        "stat_incomplete": (["creature_id"], stats.groupBy("creature_id").agg(
            (F.size(F.collect_set(listed)) < len(PIVOT_STATS)).alias("_failed"))),
        "slot_conflict": (["creature_id", "slot"], types.filter("slot is not null").groupBy("creature_id", "slot").agg(
            (~F.min("type_name").eqNullSafe(F.max("type_name"))).alias("_failed"))),
        "type_unloaded": (["type_name"], _absent(types.select("type_name").distinct(), "type_name",
                                                 relations, "source")),
        "multiplier_unknown": (["source", "target"], relations.withColumn(
            "_failed", _unlisted("damage_multiplier", KNOWN_MULTIPLIERS))),
    }
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("check_name"), F.to_json(F.struct(*keys)).alias("item"),
                    F.col("_failed").alias("failed"))
        for name, (keys, rows) in checks.items()])


def validate(wh: Warehouse, from_tables: bool = False) -> DataFrame:
    """Run all checks once; store the failures and return the counts per check.

    Items that pass are counted before the shuffle, so only failures travel
    with their keys.  A check without items is reported with zeros.
    """
    items = checked_items(Gold(wh, from_tables))
    tallied = wh.land(items.groupBy("check_name", "failed", F.when(F.col("failed"), F.col("item")).alias("item"))
                      .agg(F.count(F.lit(1)).alias("n")), new_run_id(), "validated")
    wh.replace(tallied.filter("failed"), "quarantine", "silver", FAILURES)
    none = wh.spark.range(1).select(F.explode(F.array(*map(F.lit, CHECKS))).alias("check_name"),
                                    F.lit(False).alias("failed"), F.lit(0).cast("bigint").alias("n"))
    return tallied.select("check_name", "failed", "n").unionByName(none).groupBy("check_name").agg(
        F.sum("n").alias("n_checked"), F.sum(F.when(F.col("failed"), F.col("n")).otherwise(0)).alias("n_failed"))


# ------------------------------------------------------------- entry points

def validate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and failures of every check of the silver layer; failures are stored in quarantine."""
    return validate(Warehouse.scratch(spark, data_dir))
