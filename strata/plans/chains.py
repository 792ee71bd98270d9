"""Evolution-chain validation and paths over silver edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import cyclic_nodes, inherited, maximal_paths
from strata.plans.gold import Gold
from strata.sources.warehouse import Warehouse

# Separator of the names in a path, and the stand-in for a missing name.
PATH_SEPARATOR = " -> "
MISSING_NAME = "?"


def creatures_on_cycles(chains: DataFrame) -> DataFrame:
    """(chain_id, creature_id) of creatures that can reach themselves within their chain."""
    return cyclic_nodes(chains, "chain_id", "from_creature", "to_creature", node="creature_id")


def named_paths(chains: DataFrame, species: DataFrame) -> DataFrame:
    """Every maximal root-to-leaf path with its ids, length and readable names.

    Names are attached by exploding each path with positions and joining the
    species table (a shuffle join on the creature id, as the species table
    grows with the data), then re-assembling the names in path order.
    """
    paths = maximal_paths(chains, "chain_id", "from_creature", "to_creature")
    names = species.select(F.col("creature_id").alias("_id"), "species_name")
    steps = paths.select("chain_id", "path", F.posexplode("path").alias("_pos", "_id"))
    named = steps.join(names, "_id", "left")
    joined = named.groupBy("chain_id", "path").agg(
        F.array_sort(F.collect_list(F.struct(
            "_pos", F.coalesce("species_name", F.lit(MISSING_NAME)).alias("_name")))).alias("_n"))
    return joined.select(
        "chain_id", "path", (F.size("path") - 1).cast("int").alias("n_edges"),
        F.array_join(F.transform("_n", lambda x: x["_name"]), PATH_SEPARATOR).alias("path_names"))


# ------------------------------------------------------------- entry points

def edge_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatures sitting on a directed cycle of their evolution chain."""
    return creatures_on_cycles(Gold(Warehouse.read_only(spark, data_dir)).silver("chains"))


def evolution_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete evolution path from a chain root to a final form."""
    gold = Gold(Warehouse.read_only(spark, data_dir))
    return named_paths(gold.silver("chains"), gold.silver("species"))


def inherited_movepool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every move a creature learns or carries over from an earlier stage of its evolution."""
    gold = Gold(Warehouse.read_only(spark, data_dir))
    return inherited(gold.silver("moves"), gold.silver("chains"), "creature_id", "move_name",
                     "from_creature", "to_creature", "evolutions_back")
