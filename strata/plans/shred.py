"""Creature documents to the five detail histories.

Shared by the batch load, the stream load and the backfill from stored
``raw_json``: each takes a DataFrame with ``creature_id``/``fetched_at``
columns and a typed document column ``doc`` (``schemas.CREATURE_DOC``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.nested import explode_child, explode_two_levels

KEEP = ["creature_id", "fetched_at"]


def details_rows(docs: DataFrame, raw: str = "body") -> DataFrame:
    """One details row per document, the body stored exactly as received."""
    return docs.select("creature_id", F.col("doc.height").alias("height"),
                       F.col("doc.weight").alias("weight"),
                       F.col("doc.base_experience").alias("base_experience"),
                       F.col(raw).alias("raw_json"), "fetched_at")


def type_rows(docs: DataFrame) -> DataFrame:
    out = explode_child(docs, KEEP, F.col("doc.types"), {"type_name": "type.name",
                                                         "slot": "slot"})
    return out.select("creature_id", "type_name", "slot", "fetched_at")


def stat_rows(docs: DataFrame) -> DataFrame:
    out = explode_child(docs, KEEP, F.col("doc.stats"), {"stat_name": "stat.name",
                                                         "base_stat": "base_stat",
                                                         "effort": "effort"})
    return out.select("creature_id", "stat_name", "base_stat", "effort", "fetched_at")


def ability_rows(docs: DataFrame) -> DataFrame:
    out = explode_child(docs, KEEP, F.col("doc.abilities"), {"ability_name": "ability.name",
                                                             "is_hidden": "is_hidden",
                                                             "slot": "slot"})
    return out.select("creature_id", "ability_name", "is_hidden", "slot", "fetched_at")


def move_rows(docs: DataFrame) -> DataFrame:
    """One row per move and version-group entry; the version is not kept, so rows repeat."""
    out = explode_two_levels(docs, KEEP, F.col("doc.moves"), "version_group_details",
                             {"move_name": "move.name"},
                             {"learn_method": "move_learn_method.name",
                              "level_learned_at": "level_learned_at"})
    return out.select("creature_id", "move_name", "learn_method", "level_learned_at",
                      "fetched_at")


# History table -> rows it receives from a batch of documents.
CHILD_TABLES = {
    "creature_types": type_rows,
    "creature_stats": stat_rows,
    "creature_abilities": ability_rows,
    "creature_moves": move_rows,
}
