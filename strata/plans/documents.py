"""Whole documents: one published per creature, and the fields that stored ones hold over time."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import utc_date
from strata.operators.latest import ascending_nulls_last
from strata.plans.gold import Gold, set_effectiveness, type_sets
from strata.sources.warehouse import Warehouse

# Stands in a path for each step into an array.
ELEMENT = "[]"


# ------------------------------------------------------------ published documents

def _listed(rows: DataFrame, name: str, order: list[str], value: Column) -> DataFrame:
    """``creature_id`` and the array ``name`` of one value for each row, in order, NULLs last."""
    keys = F.struct(*[term.alias(f"o{i}") for i, term in enumerate(ascending_nulls_last(order))])
    entries = F.array_sort(F.collect_list(F.struct(keys.alias("order"), value.alias("value"))))
    return rows.groupBy("creature_id").agg(entries.alias("_entries")).select(
        "creature_id", F.transform("_entries", lambda e: e["value"]).alias(name))


def _weaknesses(types: DataFrame, relations: DataFrame) -> DataFrame:
    """The attackers that each creature takes more than the usual damage from, by name."""
    sets = type_sets(types)
    weak = set_effectiveness(sets, types, relations).filter("final_damage_multiplier > 1")
    per_set = weak.groupBy("type_set").agg(F.array_sort(F.collect_set("attacker")).alias("weak_to"))
    return sets.join(per_set, "type_set").select("creature_id", "weak_to")


def _neighbours(chains: DataFrame, own: str, other: str, name: str) -> DataFrame:
    return (chains.filter(F.col(own).isNotNull()).groupBy(F.col(own).alias("creature_id"))
            .agg(F.array_sort(F.collect_set(other)).alias(name)))


def nested_documents(gold: Gold) -> DataFrame:
    """One document per creature of the profile, with all that silver and gold know of it.

    Each part is gathered by creature before it is joined.  A part without any row is an empty array.
    """
    chains, types = gold.silver("chains"), gold.silver("types")
    parts = [
        _listed(types, "types", ["slot", "type_name"], F.col("type_name")),
        _listed(gold.silver("stats"), "stats", ["stat_name"], F.struct("stat_name", "base_stat")),
        _listed(gold.silver("abilities"), "abilities", ["slot", "ability_name"], F.struct("ability_name", "is_hidden")),
        _listed(gold.silver("moves"), "moves", ["move_name", "learn_method", "level_learned_at"],
                F.struct("move_name", "learn_method", "level_learned_at")),
        _weaknesses(types, gold.silver("relations")),
        _neighbours(chains, "to_creature", "from_creature", "evolves_from"),
        _neighbours(chains, "from_creature", "to_creature", "evolves_to"),
    ]
    out = gold.profile().select("creature_id", "species_name", "generation", "bst")
    for part in parts:
        name = part.columns[1]
        out = out.join(part, "creature_id", "left").withColumn(
            name, F.coalesce(name, F.array().cast(part.schema[name].dataType)))
    return out


# ---------------------------------------------------------------- fields over time

def json_fields(text: str | None) -> set[tuple[tuple[str, ...], str]]:
    """Every (path, JSON type) that occurs in a document; empty unless the text is a JSON object.

    The last value of a repeated name counts.  Lists and objects are walked to any depth.
    """
    try:
        # NaN and Infinity are no JSON; reading them as whole numbers fails.
        document = json.loads(text or "", parse_constant=int)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(document, dict):
        return set()
    found, todo = set(), [((), document)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            found.add((path, "object"))
            todo += [((*path, name), child) for name, child in value.items()]
        elif isinstance(value, list):
            found.add((path, "array"))
            todo += [((*path, ELEMENT), child) for child in value]
        elif isinstance(value, bool):
            found.add((path, "boolean"))
        else:
            found.add((path, "null" if value is None else "string" if isinstance(value, str) else "number"))
    return found


def fields_by_day(details: DataFrame) -> DataFrame:
    """How many of each day's documents hold a field, by path and JSON type.

    Spark has no expression that walks a document of unknown depth, so Python does.  Each task
    counts by itself, and only counts are shuffled.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for day, text in zip(batch["fetched_date"], batch["raw_json"]):
                found.update((day, *field) for field in json_fields(text))
            rows = [(day, [name.encode("utf-8", "replace").decode() for name in path], kind, n)
                    for (day, path, kind), n in found.items()]
            yield pd.DataFrame(rows, columns=["fetched_date", "path", "json_type", "n"])

    counts = details.select(utc_date("fetched_at").alias("fetched_date"), "raw_json").mapInPandas(
        count, "fetched_date date, path array<string>, json_type string, n long")
    return counts.groupBy("fetched_date", "path", "json_type").agg(F.sum("n").alias("n_documents"))


# ------------------------------------------------------------- entry points

def creature_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole catalog as one nested document per creature."""
    return nested_documents(Gold(Warehouse.read_only(spark, data_dir)))


def document_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the stored creature documents by day, to see new, lost and retyped ones."""
    return fields_by_day(Warehouse.read_only(spark, data_dir).history("creature_details"))
