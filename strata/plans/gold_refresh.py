"""Stored gold tables brought up to date with new history, without a rebuild.

New rows of a history can only change the gold rows of the creatures, chains and attacking
types that they name.  Those are worked out again and compared with what is stored.
Only folders that hold a row which really differs are written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.buckets import BucketedTable
from strata.operators.graph import linked_groups, materialize
from strata.plans.gold import Gold, effectiveness, hierarchy, profile, stats_pivot
from strata.plans.silver import SILVER, current_state
from strata.sources import schemas
from strata.sources.warehouse import Warehouse


@dataclass(frozen=True)
class GoldSpec:
    schema: T.StructType
    key: str


# Gold table -> its columns, and the one whose values are recomputed and stored together.
GOLD = {
    "effectiveness": GoldSpec(schemas.EFFECTIVENESS, "creature_id"),
    "profile": GoldSpec(schemas.PROFILE, "creature_id"),
    "hierarchy": GoldSpec(schemas.HIERARCHY, "chain_id"),
    "stats_pivot": GoldSpec(schemas.STATS_PIVOT, "creature_id"),
}
REPORT = "table_name string, n_added bigint, n_removed bigint, row_count bigint"


def gold_table(wh: Warehouse, name: str) -> BucketedTable:
    """The stored gold table that refreshes keep up to date."""
    return BucketedTable(wh.spark, wh.path("gold_refreshed", name), GOLD[name].schema, [GOLD[name].key])


def create_gold(wh: Warehouse, gold: Gold) -> None:
    """Write all four tables in full, as the state that later refreshes start from."""
    for name in GOLD:
        gold_table(wh, name).create(getattr(gold, name)())


def _keys(frames: list[DataFrame], key: str) -> DataFrame:
    """The distinct values of ``key`` in any of the frames."""
    out = frames[0].select(key)
    for frame in frames[1:]:
        out = out.unionByName(frame.select(key))
    return materialize(out.distinct())


def changed_relations(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Sources of which some multiplier is new or differs from before the batch.

    The relation history has a few rows for each pair of types, so it is compared as a whole.
    """
    values = ["source", "target", "damage_multiplier"]
    before = current_state(history.exceptAll(batch.select(*history.columns)), "relations").select(*values)
    return current_state(history, "relations").select(*values).exceptAll(before).select("source").distinct()


def _apply(table: BucketedTable, old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """Replace the stored rows ``old`` by ``new``; how many rows came and went.

    ``old`` and ``new`` cover the same keys.  Rows count as often as they occur.
    """
    columns = table.schema.fieldNames()
    tally = old.select(*columns, F.lit(-1).alias("_n")).unionByName(new.select(*columns, F.lit(1).alias("_n")))
    changed = materialize(tally.groupBy(*columns).agg(F.sum("_n").alias("_n")).filter("_n != 0"))
    counts = changed.agg(F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
    if counts[0] is None:
        return 0, 0
    buckets = sorted(row[0] for row in changed.select(table.bucket()).distinct().collect())
    stored = table.read(buckets).select(*columns, F.lit(1).alias("_n"))
    left = stored.unionByName(changed).groupBy(*columns).agg(F.sum("_n").cast("int").alias("_n")).filter("_n > 0")
    table.replace(buckets, left.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_n")))))
    return counts[0], counts[1]


def refresh_gold_tables(wh: Warehouse, batch: dict[str, DataFrame]) -> DataFrame:
    """Apply newly appended history to the four stored gold tables.

    ``batch`` maps silver names to the new rows, which the warehouse's histories already hold.
    Afterwards every table equals a rebuild over the whole history.  Returns one row for each:
    ``table_name``, ``n_added`` and ``n_removed`` (a changed row counts in both) and ``row_count``.
    Applying a batch again changes nothing.
    """
    gold = Gold(wh)
    creatures = _keys([batch[name] for name in ("species", "details", "stats", "types")], "creature_id")
    with_stats = _keys([batch[name] for name in ("species", "stats")], "creature_id")
    typed = _keys([batch["types"]], "creature_id")
    sources = materialize(changed_relations(wh.history(SILVER["relations"].history), batch["relations"]))
    chains = gold.silver("chains")
    named = batch["species"].select("creature_id").distinct()
    begun = _keys([batch["chains"], *[chains.join(named, chains[end] == named["creature_id"], "left_semi")
                                      for end in ("from_creature", "to_creature")]], "chain_id")
    linked = linked_groups(chains, "chain_id", ["from_creature", "to_creature"], begun)

    def of(frame: DataFrame, keys: DataFrame) -> DataFrame:
        return frame.join(keys, keys.columns, "left_semi")

    species = gold.silver("species")
    details, stats, types = gold.profile_details(), gold.silver("stats"), gold.silver("types")
    relations = gold.silver("relations")
    new_types = effectiveness(of(types, typed), relations)
    # A changed multiplier matters to every creature, but only against that attacker.
    attackers = sources.select(F.col("source").alias("attacker"))
    new_sources = effectiveness(types, of(relations, sources)).join(typed, "creature_id", "left_anti")
    stored = {name: gold_table(wh, name) for name in GOLD}
    matrix = stored["effectiveness"].read()
    changes = {
        "effectiveness": (of(matrix, typed).unionByName(of(matrix, attackers).join(typed, "creature_id", "left_anti")),
                          new_types.unionByName(new_sources)),
        "profile": (of(stored["profile"].read(), creatures),
                    profile(*[of(frame, creatures) for frame in (species, details, stats, types)])),
        "hierarchy": (of(stored["hierarchy"].read(), linked), hierarchy(of(chains, linked), species)),
        "stats_pivot": (of(stored["stats_pivot"].read(), with_stats),
                        stats_pivot(of(stats, with_stats), of(species, with_stats))),
    }
    report = [(name, *_apply(stored[name], *changes[name]), stored[name].read().count()) for name in GOLD]
    return wh.spark.createDataFrame(report, REPORT)
