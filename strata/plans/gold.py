"""Gold layer: analytical models built from silver.

* effectiveness -- per typed creature and attacking type, the product of the
  damage multipliers against all of the creature's types.
* profile       -- one wide row per species: details, primary and secondary
  type, and the base stat total.
* hierarchy     -- every creature reachable from an evolution-chain root with
  its depth below the root.
* stats_pivot   -- six named stats as columns plus the total over all stats.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import hierarchy_levels
from strata.operators.latest import latest_per_key
from strata.operators.modeling import pivot_wide, product_by, sparse_lookup
from strata.plans.silver import run_concurrently, silver_frame
from strata.sources import schemas
from strata.sources.warehouse import Warehouse

# Label written by a type with no relations at all, so it still counts as loaded.
NO_RELATION_TARGET = "none"
# Attackers are repeated so many times, and each defender meets one of the copies:
# a chart with few attackers and many defenders is then built by as many tasks.
CHART_COPIES = 32
# Multiplier of an attacker/defender pair the relation table does not list.
NEUTRAL_MULTIPLIER = 1.0

# Stat name in the history -> column of the stat pivot (exact match).
PIVOT_STATS = {
    "hp": "hp",
    "attack": "attack",
    "defense": "defense",
    "special-attack": "special_attack",
    "special-defense": "special_defense",
    "speed": "speed",
}

# Detail columns the profile reads.
PROFILE_DETAIL_COLUMNS = ["creature_id", "height", "weight", "base_experience"]

# Type slot -> profile column.
TYPE_SLOTS = {1: "primary_type", 2: "secondary_type"}


def dense_chart(relations: DataFrame, attackers: DataFrame, defenders: DataFrame) -> DataFrame:
    """(attacker, defender, damage_multiplier) for every attacker and defender name.

    The result holds a cell for every pair, so they must all be made; pairing
    runs as an equi-join on a copy number, whatever the number of names.  The
    sparse relation table is then looked up per cell; a missing cell is 1.0.
    """
    copies = attackers.select("attacker", F.explode(F.sequence(
        F.lit(0), F.lit(CHART_COPIES - 1))).alias("_copy"))
    copy = F.pmod(F.xxhash64("defender"), F.lit(CHART_COPIES)).cast("int").alias("_copy")
    cells = defenders.select("defender", copy).join(copies, "_copy").select("attacker", "defender")
    return sparse_lookup(cells, relations.select("source", "target", "damage_multiplier"),
                         {"attacker": "source", "defender": "target"},
                         "damage_multiplier", NEUTRAL_MULTIPLIER)


def type_sets(types: DataFrame) -> DataFrame:
    """(creature_id, type_set): each typed creature's type names, sorted, one per type row.

    NULL names are left out; they match no relation and count as 1.0 anyway.
    """
    return types.groupBy("creature_id").agg(
        F.array_sort(F.collect_list("type_name")).alias("type_set"))


def set_effectiveness(sets: DataFrame, types: DataFrame, relations: DataFrame) -> DataFrame:
    """(type_set, attacker, final_damage_multiplier) for every occurring type set.

    The product over a set's members is computed once per distinct set, not
    once per creature: distinct sets are bounded by the type combinations in
    use, so this table stays small however many creatures share a set.
    """
    attackers = relations.select(F.col("source").alias("attacker")).distinct()
    distinct_sets = sets.select("type_set").distinct()
    members = distinct_sets.select("type_set", F.explode_outer("type_set").alias("defender"))
    # Every member is a type name of the input; NULL stands for an empty set.
    defenders = (types.select(F.col("type_name").alias("defender"))
                 .unionByName(types.sparkSession.range(1).select(
                     F.lit(None).cast("string").alias("defender")))
                 .distinct())
    chart = dense_chart(relations, attackers, defenders)
    per_member = members.join(chart, members["defender"].eqNullSafe(chart["defender"])).select(
        "type_set", "attacker", "damage_multiplier")
    return product_by(per_member, ["type_set", "attacker"], "damage_multiplier",
                      "final_damage_multiplier", scale=2)


def effectiveness(types: DataFrame, relations: DataFrame) -> DataFrame:
    """Weakness matrix: (creature_id, attacker, final_damage_multiplier).

    Every type row of a creature counts (any slot, a replaced type too);
    every distinct relation source is an attacker, sentinel-only ones
    included.  The product is rounded to two places.  The only shuffle of
    per-creature data groups the type rows by creature; the products are
    computed per distinct type set and joined back on the set.  That small
    table is the one to broadcast: adaptive execution may measure the
    creatures first and broadcast them, and a single task then makes all rows.
    """
    sets = type_sets(types)
    per_set = set_effectiveness(sets, types, relations)
    return sets.join(F.broadcast(per_set), "type_set").select("creature_id", "attacker",
                                                 "final_damage_multiplier")


def type_chart(relations: DataFrame, types: DataFrame) -> DataFrame:
    """Every attacking type against every defending type, absent cells 1.0."""
    attackers = relations.select(F.col("source").alias("attacker")).distinct()
    defenders = (types.select(F.col("type_name").alias("defender"))
                 .unionByName(relations.filter(F.col("target") != NO_RELATION_TARGET)
                              .select(F.col("target").alias("defender")))
                 .distinct())
    return dense_chart(relations, attackers, defenders)


def profile(species: DataFrame, details: DataFrame, stats: DataFrame,
            types: DataFrame) -> DataFrame:
    """One row per species row with details, slot types and the stat total.

    Stats and types are aggregated per creature before the joins, so every
    join is one-to-one on creature_id and all inputs are hash-partitioned on
    it by their own aggregation.
    """
    bst = stats.groupBy("creature_id").agg(F.sum("base_stat").alias("bst"))
    slots = pivot_wide(types, ["creature_id"], "slot", "type_name", TYPE_SLOTS, agg="max")
    base = species.select("creature_id", "species_name", "generation", "color", "shape",
                          "habitat")
    out = (base.join(details.select("creature_id", "height", "weight", "base_experience"),
                     "creature_id", "left")
           .join(slots, "creature_id", "left")
           .join(bst, "creature_id", "left"))
    return out.select(*schemas.PROFILE.fieldNames())


def hierarchy(chains: DataFrame, species: DataFrame, distinct_roots: bool = True) -> DataFrame:
    """Evolution levels: (chain_id, creature_id, species_name, stage)."""
    levels = hierarchy_levels(chains, "chain_id", "from_creature", "to_creature",
                              distinct_roots=distinct_roots, node="creature_id", stage="stage")
    names = species.select("creature_id", "species_name")
    return (levels.join(names, "creature_id", "left")
            .select(*schemas.HIERARCHY.fieldNames()))


def stats_pivot(stats: DataFrame, profile_df: DataFrame) -> DataFrame:
    """One row per creature with stats: six named stats, total and species name."""
    wide = pivot_wide(stats, ["creature_id"], "stat_name", "base_stat", PIVOT_STATS,
                      agg="max", total="bst")
    names = profile_df.select("creature_id", "species_name")
    return wide.join(names, "creature_id", "left").select(*schemas.STATS_PIVOT.fieldNames())


class Gold:
    """Gold models over one warehouse, from written silver or lazily from bronze.

    With ``until``, they are those of that moment: later bronze rows do not count.
    ``written`` holds silver tables as their writes returned them; their day folders are
    then not listed again.
    """

    def __init__(self, wh: Warehouse, from_tables: bool = False, until=None,
                 written: Mapping[str, DataFrame] | None = None):
        if from_tables and until is not None:
            raise ValueError("written silver tables hold the current state only")
        self.wh = wh
        self.from_tables = from_tables
        self.until = until
        self.written = written or {}

    def silver(self, name: str) -> DataFrame:
        if self.from_tables and name in self.written:
            return self.written[name]
        return silver_frame(self.wh, name, self.from_tables, self.until)

    def effectiveness(self) -> DataFrame:
        return effectiveness(self.silver("types"), self.silver("relations"))

    def profile_details(self) -> DataFrame:
        """Silver details without the stored document.

        From bronze, the newest row per creature is chosen over the columns
        the profile reads (stamp, then height, weight, base experience):
        rows tied on all of them differ only in ``raw_json``, so the chosen
        values equal silver's and the large document is never read or
        shuffled.
        """
        if self.from_tables:
            return self.silver("details").select(*PROFILE_DETAIL_COLUMNS)
        history = self.wh.history("creature_details", until=self.until).select(
            *PROFILE_DETAIL_COLUMNS, "fetched_at")
        return latest_per_key(history, ["creature_id"], "fetched_at",
                              PROFILE_DETAIL_COLUMNS[1:])

    def profile(self) -> DataFrame:
        return profile(self.silver("species"), self.profile_details(), self.silver("stats"),
                       self.silver("types"))

    def hierarchy(self, distinct_roots: bool = True) -> DataFrame:
        return hierarchy(self.silver("chains"), self.silver("species"), distinct_roots)

    def stats_pivot(self, profile_df: DataFrame | None = None) -> DataFrame:
        return stats_pivot(self.silver("stats"),
                           self.profile() if profile_df is None else profile_df)


def write_gold(wh: Warehouse, from_tables: bool = True, parallel: int = 3,
               written: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Replace the four gold tables; the stat pivot reads the profile just written.

    Effectiveness, profile and hierarchy are independent and are written as
    concurrent jobs; the pivot follows as soon as the profile is stored.
    """
    gold = Gold(wh, from_tables, written=written)

    def profile_and_pivot() -> dict[str, DataFrame]:
        stored = wh.replace(gold.profile(), "gold", "profile", schemas.PROFILE)
        return {"profile": stored, "stats_pivot": wh.replace(gold.stats_pivot(stored), "gold", "stats_pivot",
                                                             schemas.STATS_PIVOT)}

    out = run_concurrently({
        "profiles": profile_and_pivot,
        "effectiveness": lambda: wh.replace(gold.effectiveness(), "gold", "effectiveness",
                                            schemas.EFFECTIVENESS,
                                            sort_by=["creature_id", "attacker"]),
        "hierarchy": lambda: wh.replace(gold.hierarchy(), "gold", "hierarchy", schemas.HIERARCHY,
                                        sort_by=["chain_id", "stage", "creature_id"]),
    }, parallel)
    return out.pop("profiles") | out


def sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of written tables, counted from storage."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ------------------------------------------------------------- entry points

def gold_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the weakness matrix, rows ordered by creature then attacker."""
    wh = Warehouse.scratch(spark, data_dir)
    return wh.replace(Gold(wh).effectiveness(), "gold", "effectiveness", schemas.EFFECTIVENESS,
                      sort_by=["creature_id", "attacker"])


def gold_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the wide species profile."""
    wh = Warehouse.scratch(spark, data_dir)
    return wh.replace(Gold(wh).profile(), "gold", "profile", schemas.PROFILE)


def gold_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the evolution levels, ordered by chain, stage, creature."""
    wh = Warehouse.scratch(spark, data_dir)
    return wh.replace(Gold(wh).hierarchy(), "gold", "hierarchy", schemas.HIERARCHY,
                      sort_by=["chain_id", "stage", "creature_id"])


def hierarchy_per_edge_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolution levels anchored once per edge leaving a root (branching roots repeat)."""
    return Gold(Warehouse.read_only(spark, data_dir)).hierarchy(distinct_roots=False)


def gold_stats_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile, then the stat pivot that reads it; return the pivot."""
    wh = Warehouse.scratch(spark, data_dir)
    gold = Gold(wh)
    written_profile = wh.replace(gold.profile(), "gold", "profile", schemas.PROFILE)
    return wh.replace(gold.stats_pivot(written_profile), "gold", "stats_pivot",
                      schemas.STATS_PIVOT)


def rebuild_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver, then the four gold tables from it; report their sizes."""
    from strata.plans.silver import SILVER, write_silver

    wh = Warehouse.scratch(spark, data_dir)
    needed = [name for name in SILVER if name not in ("abilities", "moves")]
    silver = run_concurrently({name: (lambda n=name: write_silver(wh, n)) for name in needed}, 4)
    return sizes(write_gold(wh, from_tables=True, written=silver))


def type_chart_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense attacker x defender multiplier chart."""
    gold = Gold(Warehouse.read_only(spark, data_dir))
    return type_chart(gold.silver("relations"), gold.silver("types"))
