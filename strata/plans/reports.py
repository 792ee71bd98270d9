"""Reports over the gold and silver layers.

Builders take DataFrames (gold or silver tables); the entry points at the
bottom derive those lazily from the history under ``data_dir`` so Catalyst
prunes everything a report does not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ranking import top_k, top_n_per_group
from strata.plans.gold import Gold, set_effectiveness, type_sets
from strata.sources.warehouse import Warehouse

# Separator of the species names in a chain string.
CHAIN_SEPARATOR = " -> "
# Rank accuracy of the quantile sketch: rank error about n / accuracy.
QUANTILE_ACCURACY = 10_000


# ------------------------------------------------------------------ builders

def top_by(df: DataFrame, metric: str, k: int = 10) -> DataFrame:
    """The k rows with the greatest metric, NULLs last, ties by creature_id."""
    return top_k(df, metric, k, ["creature_id"]).select("species_name", metric)


def top_distinct_totals_by_type(profile: DataFrame, n: int = 3) -> DataFrame:
    """Rows holding the n greatest distinct totals per primary type, ties kept."""
    ranked = top_n_per_group(profile, ["primary_type"], "bst", n, ties="dense",
                             rank_col="ranking")
    return ranked.select("species_name", "primary_type", "bst", "ranking")


def top_totals_by_generation(profile: DataFrame, n: int = 5) -> DataFrame:
    """The n greatest totals per generation, ties broken by creature_id."""
    ranked = top_n_per_group(profile, ["generation"], "bst", n, ties="first",
                             tiebreak=["creature_id"], rank_col="rn")
    return ranked.select("species_name", "generation", "bst", "rn")


def exact_multiplier_pairs(effectiveness: DataFrame, profile: DataFrame,
                           multiplier: float = 4.0) -> DataFrame:
    """(species_name, attacker) where the combined multiplier equals ``multiplier``."""
    hits = effectiveness.filter(F.col("final_damage_multiplier") == F.lit(multiplier))
    return hits.join(profile.select("creature_id", "species_name"), "creature_id").select(
        "species_name", "attacker")


def chain_strings_of(hierarchy: DataFrame) -> DataFrame:
    """One string per chain: species names in (stage, creature_id) order."""
    joined = F.expr(f"listagg(species_name, '{CHAIN_SEPARATOR}') "
                    "WITHIN GROUP (ORDER BY stage, creature_id)")
    return hierarchy.groupBy("chain_id").agg(joined.alias("evolution_chain"))


def chain_sizes_of(hierarchy: DataFrame) -> DataFrame:
    """Rows, distinct creatures and greatest stage of every chain."""
    return hierarchy.groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("creature_id").alias("n_creatures"),
        F.max("stage").alias("max_stage"))


def generation_averages(stats_pivot: DataFrame, profile: DataFrame) -> DataFrame:
    """Mean of each stat and of the total per generation (creatures in both tables)."""
    cols = ["hp", "attack", "defense", "special_attack", "special_defense", "speed", "bst"]
    joined = stats_pivot.select("creature_id", *cols).join(
        profile.select("creature_id", "generation"), "creature_id")
    return joined.groupBy("generation").agg(
        *[F.avg(c).alias(f"avg_{c}") for c in cols])


def creatures_per_type(types: DataFrame) -> DataFrame:
    """Creatures carrying each type over all slots.

    Silver types hold one row per (creature, type), so counting creature ids
    per type counts distinct creatures without a second aggregation.
    """
    return types.groupBy("type_name").agg(F.count("creature_id").alias("n"))


def ability_counts(abilities: DataFrame) -> DataFrame:
    """Creatures per ability and how many have it hidden (silver: one row per pair)."""
    return abilities.groupBy("ability_name").agg(
        F.count("creature_id").alias("n_creatures"),
        F.count(F.when(F.col("is_hidden"), F.col("creature_id"))).alias("n_hidden"))


def move_learners(moves: DataFrame) -> DataFrame:
    """Distinct creatures per (move, method) and per move over any method.

    Both counts first reduce to distinct (move, [method,] creature) keys,
    which shuffle on the creature as well, so the move nearly every creature
    can learn does not pile onto one task; the per-move counts then
    aggregate partially before their own shuffle.
    """
    by_method = (moves.select("move_name", "learn_method", "creature_id").distinct()
                 .groupBy("move_name", "learn_method")
                 .agg(F.count("creature_id").alias("n_creatures")))
    any_method = (moves.select("move_name", "creature_id").distinct()
                  .groupBy(F.col("move_name").alias("_move"))
                  .agg(F.count("creature_id").alias("n_creatures_any_method")))
    joined = by_method.join(any_method, by_method["move_name"].eqNullSafe(any_method["_move"]))
    return joined.select("move_name", "learn_method", "n_creatures", "n_creatures_any_method")


def multiplier_counts(types: DataFrame, relations: DataFrame) -> DataFrame:
    """Creatures per (attacker, multiplier), summed over type sets instead of creatures."""
    sets = type_sets(types)
    counts = sets.groupBy("type_set").agg(F.count(F.lit(1)).alias("n"))
    return (set_effectiveness(sets, types, relations).join(counts, "type_set")
            .groupBy("attacker", "final_damage_multiplier").agg(F.sum("n").alias("n_creatures")))


def strongest_counters(profile: DataFrame, types: DataFrame, relations: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` creatures with the highest totals that hit a creature's weakness and not the reverse.

    Who counters whom depends on types alone, so it is settled between type
    sets.  Each set sends its ``n`` strongest; no two creatures are paired before that.
    """
    sets = type_sets(types)
    weak = (set_effectiveness(sets, types, relations).filter("final_damage_multiplier > 1")
            .select(F.col("type_set").alias("weak"), "attacker"))
    carriers = sets.select(F.col("type_set").alias("strong")).distinct().select(
        "strong", F.explode("strong").alias("attacker"))
    threats = carriers.join(weak, "attacker").select("strong", "weak").distinct()
    returned = threats.select(F.col("weak").alias("strong"), F.col("strong").alias("weak"))
    counters = threats.join(returned, ["strong", "weak"], "left_anti")
    fighters = profile.select("creature_id", "species_name", "bst").join(sets, "creature_id")
    sent = top_n_per_group(fighters.filter("bst is not null"), ["type_set"], "bst", n, ties="first",
                           tiebreak=["creature_id"], rank_col="_place").select(
        F.col("type_set").alias("strong"), F.col("creature_id").alias("counter_id"),
        F.col("species_name").alias("counter_name"), F.col("bst").alias("counter_bst"))
    best = top_n_per_group(counters.join(sent, "strong"), ["weak"], "counter_bst", n, ties="first",
                           tiebreak=["counter_id"], rank_col="ranking")
    return fighters.join(best, F.col("type_set") == F.col("weak")).select(
        "creature_id", "species_name", "ranking", "counter_id", "counter_name", "counter_bst")


def matchups_by_type_set(types: DataFrame, relations: DataFrame) -> DataFrame:
    """Per occurring type combination and attacker: the multiplier and creature count.

    Computed from the per-set products and the number of creatures per set,
    so no per-creature matrix row is built.
    """
    sets = type_sets(types).withColumn("type_set", F.array_distinct("type_set"))
    per_set = set_effectiveness(sets, types, relations)
    counts = sets.groupBy("type_set").agg(F.count(F.lit(1)).alias("n_creatures"))
    return per_set.join(counts, "type_set").select(
        "type_set", "attacker", "final_damage_multiplier", "n_creatures")


def approx_learners(moves: DataFrame) -> DataFrame:
    """Distinct creatures per move over the whole move history, within a 5% bound.

    The bound holds for every move, including moves with a handful of
    learners, where a HyperLogLog sketch's hash collisions alone exceed it.
    The count is therefore exact and two-phase: distinct (move, creature)
    pairs are reduced map-side and shuffled on both columns (so the move
    nearly every creature learns is spread over many tasks), then counted
    per move.  Per task this ships at most one row per pair, less than the
    sketch buffers a 1% sketch would ship for the long tail of rare moves.
    """
    pairs = moves.select("move_name", "creature_id").distinct()
    return pairs.groupBy("move_name").agg(
        F.count("creature_id").cast("double").alias("approx_creatures"))


def approx_total_quartiles(profile: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact row count and approximate quartiles of the total per generation."""
    rows = profile.filter(F.col("bst").isNotNull())
    q = F.percentile_approx("bst", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("generation").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "generation", "n", *[F.col("_q")[i].cast("bigint").alias(name)
                             for i, name in enumerate(["p25", "p50", "p75"])])


# ------------------------------------------------------------- entry points

def _gold(spark: SparkSession, data_dir: str) -> Gold:
    return Gold(Warehouse.read_only(spark, data_dir))


def top10_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten creatures with the highest base stat total."""
    return top_by(_gold(spark, data_dir).profile(), "bst")


def top10_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten creatures with the highest attack."""
    return top_by(_gold(spark, data_dir).stats_pivot(), "attack")


def top10_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten creatures with the highest speed."""
    return top_by(_gold(spark, data_dir).stats_pivot(), "speed")


def top10_defense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten creatures with the highest defense."""
    return top_by(_gold(spark, data_dir).stats_pivot(), "defense")


def top3_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatures holding the three highest distinct totals within each primary type."""
    return top_distinct_totals_by_type(_gold(spark, data_dir).profile())


def top5_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five highest totals per generation."""
    return top_totals_by_generation(_gold(spark, data_dir).profile())


def quadruple_weakness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creature and attacker pairs whose combined multiplier is exactly four."""
    gold = _gold(spark, data_dir)
    return exact_multiplier_pairs(gold.effectiveness(), gold.profile())


def chain_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable string per evolution chain."""
    return chain_strings_of(_gold(spark, data_dir).hierarchy())


def chain_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and depth of every chain in the hierarchy."""
    return chain_sizes_of(_gold(spark, data_dir).hierarchy())


def avg_stats_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each stat and of the total per generation."""
    gold = _gold(spark, data_dir)
    profile = gold.profile()
    return generation_averages(gold.stats_pivot(profile), profile)


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many creatures carry each type."""
    return creatures_per_type(_gold(spark, data_dir).silver("types"))


def ability_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatures per ability, and how many have it hidden."""
    return ability_counts(_gold(spark, data_dir).silver("abilities"))


def move_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct creatures per move and method, and per move over any method."""
    return move_learners(_gold(spark, data_dir).silver("moves"))


def attacker_effectiveness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each attacker, creatures taking each multiplier from it."""
    gold = _gold(spark, data_dir)
    return multiplier_counts(gold.silver("types"), gold.silver("relations"))


def top5_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five strongest creatures to send against each creature."""
    gold = _gold(spark, data_dir)
    return strongest_counters(gold.profile(), gold.silver("types"), gold.silver("relations"))


def matchup_by_type_combo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact weakness chart per occurring type combination."""
    gold = _gold(spark, data_dir)
    return matchups_by_type_set(gold.silver("types"), gold.silver("relations"))


def approx_learners_per_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct learners per move over the full move history."""
    return approx_learners(Warehouse.read_only(spark, data_dir).history("creature_moves"))


def approx_bst_quantiles_by_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the total per generation."""
    return approx_total_quartiles(_gold(spark, data_dir).profile())
