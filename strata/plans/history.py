"""Questions about the append-only histories themselves.

Current listing, the difference between the two latest listings, the state
of the details at any past moment, validity intervals of stat values, and
the types of each creature's newest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.time import utc_timestamp
from strata.operators.latest import ascending_nulls_last, first_per_key, latest_as_of, latest_per_key
from strata.plans.silver import SILVER, current_state
from strata.sources.warehouse import Warehouse

# Default moment for the time-travel query: the middle of the loaded history.
DEFAULT_AS_OF = "2025-01-01 00:00:00"

# Unit of time within which unchanged values are merged first.
TIME_SLICE = "month"


def newest_roster_rows(roster: DataFrame) -> DataFrame:
    """Newest roster row per non-NULL id; ties on the stamp by smallest url, then name."""
    return latest_per_key(roster.filter(F.col("id").isNotNull()), ["id"], "fetched_at",
                          ["url", "name"])


def last_two_listings(roster: DataFrame) -> tuple[object, object] | None:
    """The two greatest distinct listing stamps (older, newer), or None."""
    stamps = (roster.select("fetched_at").distinct()
              .orderBy(F.col("fetched_at").desc()).limit(2).collect())
    if len(stamps) < 2:
        return None
    return stamps[1][0], stamps[0][0]


def listing_diff(roster: DataFrame, older, newer) -> DataFrame:
    """Ids added, removed or renamed between the listings stamped ``older`` and ``newer``.

    The stamps are literals, so the filter reaches the Parquet scan.  Within
    one listing an id's smallest name counts; repeated rows count once.
    """
    def listing(ts, name):
        rows = roster.filter((F.col("fetched_at") == F.lit(ts)) & F.col("id").isNotNull())
        return rows.groupBy("id").agg(F.min("name").alias(name))

    old, new = listing(older, "old_name"), listing(newer, "new_name")
    both = old.join(new, "id", "full_outer")
    change = (F.when(F.col("old_name").isNull(), F.lit("added"))
              .when(F.col("new_name").isNull(), F.lit("removed"))
              .when(F.col("old_name") != F.col("new_name"), F.lit("renamed")))
    out = both.select("id", change.alias("change"), "old_name", "new_name")
    return out.filter(F.col("change").isNotNull())


def types_of_newest_fetch(types: DataFrame) -> DataFrame:
    """Distinct (creature, type, slot) among each creature's rows of its newest stamp.

    The types of each fetch are gathered first, then the newest fetch of each
    creature is chosen.  Both steps aggregate before they shuffle, so a creature
    that was fetched very often is not gathered in one task.
    """
    fetches = types.groupBy("creature_id", "fetched_at").agg(
        F.collect_set(F.struct("type_name", "slot")).alias("_types"))
    newest = fetches.groupBy("creature_id").agg(F.max_by("_types", "fetched_at").alias("_types"))
    return newest.select("creature_id", F.inline("_types"))


def replaced_type_rows(types: DataFrame) -> DataFrame:
    """Current (silver) type rows that the creature's newest document no longer lists.

    Silver keeps state per (creature, type), so a type replaced by a later
    fetch survives there; these are those rows, with when they were last seen.
    """
    current = current_state(types, "types")
    newest = types_of_newest_fetch(types).select("creature_id", "type_name").distinct()
    return (current.join(newest, ["creature_id", "type_name"], "left_anti")
            .select("creature_id", "type_name", "slot",
                    F.col("fetched_at").alias("last_seen_at")))


def _changes(rows: DataFrame, keys: list[str], values: list[str], ts: str) -> DataFrame:
    """The first row of each key and those whose values differ from the row before."""
    now = F.struct(*values)
    before = F.lag(now).over(Window.partitionBy(*keys).orderBy(ts))
    return (rows.withColumn("_changed", before.isNull() | ~before.eqNullSafe(now))
            .filter("_changed").drop("_changed"))


def value_changes(per_stamp: DataFrame, keys: list[str], values: list[str], ts: str = "fetched_at") -> DataFrame:
    """The rows at which the values of a key change; ``per_stamp`` has one row for each key and stamp.

    Unchanged rows go within time slices of each key first, so the window over a whole key
    sees its changes and one row a slice, however often the key was fetched.
    """
    sliced = per_stamp.withColumn("_slice", F.date_trunc(TIME_SLICE, ts))
    return _changes(_changes(sliced, [*keys, "_slice"], values, ts), keys, values, ts).drop("_slice")


def validity_intervals(history: DataFrame, keys: list[str], values: list[str],
                       ts: str = "fetched_at") -> DataFrame:
    """Runs of unchanged values per key: (keys, values, valid_from, valid_to, is_current).

    Each stamp keeps one row (smallest values, NULLs last); consecutive
    stamps with equal values (NULL equal to NULL) merge into one run; a run
    is valid until the next run starts, the last one is current.
    """
    per_stamp = first_per_key(history, keys + [ts], ascending_nulls_last(values))
    starts = value_changes(per_stamp, keys, values, ts)
    nxt = F.lead(ts).over(Window.partitionBy(*keys).orderBy(ts))
    return (starts.withColumn("valid_to", nxt)
            .select(*keys, *values, F.col(ts).alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


# ------------------------------------------------------------- entry points

def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest roster entry of every listed id, including ids that dropped out."""
    roster = Warehouse.read_only(spark, data_dir).history("creature_roster")
    return newest_roster_rows(roster).select("id", "name", "url", "fetched_at")


def catalog_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids added, removed or renamed between the two most recent listings."""
    roster = Warehouse.read_only(spark, data_dir).history("creature_roster")
    stamps = last_two_listings(roster)
    if stamps is None:
        return spark.createDataFrame([], "id bigint, change string, old_name string, "
                                         "new_name string")
    return listing_diff(roster, *stamps)


def details_as_of(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Detail state of every creature as it stood at ``as_of`` (text is read as UTC)."""
    details = Warehouse.read_only(spark, data_dir).history("creature_details", until=as_of)
    spec = SILVER["details"]
    return latest_as_of(details, spec.keys, utc_timestamp(as_of), "fetched_at", spec.tiebreak)


def stats_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every creature's stat values."""
    stats = Warehouse.read_only(spark, data_dir).history("creature_stats")
    return validity_intervals(stats, ["creature_id", "stat_name"], ["base_stat", "effort"])


def types_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types listed by each creature's newest loaded document only."""
    types = Warehouse.read_only(spark, data_dir).history("creature_types")
    return types_of_newest_fetch(types)


def replaced_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type rows kept by silver although the newest document no longer lists them."""
    types = Warehouse.read_only(spark, data_dir).history("creature_types")
    return replaced_type_rows(types)
