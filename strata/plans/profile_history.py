"""The gold profile at every moment of the past, as stretches of unchanged values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.as_of import join_as_of
from strata.operators.latest import ascending_nulls_last, first_per_key
from strata.plans.gold import PROFILE_DETAIL_COLUMNS, TYPE_SLOTS
from strata.plans.history import value_changes
from strata.plans.silver import SILVER
from strata.sources import schemas
from strata.sources.warehouse import Warehouse

ID, AT = "creature_id", "fetched_at"


def _versions(history: DataFrame, name: str, values: list[str]) -> DataFrame:
    """The changes of each silver key over time: keys, ``values`` and the moment they came into force."""
    spec = SILVER[name]
    keys = list(spec.keys)
    order = [c for c in spec.tiebreak if c in history.columns]
    per_stamp = first_per_key(history, [*keys, AT], ascending_nulls_last(order))
    return value_changes(per_stamp.select(*keys, *values, AT), keys, values, AT)


def _running_total(stats: DataFrame) -> DataFrame:
    """``bst`` after each change: every change adds the difference that it makes to the sum."""
    changes = _versions(stats, "stats", ["base_stat"])
    before = F.lag("base_stat").over(Window.partitionBy(ID, "stat_name").orderBy(AT))
    steps = changes.select(ID, AT, (F.coalesce("base_stat", F.lit(0)) - F.coalesce(before, F.lit(0))).alias("step"),
                           (F.col("base_stat").isNotNull().cast("int") - before.isNotNull().cast("int")).alias("known"))
    steps = steps.groupBy(ID, AT).agg(F.sum("step").alias("step"), F.sum("known").alias("known"))
    so_far = Window.partitionBy(ID).orderBy(AT)
    return steps.select(ID, AT, F.struct(F.when(F.sum("known").over(so_far) > 0, F.sum("step").over(so_far))
                                         .alias("bst")).alias("total"))


def _slots(types: DataFrame) -> DataFrame:
    """The types in both slots after each change.

    Every type that a creature ever had is looked up at each moment at which any of them changed.
    """
    changes = _versions(types, "types", ["slot"])
    moments = changes.select(ID, AT).distinct()
    ever = changes.select(ID, "type_name").distinct()
    known = changes.select(ID, "type_name", AT, F.struct("slot").alias("version"))
    grid = moments.join(ever, ID).join(known, [ID, "type_name", AT], "left")
    version = F.last("version", ignorenulls=True).over(Window.partitionBy(ID, "type_name").orderBy(AT))
    in_force = grid.select(ID, AT, "type_name", version.alias("version"))
    return in_force.groupBy(ID, AT).agg(F.struct(*[
        F.max(F.when(F.col("version.slot") == slot, F.col("type_name"))).alias(name)
        for slot, name in TYPE_SLOTS.items()]).alias("types"))


def profile_versions(species: DataFrame, details: DataFrame, stats: DataFrame, types: DataFrame) -> DataFrame:
    """One row for each stretch of time in which a creature's profile kept its values.

    Takes the four histories.  Each is first reduced to its changes, so a creature that is fetched
    very often without changing takes few rows.  What is in force at a change is carried forward from the
    last change of each part.  A profile begins with its first species row.
    """
    named = [c for c in schemas.PROFILE.fieldNames() if c in species.columns and c != ID]
    measured = PROFILE_DETAIL_COLUMNS[1:]
    parts = {
        "named": _versions(species, "species", named).select(ID, AT, F.struct(*named).alias("named")),
        "measured": _versions(details.select(*PROFILE_DETAIL_COLUMNS, AT), "details", measured).select(
            ID, AT, F.struct(*measured).alias("measured")),
        "total": _running_total(stats), "types": _slots(types)}
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts.values())
    moments = events.groupBy(ID, AT).agg(*[F.any_value(part, ignoreNulls=True).alias(part) for part in parts])
    carried = Window.partitionBy(ID).orderBy(AT)

    def in_force(part: str) -> Column:
        return F.last(part, ignorenulls=True).over(carried).alias(part)

    rows = moments.select(ID, AT, *[in_force(part) for part in parts]).filter("named is not null")
    rows = rows.select(ID, AT, "named.*", "measured.*", "total.*", "types.*")
    values = schemas.PROFILE.fieldNames()[1:]
    rows = value_changes(rows, [ID], values, AT)
    return (rows.withColumn("valid_to", F.lead(AT).over(carried))
            .select(ID, *values, F.col(AT).alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


# ------------------------------------------------------------- entry points

def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each creature's profile, with the time in which it held."""
    wh = Warehouse.read_only(spark, data_dir)
    return profile_versions(*[wh.history(SILVER[name].history) for name in ("species", "details", "stats", "types")])


def stats_at_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored detail fetch with the base stat total in force at that moment, to compare them in time."""
    wh = Warehouse.read_only(spark, data_dir)
    totals = _running_total(wh.history("creature_stats"))
    fetches = wh.history("creature_details").select(*PROFILE_DETAIL_COLUMNS, AT)
    return join_as_of(fetches, totals, [ID], AT, "total").select(*fetches.columns, "total.bst")
