"""What changed in the gold profile between two moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.gold import Gold
from strata.sources.warehouse import Warehouse


def profile_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or holds with other values.

    Adds ``change`` (added or changed) and ``changed_columns``, in column order.
    NULL equals NULL.  Replacing these rows in ``before`` gives ``after``.
    """
    columns = [c for c in after.columns if c != "creature_id"]
    old = before.select(F.struct(*before.columns).alias("_old"))
    both = after.join(old, after["creature_id"].eqNullSafe(F.col("_old.creature_id")), "left")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in columns]))
    added = F.col("_old").isNull()
    return (both.withColumn("change", F.when(added, "added").otherwise("changed"))
            .withColumn("changed_columns", F.when(added, F.array().cast("array<string>")).otherwise(differing))
            .filter(added | (F.size("changed_columns") > 0))
            .select("creature_id", "change", "changed_columns", *columns))


# ------------------------------------------------------------- entry points

def profile_change_feed(spark: SparkSession, data_dir: str, since="2025-01-01 00:00:00",
                        until="2026-01-01 00:00:00") -> DataFrame:
    """Profiles that were added or changed after ``since`` and up to ``until`` (UTC)."""
    wh = Warehouse.read_only(spark, data_dir)
    return profile_changes(Gold(wh, until=since).profile(), Gold(wh, until=until).profile())
