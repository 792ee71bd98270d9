"""As-of join: each row with what was in force for its key at its own moment.

Both sides are put in one order of time and the last value is carried forward.  A key's time is
cut into slices that are worked on apart.  What was in force before a slice comes in as one row at
its start, so a key with a large share of all rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIME_SLICE = "month"


def join_as_of(rows: DataFrame, versions: DataFrame, keys: list[str], ts: str, value: str,
               time_slice: str = TIME_SLICE) -> DataFrame:
    """``rows`` with ``value``: that of the newest version of their key at or before their own ``ts``.

    ``versions`` has ``keys``, ``ts`` and ``value``, once for each key and moment.  A null value is
    not in force.  Rows before their key's first version, or with a null moment, get null.  All rows are returned,
    repeated ones too.
    """
    cut = F.date_trunc(time_slice, ts).alias("_slice")
    known = versions.filter(F.col(value).isNotNull() & F.col(ts).isNotNull()).select(*keys, ts, value, cut)
    asked = rows.select(*keys, ts, F.struct(*rows.columns).alias("_row"), cut)

    # The last value of each slice holds at the start of the next one that has rows.
    slices = known.groupBy(*keys, "_slice").agg(F.max_by(value, ts).alias("_last")).unionByName(
        asked.select(*keys, "_slice").distinct(), allowMissingColumns=True)
    slices = slices.groupBy(*keys, "_slice").agg(F.any_value("_last", ignoreNulls=True).alias("_last"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(*keys, "_slice", F.last("_last", ignorenulls=True).over(earlier).alias(value))

    line = (carried.filter(F.col(value).isNotNull()).withColumn("_turn", F.lit(0))
            .unionByName(known.withColumn("_turn", F.lit(1)), allowMissingColumns=True)
            .unionByName(asked.withColumn("_turn", F.lit(2)), allowMissingColumns=True))
    # A slice begins with what was carried over, and a version holds for rows of its own moment.
    so_far = Window.partitionBy(*keys, "_slice").orderBy(F.col("_turn") != 0, ts, "_turn")
    return (line.withColumn("_value", F.last(value, ignorenulls=True).over(so_far)).filter("_turn = 2")
            .select("_row.*", F.when(F.col(f"_row.{ts}").isNotNull(), F.col("_value")).alias(value)))
