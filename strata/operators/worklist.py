"""Work lists for incremental loads: what a source has that a target lacks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pending(source: DataFrame, target: DataFrame, on: str | Sequence[str] | Column,
            ) -> DataFrame:
    """Source rows with no match in ``target`` (NOT EXISTS), as a left anti join."""
    return source.join(target, on, "left_anti")


def presence_flags(targets: Mapping[str, DataFrame], key: str, out_key: str) -> DataFrame:
    """One row per key found in any target, with a boolean per target.

    The targets' keys are unioned and aggregated once, so the flags cost one
    shuffle of distinct keys (partially aggregated per map task) instead of
    one join per target.
    """
    tagged = None
    for i, (name, df) in enumerate(targets.items()):
        part = df.select(F.col(key).alias(out_key), F.lit(i).alias("_t"))
        tagged = part if tagged is None else tagged.unionByName(part)
    flags = [F.max(F.col("_t") == i).alias(name) for i, name in enumerate(targets)]
    return tagged.filter(F.col(out_key).isNotNull()).groupBy(out_key).agg(*flags)


def missing_in_any(source: DataFrame, key: str, targets: Mapping[str, DataFrame],
                   target_key: str) -> DataFrame:
    """Source rows absent from at least one target, with a presence flag per target.

    Absent from one or more (not from all): a partly loaded key stays pending.
    """
    flags = presence_flags(targets, target_key, key)
    joined = source.join(flags, key, "left")
    present = [F.coalesce(F.col(name), F.lit(False)).alias(name) for name in targets]
    out = joined.select(*source.columns, *present)
    loaded_everywhere = reduce(lambda acc, c: acc & c, [F.col(n) for n in targets])
    return out.filter(~loaded_everywhere)


def take_batch(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order: a capped, deterministic batch."""
    if n <= 0:
        raise ValueError("batch size must be positive")
    return df.orderBy(*order_by).limit(n)
