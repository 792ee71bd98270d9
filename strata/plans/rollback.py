"""Undoing a period of faulty loads in the histories and in the silver tables built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.time import utc_timestamp
from strata.operators.graph import materialize
from strata.plans.silver import SILVER, current_state
from strata.plans.upserts import current_state_table
from strata.sources.warehouse import Warehouse

REPORT = "table_name string, n_removed bigint, n_lost bigint, n_reverted bigint, row_count bigint"


def _roll_back_table(wh: Warehouse, name: str, since, until) -> tuple[str, int, int, int, int]:
    """Retract one history's period and return its silver keys to the newest row that is left.

    Only keys whose current row comes from the period can change, and only their folders are written.
    """
    spec, table = SILVER[name], current_state_table(wh, name)
    faulty = (F.col("fetched_at") >= utc_timestamp(since)) & (F.col("fetched_at") < utc_timestamp(until))
    n_removed = wh.history(spec.history).filter(faulty).count()
    wh.retract(spec.history, since, until)

    table.finish()
    stale = materialize(table.read().filter(faulty).select(*spec.keys, table.bucket().alias("_bucket")))
    keys = stale.select(*[F.col(key).alias(f"_{key}") for key in spec.keys])
    history = wh.history(spec.history)
    same = reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in spec.keys])
    older = materialize(current_state(history.join(keys, same, "left_semi"), name))
    buckets = sorted(row[0] for row in stale.select("_bucket").distinct().collect())
    if buckets:
        table.replace(buckets, table.read(buckets).filter(~faulty).unionByName(older))
    n_stale, n_reverted = stale.count(), older.count()
    return name, n_removed, n_stale - n_reverted, n_reverted, table.read().count()


def roll_back(wh: Warehouse, since, until) -> DataFrame:
    """Undo all loads stamped from ``since`` up to, but not at, ``until`` (UTC).

    Every silver table that merges maintain ends as if those loads had never run.  Returns one row for each:
    ``n_removed`` history rows, ``n_lost`` keys that only the period had, ``n_reverted`` keys that
    returned to an older row, and ``row_count``.  A second run changes nothing.
    """
    return wh.spark.createDataFrame([_roll_back_table(wh, name, since, until) for name in SILVER], REPORT)
