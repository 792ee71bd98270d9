"""Incremental silver refresh: merge newly appended history into current state.

Instead of rebuilding a silver table from all history, the rows appended
since the last refresh are merged into the stored table (see
``operators.merge``).  The result equals a full rebuild over the whole
history, and repeating a merge changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.operators.merge import DEFAULT_BUCKETS, CurrentStateTable
from strata.plans.silver import SILVER, current_state
from strata.sources.warehouse import Warehouse


def current_state_table(wh: Warehouse, name: str,
                        buckets: int = DEFAULT_BUCKETS) -> CurrentStateTable:
    """The merge-maintained silver table ``name`` of a warehouse."""
    spec = SILVER[name]
    return CurrentStateTable(wh.spark, wh.path("silver_merged", name), spec.schema, spec.keys,
                             lambda rows: current_state(rows, name), buckets)


def history_since(wh: Warehouse, name: str, since) -> DataFrame:
    """History rows of silver table ``name`` stamped at or after ``since``."""
    return wh.history(SILVER[name].history, since=since)


def refresh_incrementally(wh: Warehouse, name: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the stored current-state table and return the table."""
    table = current_state_table(wh, name)
    table.merge(batch)
    return table.read()
