"""Rows that no other row beats: at least as high in every column, and higher in one.

Each partition first drops the rows that its own rows beat, which leaves few.  Those are
then compared in blocks, every block with every other, so that no task holds more than two
blocks however many rows are unbeaten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.graph import materialize

BLOCK_ROWS = 20_000
# Rows compared with all others of a block at a time.
STEP_ROWS = 256


def is_beaten(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether any of ``others`` beats each row."""
    beaten = np.zeros(len(rows), bool)
    # Whoever beats a row has a greater sum, so the strongest rows settle most cases.
    order = np.argsort(-others.sum(axis=1, dtype=np.float64), kind="stable")
    for first in range(0, len(others), STEP_ROWS):
        part = others[order[first:first + STEP_ROWS]]
        left = np.flatnonzero(~beaten)
        for begin in range(0, len(left), 8 * STEP_ROWS):
            own = left[begin:begin + 8 * STEP_ROWS]
            high = np.ones((len(own), len(part)), bool)
            higher = np.zeros((len(own), len(part)), bool)
            for column in range(rows.shape[1]):
                a, b = rows[own, column, None], part[None, :, column]
                high &= b >= a
                higher |= b > a
            beaten[own] = (high & higher).any(axis=1)
    return beaten


def unbeaten(df: DataFrame, columns: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows of ``df`` that no row beats in the whole-number ``columns``.

    Rows with equal values do not beat each other: all of them stay, or none.  Rows with a null
    in one of the columns neither stay nor beat others.
    """
    values = df.select(*columns).dropna().distinct()

    def best_of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.empty((0, len(columns)), np.int64)
        for batch in batches:
            rows = np.concatenate([best, batch.to_numpy(np.int64)])
            best = rows[~is_beaten(rows, rows)]
        yield pd.DataFrame(best, columns=columns)

    kind = ", ".join(f"`{c}` long" for c in columns)
    left = materialize(values.select(*[F.col(c).cast("long") for c in columns]).mapInPandas(best_of_partition, kind))
    blocks = -(-left.count() // block_rows)
    if blocks:
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        block = F.pmod(F.xxhash64(*columns), F.lit(blocks)).cast("int")
        rows = left.select(*columns, block.alias("_row"), every.alias("_other"))
        others = left.select(*columns, block.alias("_other"), every.alias("_row"))

        def beaten_rows(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
            own = own[columns]
            return own[is_beaten(own.to_numpy(np.int64), other[columns].to_numpy(np.int64))]

        beaten = rows.groupBy("_row", "_other").cogroup(others.groupBy("_row", "_other")).applyInPandas(beaten_rows, kind)
        left = left.join(beaten.distinct(), columns, "left_anti")
    return df.join(left, columns, "left_semi")
