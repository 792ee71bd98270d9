"""Top-k and per-group rankings.

Rank filters compare against a literal so Catalyst plans a partial
``WindowGroupLimit`` before the shuffle: each map task keeps only its own top
rows per group, which bounds what a hot group sends to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: str, k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the greatest ``by`` (NULLs last), ties by ``tiebreak`` ascending."""
    order = [F.col(by).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    return df.orderBy(*order).limit(k)


def top_n_per_group(df: DataFrame, group: Sequence[str], by: str, n: int,
                    ties: str = "dense", tiebreak: Sequence[str] = (),
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``<= n`` within each group by ``by`` descending, NULLs last.

    ``ties="dense"`` keeps every row holding one of the top ``n`` distinct
    values (ties share a rank, so more than ``n`` rows can return);
    ``ties="first"`` numbers rows 1..n, ties broken by ``tiebreak`` ascending.
    """
    order = [F.col(by).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    window = Window.partitionBy(*group).orderBy(*order)
    if ties == "dense":
        rank = F.dense_rank()
    elif ties == "first":
        rank = F.row_number()
    else:
        raise ValueError(f"unknown ties mode {ties!r}")
    return df.withColumn(rank_col, rank.over(window)).filter(F.col(rank_col) <= n)
