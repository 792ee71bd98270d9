"""Newest version of each key in an append-only history.

The current state of a key is its row with the greatest timestamp; rows tied
on the timestamp are ordered by the remaining columns, ascending with NULLs
last, and the first one wins.  Ties therefore resolve the same way under any
partitioning.

Built as a grouped ``min_by`` over an ordering struct rather than a
``row_number`` window: the aggregate runs a partial step before the shuffle,
so each map task sends at most one row per key.  A hot key (one creature
re-fetched by every run, one move learnt by every creature) is combined where
it is read instead of being shipped whole to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.time import utc_timestamp


def newest_first(ts: str) -> list[Column]:
    """Ordering terms that put the greatest timestamp first and NULL last."""
    col = F.col(ts)
    return [col.isNull(), F.bitwise_not(F.unix_micros(col))]


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Ordering terms for ascending order with NULLs after all values."""
    terms: list[Column] = []
    for name in columns:
        terms += [F.col(name).isNull(), F.col(name)]
    return terms


def descending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Ordering terms for descending order of integer columns, NULLs last.

    ``bitwise_not`` (``-x - 1``) reverses the order and, unlike negation,
    cannot overflow on the smallest 64-bit value under ANSI arithmetic.
    """
    terms: list[Column] = []
    for name in columns:
        terms += [F.col(name).isNull(), F.bitwise_not(F.col(name))]
    return terms


def ordering_struct(terms: Sequence[Column]) -> Column:
    """A struct whose natural ascending order is the given term order."""
    return F.struct(*[t.alias(f"o{i}") for i, t in enumerate(terms)])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key (NULL keys form one group): the first row in ``order``.

    ``order`` is a list of ordering terms (see ``newest_first`` and
    ``ascending_nulls_last``); the smallest term tuple wins.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.distinct()
    # Keys come from the grouping, the rest from the winning struct: Catalyst
    # can then drop the aggregate entirely when only keys are read downstream.
    best = F.min_by(F.struct(*[F.col(c) for c in others]), ordering_struct(order)).alias("_row")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c)
                        for c in df.columns])


def smallest_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                     first: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the first by the terms ``first``, then by ``columns`` ascending, NULLs last.

    The struct that decides also holds the row, so long columns are shuffled once.
    """
    keys = list(keys)
    terms = [term.alias(f"_order_{i}") for i, term in enumerate(first)]
    for name in columns:
        terms += [F.col(name).isNull().alias(f"_null_{name}"), F.col(name)]
    rest = [F.col(c) for c in df.columns if c not in keys and c not in columns]
    return df.groupBy(*keys).agg(F.min(F.struct(*terms, *rest)).alias("_row")).select(
        *[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str = "fetched_at",
                   tiebreak: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct key (NULL keys form one group), columns unchanged.

    ``tiebreak`` defaults to every column that is neither a key nor ``ts``, so
    exact repeated rows collapse and the choice never depends on row order.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != ts]
    tiebreak = list(others if tiebreak is None else tiebreak)
    if not others:
        # Only the timestamp varies within a key: a plain max, hash-aggregated.
        return df.groupBy(*keys).agg(F.max(ts).alias(ts)).select(*df.columns)
    return smallest_per_key(df, keys, tiebreak, newest_first(ts))


def latest_as_of(df: DataFrame, keys: Sequence[str], as_of, ts: str = "fetched_at",
                 tiebreak: Sequence[str] | None = None) -> DataFrame:
    """State of every key as it stood at ``as_of`` (rows stamped later are ignored)."""
    bound = utc_timestamp(as_of)
    return latest_per_key(df.filter(F.col(ts) <= bound), keys, ts, tiebreak)
