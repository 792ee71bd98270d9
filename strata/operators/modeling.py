"""Analytical modelling: pivots, products, sparse lookups and small domains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def pivot_wide(df: DataFrame, keys: Sequence[str], name_col: str, value_col: str,
               columns: Mapping[object, str], agg: str = "max",
               total: str | None = None) -> DataFrame:
    """Long (key, name, value) rows to one wide row per key.

    Each output column aggregates the values whose name equals its label
    (exact match; unlisted names feed no column).  ``total`` sums the value
    over all rows of the key, listed or not.  Written as conditional
    aggregates in one ``agg`` so the pivot costs a single shuffle.
    """
    fn = {"max": F.max, "min": F.min, "sum": F.sum}[agg]
    aggs = [fn(F.when(F.col(name_col) == F.lit(label), F.col(value_col))).alias(out)
            for label, out in columns.items()]
    if total:
        aggs.append(F.sum(value_col).alias(total))
    return df.groupBy(*keys).agg(*aggs)


def product_by(df: DataFrame, keys: Sequence[str], value: str, out: str,
               scale: int | None = 2) -> DataFrame:
    """Product of ``value`` per group, rounded half away from zero to ``scale`` places."""
    product = F.product(value)
    if scale is not None:
        product = F.round(product, scale)
    return df.groupBy(*keys).agg(product.alias(out))


def sparse_lookup(df: DataFrame, matrix: DataFrame, on: Mapping[str, str], value: str,
                  default: float, out: str | None = None) -> DataFrame:
    """Left-join a sparse matrix on several keys; an absent or NULL cell gives ``default``.

    ``on`` maps a column of ``df`` to a column of ``matrix``.
    """
    renamed = matrix.select(*[F.col(m).alias(f"_m_{m}") for m in on.values()],
                            F.col(value).alias("_m_value"))
    cond = None
    for left, right in on.items():
        term = F.col(left) == F.col(f"_m_{right}")
        cond = term if cond is None else cond & term
    joined = df.join(renamed, cond, "left")
    return joined.select(*df.columns,
                         F.coalesce(F.col("_m_value"), F.lit(default)).alias(out or value))
