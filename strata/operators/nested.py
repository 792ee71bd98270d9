"""Shredding nested documents into flat rows.

All of it is built from Spark's generators (``explode``, ``inline``) and
higher-order functions, so the work stays inside the JVM and whole-stage
code generation.  A recursive tree is walked one declared level per step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.graph import materialize


def explode_child(df: DataFrame, keep: Sequence[str], array: Column,
                  fields: Mapping[str, str]) -> DataFrame:
    """One row per element of ``array``: the ``keep`` columns plus element fields.

    ``fields`` maps an output column to a dotted path inside the element.  A
    NULL or empty array gives no rows; an absent field gives NULL.
    """
    exploded = df.select(*keep, F.explode(array).alias("_e"))
    return exploded.select(*keep, *[F.col(f"_e.{path}").alias(out)
                                    for out, path in fields.items()])


def explode_two_levels(df: DataFrame, keep: Sequence[str], outer: Column, inner_field: str,
                       outer_fields: Mapping[str, str],
                       inner_fields: Mapping[str, str]) -> DataFrame:
    """One row per inner element of every outer element (a lateral double unnest)."""
    first = df.select(*keep, F.explode(outer).alias("_o"))
    second = first.select(*keep, *[F.col(f"_o.{p}").alias(o) for o, p in outer_fields.items()],
                          F.explode(F.col(f"_o.{inner_field}")).alias("_i"))
    return second.select(*keep, *outer_fields.keys(),
                         *[F.col(f"_i.{p}").alias(o) for o, p in inner_fields.items()])


def labelled_edges(df: DataFrame, keep: Sequence[str], arrays: Mapping[str, float],
                   name_field: str = "name", target: str = "target",
                   weight: str = "weight",
                   sentinel: tuple[str, float] | None = None) -> DataFrame:
    """Unpivot named arrays into (keep..., target, weight) rows.

    ``arrays`` maps a column holding an array of structs to the weight its
    elements carry.  A NULL array counts as empty; repeated elements repeat.
    With ``sentinel`` a row with no element at all gives one row
    ``(sentinel target, sentinel weight)`` so it still counts as loaded.
    """
    def tag(w: float):
        # One-argument lambda: a two-argument one would receive the element index.
        return lambda x: F.struct(x[name_field].alias(target),
                                  F.lit(w).cast("double").alias(weight))

    typed = [F.transform(F.coalesce(F.col(col), F.array()), tag(w)) for col, w in arrays.items()]
    edges = reduce(lambda a, b: F.concat(a, b), typed)
    if sentinel is not None:
        filler = F.array(F.struct(F.lit(sentinel[0]).alias(target),
                                  F.lit(sentinel[1]).cast("double").alias(weight)))
        edges = F.when(F.size(edges) == 0, filler).otherwise(edges)
    return df.select(*keep, F.inline(edges))


def tree_to_edges(docs: DataFrame, id_col: str, root: str, children_path: str,
                  name_path: str, child_fields: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Walk a tree of any depth held as a variant; one row per parent -> child link.

    ``docs`` holds ``id_col`` and the root node as a variant in ``root``.
    Each step explodes the children (``children_path``, an array of nodes)
    of the current level, so the plan never nests deeper than one level and
    each level is checkpointed.  Output: ``id_col``, ``parent_name``,
    ``child_name`` and ``child_fields`` (output -> (JSON path, SQL type)) read
    from the child node.  A lone root gives no rows.
    """
    frontier = docs.select(F.col(id_col).alias("_id"), F.col(root).alias("_node"))
    levels = []
    while True:
        kids = frontier.select(
            "_id", F.try_variant_get("_node", name_path, "string").alias("_parent"),
            F.explode(F.try_variant_get("_node", children_path, "array<variant>")).alias("_child"))
        kids = materialize(kids)
        if kids.isEmpty():
            break
        levels.append(kids.select(
            F.col("_id").alias(id_col), F.col("_parent").alias("parent_name"),
            F.try_variant_get("_child", name_path, "string").alias("child_name"),
            *[F.try_variant_get("_child", path, dtype).alias(out)
              for out, (path, dtype) in child_fields.items()]))
        frontier = kids.select("_id", F.col("_child").alias("_node"))
    if not levels:
        return docs.sparkSession.createDataFrame(
            [], f"{id_col} {docs.schema[id_col].dataType.simpleString()}, parent_name string, child_name string, "
            + ", ".join(f"{o} {t}" for o, (_, t) in child_fields.items()))
    return reduce(lambda a, b: a.unionByName(b), levels)
