"""Iterative graph operators over edge lists: levels, paths and cycles.

Each operator advances a frontier one hop per iteration with an equi-join
against the edge list and stops at a fixpoint.  The edge list is
materialised once and every frontier is checkpointed, so lineage stays one
level deep: an executor lost in iteration k recomputes from the last
checkpoint, not from the start.  The edge list is deliberately not
pre-partitioned on the join key: with both sides shuffled, adaptive
execution can split a hub node (one parent with a large share of all edges)
across tasks, or broadcast a small frontier.  No operator builds all pairs
of a group; state is one row per frontier path or per node.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's shared checkpoint folder (eager)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def root_edges(edges: DataFrame, parent: str, child: str) -> DataFrame:
    """Edges whose parent is not NULL and is nobody's child, in any group."""
    children = edges.filter(F.col(child).isNotNull()).select(F.col(child).alias("_child"))
    return (edges.filter(F.col(parent).isNotNull())
            .join(children.distinct(), F.col(parent) == F.col("_child"), "left_anti"))


def _not_on_path(path: Column, node: Column) -> Column:
    return node.isNull() | ~F.array_contains(path, node)


def hierarchy_levels(edges: DataFrame, group: str, parent: str, child: str,
                     distinct_roots: bool = True, node: str = "node", stage: str = "stage") -> DataFrame:
    """Every node reachable from a root, with its depth below the root.

    Roots sit at stage 0: one row per distinct (group, root) with
    ``distinct_roots``, else one per edge leaving the root (a root with k
    edges then repeats its whole subtree k times).  A row (g, p, s) extends
    along every edge p -> c of any group to (edge's group, c, s + 1).  A NULL
    child gives a row with a NULL node that extends no further, and a path
    never revisits a node already on it, so cycles end.  A node reached by k
    paths appears k times.
    """
    e = materialize(edges.select(F.col(group).alias("_g"), F.col(parent).alias("_p"),
                                 F.col(child).alias("_c")))
    anchor = root_edges(e, "_p", "_c").select("_g", F.col("_p").alias("_n"))
    if distinct_roots:
        anchor = anchor.distinct()
    step = e.filter(F.col("_p").isNotNull())
    frontier = materialize(anchor.select("_g", "_n", F.lit(0).cast("bigint").alias("_s"),
                                         F.array("_n").alias("_path")))
    levels = [frontier]
    while True:  # ends: a path never revisits a node
        nxt = (frontier.filter(F.col("_n").isNotNull())
               .join(step.withColumnRenamed("_g", "_eg"), F.col("_n") == F.col("_p"))
               .filter(_not_on_path(F.col("_path"), F.col("_c")))
               .select(F.col("_eg").alias("_g"), F.col("_c").alias("_n"),
                       (F.col("_s") + 1).alias("_s"),
                       F.when(F.col("_c").isNull(), F.col("_path"))
                       .otherwise(F.concat("_path", F.array("_c"))).alias("_path")))
        nxt = materialize(nxt)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    return _union_all(levels).select(F.col("_g").alias(group), F.col("_n").alias(node),
                                     F.col("_s").alias(stage))


def linked_groups(edges: DataFrame, group: str, nodes: list[str], groups: DataFrame) -> DataFrame:
    """The given groups and all that are linked with them through a shared node, over any number of steps.

    ``groups`` has the column ``group``.  Only groups found in the step before look for others,
    so the work is that of the linked part, not of the whole graph.
    """
    ends = materialize(edges.select(group, F.explode(F.array(*nodes)).alias("_n")).filter("_n is not null").distinct())
    found = frontier = materialize(groups.select(group).distinct())
    while True:  # ends: every group is found once
        shared = ends.join(frontier, group, "left_semi").select("_n").distinct()
        frontier = materialize(ends.join(shared, "_n", "left_semi").select(group).distinct()
                               .join(found, group, "left_anti"))
        if frontier.isEmpty():
            return found
        found = materialize(found.unionByName(frontier))


def maximal_paths(edges: DataFrame, group: str, parent: str, child: str) -> DataFrame:
    """Every maximal simple path from a root: (group, path array).

    Roots and their (group, root) pairs come from all edges; paths follow
    edges with a non-NULL child in any group and never revisit a node.  A
    path is maximal when no edge leads from its last node to an unvisited
    one; a root with no usable edge gives a one-element path.
    """
    e = materialize(edges.select(F.col(group).alias("_g"), F.col(parent).alias("_p"),
                                 F.col(child).alias("_c")))
    anchor = root_edges(e, "_p", "_c").select("_g", F.col("_p").alias("_last")).distinct()
    step = materialize(e.filter(F.col("_p").isNotNull() & F.col("_c").isNotNull())
                       .select("_p", "_c").distinct())
    frontier = materialize(anchor.select("_g", F.array("_last").alias("_path"), "_last"))
    finished = []
    while True:  # ends: a path never revisits a node
        ext = materialize(
            frontier.join(step, F.col("_last") == F.col("_p"))
            .filter(~F.array_contains("_path", F.col("_c")))
            .select("_g", F.col("_path").alias("_parent"),
                    F.concat("_path", F.array("_c")).alias("_path"),
                    F.col("_c").alias("_last")))
        extended = ext.select("_g", F.col("_parent").alias("_path")).distinct()
        finished.append(materialize(frontier.join(extended, ["_g", "_path"], "left_anti")
                                    .select("_g", "_path")))
        if ext.isEmpty():
            break
        frontier = ext.select("_g", "_path", "_last")
    return _union_all(finished).select(F.col("_g").alias(group), F.col("_path").alias("path"))


def inherited(items: DataFrame, edges: DataFrame, node: str, item: str, parent: str, child: str,
              distance: str = "distance") -> DataFrame:
    """Every item of a node or of any ancestor: (node, item, fewest edges to a node that has it).

    Items move down one edge at a time, and only those that a node lacked so
    far move on, so the work is bounded by the result and cycles end.
    """
    e = materialize(edges.select(F.col(parent).alias("_p"), F.col(child).alias("_c")).dropna().distinct())
    own = items.select(F.col(node).alias("_n"), F.col(item).alias("_i")).distinct()
    known = materialize(own.join(e, F.col("_n") == F.col("_c"), "left_semi"))
    moving = materialize(own.join(e, F.col("_n") == F.col("_p"), "left_semi"))
    levels = [own.withColumn(distance, F.lit(0))]
    while True:  # ends: a node takes each item once
        reached = moving.join(e, F.col("_n") == F.col("_p")).select(F.col("_c").alias("_n"), "_i").distinct()
        held = known.select(F.col("_n").alias("_kn"), F.col("_i").alias("_ki"))
        moving = materialize(reached.join(
            held, (F.col("_n") == F.col("_kn")) & F.col("_i").eqNullSafe(F.col("_ki")), "left_anti"))
        if moving.isEmpty():
            return _union_all(levels).select(F.col("_n").alias(node), F.col("_i").alias(item), distance)
        levels.append(moving.withColumn(distance, F.lit(len(levels))))
        known = known.unionByName(moving)


def _trim(e: DataFrame) -> DataFrame:
    """Drop edges that cannot lie on a cycle until none is left to drop.

    An edge u -> v can only be on a cycle if u has an incoming edge and v an
    outgoing edge within the remaining graph.
    """
    size = e.count()
    while size:
        has_in = e.select("_g", F.col("_v").alias("_u")).distinct()
        has_out = e.select("_g", F.col("_u").alias("_v")).distinct()
        kept = e.join(has_in, ["_g", "_u"], "left_semi").join(has_out, ["_g", "_v"], "left_semi")
        kept = materialize(kept)
        new_size = kept.count()
        if new_size == size:
            return kept
        e, size = kept, new_size
    return e


def _fixpoint_colors(e: DataFrame, nodes: DataFrame) -> DataFrame:
    """Colour each node with the greatest node id that can reach it."""
    colors = materialize(nodes.select("_g", "_n", F.col("_n").alias("_color")))
    while True:
        pushed = (e.join(colors.select("_g", F.col("_n").alias("_u"), "_color"), ["_g", "_u"])
                  .select("_g", F.col("_v").alias("_n"), "_color"))
        new = materialize(colors.unionByName(pushed).groupBy("_g", "_n")
                          .agg(F.max("_color").alias("_color")))
        changed = (new.join(colors.withColumnRenamed("_color", "_old"), ["_g", "_n"])
                   .filter(F.col("_color") != F.col("_old")))
        if changed.isEmpty():
            return new
        colors = new


def cyclic_nodes(edges: DataFrame, group: str, src: str, dst: str,
                 node: str = "node") -> DataFrame:
    """Nodes that can reach themselves along one or more edges of their group.

    Self-loops count directly.  Other cycles are found as strongly connected
    components of two or more nodes with the forward colouring method: trim
    acyclic fringes, colour every node with the greatest id that reaches it,
    then walk backwards from each colour's own node inside its colour.  Each
    round settles at least one component per colour; state stays one row per
    node, never one row per pair.
    """
    base = edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        F.col(group).alias("_g"), F.col(src).alias("_u"), F.col(dst).alias("_v"))
    loops = base.filter(F.col("_u") == F.col("_v")).select("_g", F.col("_u").alias("_n"))
    found = [materialize(loops.distinct())]
    e = _trim(materialize(base.filter(F.col("_u") != F.col("_v")).distinct()))
    while not e.isEmpty():
        nodes = e.select("_g", F.col("_u").alias("_n")).unionByName(
            e.select("_g", F.col("_v").alias("_n"))).distinct()
        colors = _fixpoint_colors(e, nodes)
        cu = colors.select("_g", F.col("_n").alias("_u"), F.col("_color").alias("_cu"))
        cv = colors.select("_g", F.col("_n").alias("_v"), F.col("_color").alias("_cv"))
        inner = materialize(e.join(cu, ["_g", "_u"]).join(cv, ["_g", "_v"])
                            .filter(F.col("_cu") == F.col("_cv"))
                            .select("_g", "_u", "_v", F.col("_cu").alias("_color")))
        reached = materialize(colors.filter(F.col("_n") == F.col("_color")))
        size = reached.count()
        while True:
            back = (inner.join(reached.select("_g", F.col("_n").alias("_v"), "_color"),
                               ["_g", "_v", "_color"])
                    .select("_g", F.col("_u").alias("_n"), "_color"))
            grown = materialize(reached.unionByName(back).distinct())
            grown_size = grown.count()
            if grown_size == size:
                break
            reached, size = grown, grown_size
        sizes = reached.groupBy("_g", "_color").agg(F.count(F.lit(1)).alias("_k"))
        found.append(materialize(reached.join(sizes, ["_g", "_color"])
                                 .filter(F.col("_k") >= 2).select("_g", "_n")))
        settled = reached.select("_g", "_n")
        e = (e.join(settled.withColumnRenamed("_n", "_u"), ["_g", "_u"], "left_anti")
             .join(settled.withColumnRenamed("_n", "_v"), ["_g", "_v"], "left_anti"))
        e = _trim(materialize(e))
    return _union_all(found).distinct().select(F.col("_g").alias(group),
                                               F.col("_n").alias(node))
