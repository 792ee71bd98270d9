"""Nearest neighbours with vantage-point trees.

Vectors are dealt into shards, and each shard keeps a tree: a node takes one
vector as its vantage point and parts the others by their distance from it.  By
the triangle inequality a search can leave out the side that cannot hold
anything nearer than what it has.  A factor above one leaves out sides sooner,
which is faster and may miss neighbours; factor one is an exact search.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096
QUERY_ROWS = 16384
LEAF_ROWS = 64
FACTOR = 1.2


@dataclass
class Node:
    """A leaf holds ``rows``; any other node parts them at ``radius`` around ``vantage``."""
    rows: np.ndarray
    vantage: np.ndarray | None = None
    radius: float = 0.0
    near: Node | None = None
    far: Node | None = None


class VantageTree:
    """Largest inner products over one shard.

    Inner products are no distances.  One more coordinate gives all vectors the
    length of the longest; then the nearest to a query, itself stretched to that
    length, is the one with the largest inner product.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, kept: int):
        """``kept``: of equal vectors, so many with the smallest ids can be results at all."""
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        repeated = np.append(False, ids[1:] == ids[:-1]) & ~new
        ids, vectors, new = ids[~repeated], vectors[~repeated], new[~repeated]
        first = np.flatnonzero(new)
        nth = np.arange(len(ids)) - first[np.cumsum(new) - 1]
        self.ids, self.vectors = ids[nth < kept], vectors[nth < kept]
        squares = (self.vectors ** 2).sum(axis=1)
        self.length = float(np.sqrt(squares.max(initial=0)))
        lift = np.sqrt(np.maximum(self.length ** 2 - squares, 0))
        self._points = np.column_stack([self.vectors, lift])
        self._random = np.random.default_rng(len(ids))
        self.root = self._grow(np.arange(len(self.ids)))

    def _grow(self, rows: np.ndarray) -> Node:
        if len(rows) > LEAF_ROWS:
            vantage = self._points[self._random.choice(rows)]
            distance = np.sqrt(((self._points[rows] - vantage) ** 2).sum(axis=1))
            radius = float(np.median(distance))
            near = distance <= radius
            if not near.all():
                return Node(rows, vantage, radius, self._grow(rows[near]), self._grow(rows[~near]))
        return Node(rows)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float
               ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the k best for each query but itself; -inf where there are fewer."""
        scale = self.length / np.sqrt((queries ** 2).sum(axis=1))
        points = np.column_stack([queries * scale[:, None], np.zeros(len(queries))])
        best = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def reach(own: np.ndarray) -> np.ndarray:
            """How far from each query a vector may be to be among its best."""
            square = 2 * self.length ** 2 - 2 * best[own, -1] * scale[own]
            return np.sqrt(np.maximum(square, 0)) * (1 + 1e-9) + 1e-9 * self.length

        def compare(node: Node, own: np.ndarray) -> None:
            # einsum sums every pair alike, so equal vectors tie exactly.
            scores = np.einsum("qd,vd->qv", queries[own], self.vectors[node.rows])
            ids = np.broadcast_to(self.ids[node.rows], scores.shape)
            scores = np.where(ids == query_ids[own][:, None], -np.inf, scores)
            scores, ids = np.hstack([best[own], scores]), np.hstack([found[own], ids])
            order = np.lexsort((ids, -scores), axis=1)[:, :k]
            best[own] = np.take_along_axis(scores, order, 1)
            found[own] = np.take_along_axis(ids, order, 1)

        def visit(node: Node, own: np.ndarray, home: np.ndarray, first: bool) -> None:
            """First every query sees its home, the leaf it would stand in; then all that is left open."""
            if not len(own):
                return
            if node.vantage is None:
                compare(node, own if first else own[~home])
                return
            gap = np.sqrt(((points[own] - node.vantage) ** 2).sum(axis=1)) - node.radius
            inside = gap <= 0
            for child, side in ((node.near, inside), (node.far, ~inside)):
                if first:
                    visit(child, own[side], home[side], first)
                else:
                    taken = side | (np.abs(gap) * factor <= reach(own))
                    visit(child, own[taken], (home & side)[taken], first)

        everyone = np.arange(len(queries))
        for first in (True, False):
            visit(self.root, everyone, np.ones(len(queries), bool), first)
        return found, best


def usable(vector: Column) -> Column:
    """Whether a vector can take part: not null or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = FACTOR) -> DataFrame:
    """The k vectors with the largest inner product for each query, except its own row.

    Both tables have ``id`` (long) and ``vector`` (array).  Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score`` (the inner product in
    double precision), ties by smaller id; fewer rows where there are fewer
    vectors.  Vectors that are not ``usable`` or have a null id take no part,
    exactly repeated rows count once, and only vectors of one size are compared.
    """
    def side(rows: DataFrame) -> DataFrame:
        rows = rows.select("id", F.col("vector").cast("array<double>").alias("vector"))
        return rows.filter(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("size", F.size("vector"))

    vectors, queries = side(vectors), side(queries)
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    # Each shard meets each block of queries in one group of bounded size.
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    vectors = vectors.withColumn("shard", deal(shards, 1)).withColumn("block", every(blocks))
    queries = queries.distinct().withColumn("block", deal(blocks, 2)).withColumn("shard", every(shards))

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        tree = VantageTree(own["id"].to_numpy(), np.stack(own["vector"]) + 0.0, k + 1)
        query_ids = asked["id"].to_numpy()
        ids, scores = tree.search(query_ids, np.stack(asked["vector"]), k, factor)
        hit = np.isfinite(scores)
        return pd.DataFrame({"query_id": np.repeat(query_ids, hit.sum(axis=1)),
                             "id": ids[hit], "score": scores[hit]})

    keys = ["size", "shard", "block"]
    found = (vectors.groupBy(*keys).cogroup(queries.groupBy(*keys))
             .applyInPandas(search, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
