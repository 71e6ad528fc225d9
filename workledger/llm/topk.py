"""Exact top-k search by inner product with a KD-tree per shard.

Vectors are dealt over shards by a hash of their id, and queries come in
blocks, so each task holds one shard and one block whatever their number. A
shard's tree halves it at medians; every node has the tight bounding box of
its vectors. For a query, the highest product that a box allows bounds all
vectors in it: nodes are visited best bound first until the bound falls below
the query's kth score. The first shard is searched first and its kth scores
go along with the queries to all others, which then start from that bound.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from workledger.session import materialize

LEAF = 256
SHARD_ROWS = 16_384
BLOCK_ROWS = 4_096
FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Each component times ``scale``, rounded down; null for a vector that is
    null or has a component that is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


@dataclass
class Tree:
    """Nodes in arrays; node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    vectors: np.ndarray
    rows: dict[int, np.ndarray] = field(default_factory=dict)
    low: dict[int, np.ndarray] = field(default_factory=dict)
    high: dict[int, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._split(0, np.arange(len(self.vectors)))
        self.nodes = sorted(self.low)
        self.at = {node: i for i, node in enumerate(self.nodes)}
        self.lows = np.array([self.low[n] for n in self.nodes])
        self.highs = np.array([self.high[n] for n in self.nodes])

    def _split(self, node: int, rows: np.ndarray) -> None:
        points = self.vectors[rows]
        self.low[node], self.high[node] = points.min(axis=0), points.max(axis=0)
        wide = self.high[node] - self.low[node]
        if len(rows) <= LEAF or not wide.any():
            self.rows[node] = rows
            return
        order = np.argpartition(points[:, wide.argmax()], len(rows) // 2)
        self._split(2 * node + 1, rows[order[:len(rows) // 2]])
        self._split(2 * node + 2, rows[order[len(rows) // 2:]])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Per query and node, no vector in the node has a higher product."""
        return np.maximum(queries, 0) @ self.highs.T + np.minimum(queries, 0) @ self.lows.T

    def search(self, ids: np.ndarray, query: np.ndarray, own: int, bounds: np.ndarray,
               k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors that score at least
        ``floor``, ties to the smaller id."""
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= floor:
            node = heapq.heappop(heap)[1]
            if node not in self.rows:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(heap, (-bounds[self.at[child]], child))
                continue
            rows = self.rows[node]
            scores = self.vectors[rows] @ query
            fit = (scores >= floor) & (ids[rows] != own)
            best_ids, best = np.concatenate([best_ids, ids[rows][fit]]), np.concatenate([best, scores[fit]])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
            if len(best) == k:
                floor = max(floor, best[-1])
        return best_ids, best


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    """Whole numbers below 2**53 in total, so products in doubles are exact."""
    flat = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1).astype(np.float64)


def _searcher(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if vectors.num_rows and queries.num_rows and len(vectors.column("point")[0]):
            ids = vectors.column("vec_id").to_numpy()
            tree, asked = Tree(_matrix(vectors, "point")), _matrix(queries, "point")
            floors = queries.column("floor").to_pylist()
            bounds = tree.bounds(asked)
            for i, own in enumerate(queries.column("vec_id").to_pylist()):
                got = tree.search(ids, asked[i], own, bounds[i], k,
                                  -np.inf if floors[i] is None else floors[i])
                found += zip([own] * len(got[0]), got[0].tolist(), got[1].astype(np.int64).tolist())
        columns = zip(*found) if found else [[]] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10,
                 shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``is_query``
    holds are searched for among all rows but their own id. Returns
    ``query_id, rank`` (from 1), ``vec_id, score``, ties to the smaller
    ``vec_id``; fewer than ``k`` rows if there are no more. Components count
    as ``floor(1024 * x)``. Rows without an id, and vectors that are null or
    not finite, take no part; of rows that repeat an id the smallest vector
    does. Only vectors of equal length are compared.
    """
    points = materialize(
        vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("point"), is_query.alias("asks"))
        .filter("vec_id IS NOT NULL AND point IS NOT NULL").groupBy("vec_id")
        .agg(F.min("point").alias("point"), F.bool_or("asks").alias("asks")), "points")
    n, asking = points.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-asking // block_rows))
    points = points.withColumn("size", F.size("point"))
    spread = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    held = (points.select("vec_id", "point", "size", spread.alias("shard"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = points.filter("asks").select(
        *[F.col(c).alias(c) for c in ("vec_id", "point", "size")], F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"))
    keys = ["size", "shard", "block"]

    def search(part: DataFrame, queries: DataFrame) -> DataFrame:
        return part.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(_searcher(k), FOUND)

    first = materialize(_best(search(
        held.filter("shard = 0"), asked.withColumns({"shard": F.lit(0).cast("long"), "floor": F.lit(None).cast("double")})),
        k).drop("rank"), "first")
    if shards == 1:
        return _best(first, k).select("query_id", "rank", "vec_id", "score")
    floors = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).cast("double").alias("floor"))
    others = (asked.join(floors, F.col("vec_id") == F.col("query_id"), "left").drop("query_id")
              .withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards - 1)))).withColumn("shard", F.col("shard").cast("long")))
    rest = search(held.filter("shard > 0"), others)
    return _best(first.unionByName(rest), k).select("query_id", "rank", "vec_id", "score")
