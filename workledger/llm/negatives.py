"""Hard negatives: vectors of other labels that score close below a positive.

Scores are exact inner products of whole numbers, though all multiplying is
done in single precision, which is fast but exact only up to 2**24. Components
are reduced modulo several small primes, so that sums of their products stay
below that; each product matrix gives the scores modulo one prime, and by the
Chinese remainder theorem these determine the signed score.

Anchors go to all tasks in blocks of bounded size, and each task keeps only
its best finds. The vectors themselves are read in place and never copied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workledger.llm.topk import whole_numbers
from workledger.session import materialize

PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
"""Together they tell all 64-bit scores apart."""
DEPTH = 64
"""So many products of two residues (at most 510 each) sum to below 2**24."""
BLOCK_VALUES = 2 ** 22
"""Components of the anchors that are sent to the tasks at once."""
ROWS = 256
"""Anchors that are scored at once."""
NONE, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
FOUND = "anchor_id long, range int, vec_id long, score long"


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues from ``-prime // 2`` to ``prime // 2``."""
    rest = np.mod(values, prime)
    return np.where(rest > prime // 2, rest - prime, rest)


def enough(largest: float) -> tuple[int, ...]:
    """As many primes as tell scores up to ``largest`` apart, either sign."""
    product = 1
    for n, prime in enumerate(PRIMES, 1):
        product *= prime
        if product > 2.001 * largest + 1:
            return PRIMES[:n]
    return PRIMES


def residues(points: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    return [centred(points, prime).astype(np.float32) for prime in primes]


def inner_products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Exact scores of all rows of ``left`` with all of ``right``, both given
    by their residues. Each prime adds one signed digit of the score."""
    total, weight = np.int64(0), 1
    for prime, a, b in zip(primes, left, right):
        rest = sum((a[:, i:i + DEPTH] @ b[:, i:i + DEPTH].T).astype(np.int64) for i in range(0, a.shape[1], DEPTH))
        digit = centred((rest - total) % prime * pow(weight, -1, prime), prime)
        total = total + digit * np.array(weight % 2 ** 64, np.uint64).astype(np.int64)
        weight *= prime
    return total


@dataclass
class Anchors:
    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    low: np.ndarray
    """Per anchor, the least score of each range that is searched."""
    high: np.ndarray


def leading(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each row (of at least ``k``),
    ties to the left."""
    kth = np.partition(scores, -k, axis=1)[:, [-k]]
    above, level = scores > kth, scores == kth
    level &= np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | level)[1].reshape(-1, k)


def _searcher(anchors, primes: tuple[int, ...], k: int, same_label: bool) -> Callable:
    """Finds, over a task's vectors, the ``k`` best in each range of each
    anchor among those of the same label, or among all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: Anchors = anchors.value
        left = residues(asked.points, primes)
        best = np.full((*asked.low.shape, k), NONE)
        best_ids = np.full(best.shape, MOST)
        for batch in batches:
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            order = np.argsort(ids)
            ids, labels = ids[order], labels[order]
            right = residues(matrix(batch.column("point"))[order], primes) if len(ids) else []
            for at in range(0, len(asked.ids) if len(ids) else 0, ROWS):
                part = slice(at, at + ROWS)
                scores = inner_products([a[part] for a in left], right, primes)
                fit = ((labels == asked.labels[part, None]) == same_label) & (ids != asked.ids[part, None])
                for i in range(asked.low.shape[1]):
                    inside = fit & (scores >= asked.low[part, i, None]) & (scores <= asked.high[part, i, None])
                    if not inside.any():
                        continue
                    some = np.where(inside, scores, NONE)
                    top = leading(some, min(k, len(ids)))
                    new = np.concatenate([best[part, i], np.take_along_axis(some, top, 1)], axis=1)
                    new_ids = np.concatenate([best_ids[part, i], ids[top]], axis=1)
                    first = np.lexsort((new_ids, ~new), axis=1)[:, :k]
                    best[part, i] = np.take_along_axis(new, first, 1)
                    best_ids[part, i] = np.take_along_axis(new_ids, first, 1)
        anchor, window, place = np.nonzero(best > NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(asked.ids[anchor]), pa.array(window.astype(np.int32)),
             pa.array(best_ids[anchor, window, place]), pa.array(best[anchor, window, place])],
            ["anchor_id", "range", "vec_id", "score"])

    return run


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search(points: DataFrame, asking: DataFrame, ranges: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
            k: int, same_label: bool) -> DataFrame:
    """``FOUND``, with ``rank``, for all vectors in ``asking``, which has
    ``ranges`` of scores to search. Vectors of unequal length are not compared."""
    spark = points.sparkSession
    parts = [spark.createDataFrame([], FOUND)]
    lengths = points.groupBy("size").agg(F.count_if("asks").alias("n"), F.max("norm").alias("norm")).collect()
    for size, n, norm in lengths:
        blocks = -(-n * size // BLOCK_VALUES)
        for block in range(blocks):
            mine = asking.filter((F.col("size") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow()
            if not mine.num_rows:
                continue
            sent = spark.sparkContext.broadcast(Anchors(
                mine.column("vec_id").to_numpy(), mine.column("label").to_numpy(),
                matrix(mine.column("point").combine_chunks()), *ranges(mine)))
            search = _searcher(sent, enough(norm), k, same_label)
            parts.append(materialize(points.filter(F.col("size") == size).select("vec_id", "label", "point")
                                     .mapInArrow(search, FOUND), "found"))
            sent.destroy()
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   lowest: int = 80, highest: int = 100, scale: int = 256) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same
    label, the ``negatives`` best rows of other labels that score from
    ``lowest`` to ``highest`` percent of the positive.

    ``vectors`` has ``vec_id, label, embedding``; anchors are the rows where
    ``is_anchor`` holds. Returns ``anchor_id, positive_id, rank`` (from 1),
    ``negative_id, positive_score, negative_score``, ties to the smaller
    ``vec_id``, fewer rows if there are no more. Components count as
    ``floor(scale * x)``; scores are exact while they fit 64 bits. Rows with a
    null in any of the three columns, or with a component that is null or not
    finite, take no part; of rows that repeat an id the smallest does. An
    empty table, or one without anchors, gives no rows.
    """
    chosen = F.min(F.struct("label", "point", "asks"))
    points = (vectors.select("vec_id", F.col("label").cast("long").alias("label"),
                             whole_numbers(F.col("embedding"), scale).alias("point"),
                             F.coalesce(is_anchor, F.lit(False)).alias("asks"))
              .filter("vec_id IS NOT NULL AND label IS NOT NULL AND size(point) > 0")
              .groupBy("vec_id").agg(chosen.alias("row")).select("vec_id", "row.*"))
    squares = F.aggregate("point", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    points = materialize(points.withColumns({"size": F.size("point"), "norm": squares}), "points")
    anchors = points.filter("asks")

    def everything(asked: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.full((asked.num_rows, 1), NONE + 1), np.full((asked.num_rows, 1), MOST)

    def near_positives(asked: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.full((2, asked.num_rows, positives), MOST)
        high[:] = NONE
        for i, scores in enumerate(asked.column("scores").to_pylist()):
            low[i, :len(scores)] = [max(NONE, min(MOST, -(-lowest * s // 100))) for s in scores]
            high[i, :len(scores)] = [max(NONE, min(MOST, highest * s // 100)) for s in scores]
        return low, high

    near = materialize(_search(points, anchors, everything, positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), (F.col("rank") - 1).alias("range"),
        F.col("score").alias("positive_score")), "positives")
    scores = near.groupBy("anchor_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("range", "positive_score"))),
                    lambda p: p["positive_score"]).alias("scores"))
    asking = anchors.join(scores, F.col("vec_id") == F.col("anchor_id"))
    found = _search(points, asking, near_positives, negatives, False)
    return near.join(found, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
