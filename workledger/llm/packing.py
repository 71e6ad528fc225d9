"""Packing documents into as few fixed-length sequences as possible.

Only lengths matter for packing, and there are at most ``capacity`` of them,
so the whole corpus is packed as one problem on its length histogram.
The solution is a short list of fillings, each used many times. Pieces then
find their place by their number among pieces of equal length.

A filling completes the largest remaining piece: a branch and bound search
over the lengths that still have pieces, with best fit as first incumbent.
The filling found is taken for good, so the number of sequences is small but
not proven to be the least.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workledger.llm.tokens import load
from workledger.session import materialize

END_ID = 1
CAPACITY = 4096
NODES = 2_000
"""Search steps for one filling before the incumbent is taken."""


def sums_within(lengths: list[int], capacity: int) -> int:
    """Bit ``s`` is set if some multiset of ``lengths`` adds up to ``s``."""
    every, sums = (1 << capacity + 1) - 1, 1
    for length in lengths:
        if not sums >> length & 1:
            shift = length
            while shift <= capacity:
                sums |= sums << shift & every
                shift *= 2
    return sums


def best_filling(left: np.ndarray, room: int, sums: int) -> list[int]:
    """Lengths with pieces left that fill ``room`` best, largest first.

    ``sums`` bounds the waste from below: no filling reaches a total that it
    lacks. Longer pieces are tried first and later ones are never longer, so
    a filling that only splits a piece of another one is not visited before
    it and, wasting no less, never replaces it. A step takes a length as often
    as it will be used, so the search is never deeper than there are lengths.
    """
    lengths = np.flatnonzero(left[:room + 1])[::-1].tolist()
    best: list[tuple[int, int]] = []
    free = room
    for length in lengths:  # best fit
        if not free:
            break
        times = min(free // length, int(left[length]))
        best.append((length, times))
        free -= length * times
    found, nodes = room - free, 0
    goal = (sums & (1 << room + 1) - 1).bit_length() - 1
    if found < goal:
        goal = min(goal, int(np.arange(room + 1) @ left[:room + 1]))  # all that is left

    def steps(total: int, start: int) -> Iterator[tuple[int, int, int]]:
        """Next ``(place in lengths, times, total)`` that may lead past ``found``."""
        for i in range(start, len(lengths)):
            length = lengths[i]
            for times in range(min((goal - total) // length, int(left[length])), 0, -1):
                reached = total + length * times
                if reached + (sums & (1 << goal - reached + 1) - 1).bit_length() - 1 > found:
                    yield i, times, reached

    chosen: list[tuple[int, int]] = []
    open_steps = [steps(0, 0)]
    while open_steps and found < goal and nodes < NODES:
        step = next(open_steps[-1], None)
        if step is None:
            open_steps.pop()
            del chosen[-1:]
            continue
        i, times, total = step
        nodes += 1
        chosen.append((lengths[i], times))
        open_steps.append(steps(total, i + 1))
        if total > found:
            best, found = chosen.copy(), total
    return [length for length, times in best for _ in range(times)]


def fillings(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """``(times, lengths)`` of sequences that hold every piece once."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram.items():
        left[length] = n
    packed, sums, kinds = [], 0, -1
    for largest in range(capacity, 0, -1):
        while left[largest]:
            left[largest] -= 1
            now = np.flatnonzero(left)
            if kinds < 0 or len(now) < 0.9 * kinds:  # sums of more lengths still bound those of fewer
                sums, kinds = sums_within(now.tolist(), capacity), len(now)
            chosen = best_filling(left, capacity - largest, sums)
            left[largest] += 1
            each = Counter([largest, *chosen])
            times = min(int(left[length]) // n for length, n in each.items())
            for length, n in each.items():
                left[length] -= n * times
            packed.append((times, [largest, *chosen]))
    return packed


def places(packed: list[tuple[int, list[int]]]) -> dict[str, np.ndarray]:
    """Where pieces go, by length and number among pieces of that length.

    Entry ``i`` takes the numbers from ``first[i]`` on to the sequences from
    ``sequence[i]`` on, at ``offset[i]``; ``key`` orders entries by length,
    then number.
    """
    taken: Counter = Counter()
    rows, sequence = [], 0
    for times, lengths in packed:
        offset = 0
        for length in lengths:
            rows.append((place_key(length, taken[length]), taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return dict(zip(("key", "first", "sequence", "offset"), table.T.copy()))


def place_key(length, number):
    return (length << 48) + number


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenised documents cut into pieces of at most ``capacity`` tokens.

    ``nth`` numbers a task's pieces of equal length; with ``task`` it lets
    all pieces of a length be numbered without bringing them together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, task, seen = load(tokenizer), TaskContext.get().partitionId(), Counter()
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows, cut = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                tokens = ids.of_text(text or "") + end
                for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append(row)
                    cut.append((piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            names = ["piece", "start", "length", "ids_crc32", "task", "nth"]
            columns = np.array(cut, dtype=np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])], ["doc_id", *names])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task long, nth long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    A document is its text's ids and an end id (so a null or empty text is
    one token); only documents longer than ``capacity`` are cut. Rows that
    repeat an id are packed one by one. ``tokenizer`` is the path of the
    vocabulary file on every machine.
    """
    cut = materialize(pieces(docs, tokenizer, capacity), "pieces")
    by_task = materialize(cut.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "lengths")
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(places(fillings(histogram, capacity)))
    before = (Window.partitionBy("length").orderBy("task")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    numbered = cut.join(earlier, ["length", "task"]).withColumn("number", F.col("earlier") + F.col("nth"))

    @F.arrow_udf("sequence_id long, offset long")
    def find(length: pa.Array, number: pa.Array) -> pa.Array:
        table, number = shared.value, number.to_numpy(zero_copy_only=False)
        at = np.searchsorted(table["key"], place_key(length.to_numpy(zero_copy_only=False), number), "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(table["sequence"][at] + number - table["first"][at]), pa.array(table["offset"][at])],
            ["sequence_id", "offset"])

    return (numbered.withColumn("place", find("length", "number"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
