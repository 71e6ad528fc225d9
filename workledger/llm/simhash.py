"""Near-duplicate groups by SimHash fingerprints.

Fingerprints of 64 bits are eight positional bytes. Two that differ in at
most two bits differ in at most two bytes, so they share at least six. The
inverted index lists each distinct fingerprint under its 28 choices of six
positional bytes: whoever meets in a list has reached that minimum, and a pair
with fewer matches is never formed. The exact bit distance then decides.

A list holds at most 65,536 fingerprints (two free bytes), whatever the size
of the corpus, and yields links that connect it, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.llm.components import components
from workledger.llm.rows import changes, raw_bytes, retain, sorted_runs
from workledger.session import materialize

SEED = 42
BLOCK = 1 << 16
SHORT_LIST = 32
"""Lists up to this length compare their members pair by pair."""


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of a text's word shingles.

    Words are split at ASCII white space after lower-casing A-Z. A bit is set
    if it is set in over half the shingles' hashes. Fewer words than
    ``shingle`` make one shingle; no words (or no text) give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    ones, total = np.zeros(64, dtype=np.int64), max(1, len(words) - shingle + 1)
    for at in range(0, total, BLOCK):
        hashes = np.array([digest(b" ".join(words[i:i + shingle]), SEED)
                           for i in range(at, min(total, at + BLOCK))], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total).view(">i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with the ``fingerprint`` (long) of each whole text."""
    @F.arrow_udf("long")
    def of_text(text: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in raw_bytes(text)], pa.int64())

    return docs.withColumn("fingerprint", of_text("text"))


def _close_pairs(prints: np.ndarray, of: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Close pairs of all short lists at once: each row against the next,
    the one after, and so on while any list is that long."""
    step = 1
    while True:
        same = np.flatnonzero(of[step:] == of[:-step]) if step < len(of) else []
        if not len(same):
            return
        near = same[np.bitwise_count(prints[same + step] ^ prints[same]) <= bits]
        yield prints[near], prints[near + step]
        step += 1


def _close_in_long(prints: np.ndarray, free: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect one long list: each member and the smallest one in
    reach, found by flipping bits of the two free bytes."""
    flips = [0] + [sum(1 << b for b in c) for n in range(1, bits + 1)
                   for c in combinations([b for b in range(64) if free >> b & 1], n)]
    label = np.arange(len(prints))
    while True:
        old = label.copy()
        for flip in flips[1:]:
            there = np.searchsorted(prints, other := prints ^ np.uint64(flip))
            there[there == len(prints)] = 0
            hit = prints[there] == other
            np.minimum.at(label, np.flatnonzero(hit), label[there[hit]])
        label = label[label]
        if (label == old).all():
            return prints, prints[label]


def close_fingerprints(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all ``fingerprint`` values of ``prints``
    (distinct) that differ in at most ``bits`` (0 to 2) bits."""
    if not 0 <= bits <= 2:
        raise ValueError("six shared bytes are guaranteed for at most 2 differing bits")
    free = [(0xFF << 8 * i) | (0xFF << 8 * j) for i, j in combinations(range(8), 2)]
    signed = [~m if m < 1 << 63 else ~(m - (1 << 64)) for m in free]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in sorted_runs(batches, ["choice", "shared"]):
            new = changes(block, ["choice", "shared"])
            of = np.cumsum(new) - 1
            sizes = np.bincount(of)
            values = block["fingerprint"].astype(np.int64).view(np.uint64)
            short = (sizes[of] > 1) & (sizes[of] <= SHORT_LIST)
            found = list(_close_pairs(values[short], of[short], bits))
            starts = np.flatnonzero(new)
            for k in np.flatnonzero(sizes > SHORT_LIST):
                members = np.sort(values[starts[k]:starts[k] + sizes[k]])
                found.append(_close_in_long(members, free[block["choice"][starts[k]]], bits))
            for a, b in found:
                apart = a != b
                if apart.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a[apart].view(np.int64)), pa.array(b[apart].view(np.int64))], ["a", "b"])

    index = (prints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "shared"))
        .repartition("choice", "shared").sortWithinPartitions("choice", "shared"))
    return index.mapInArrow(run, "a long, b long")


def grouped(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint`` (long) and ``component_id`` of every row."""
    prints = materialize(with_fingerprint(docs.select("doc_id", "text"), shingle)
                         .select("doc_id", "fingerprint"), "prints")
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "firsts")
    roots = materialize(components(close_fingerprints(firsts, bits)), "roots")
    linked = (firsts.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = materialize(
        linked.join(linked.groupBy("root").agg(F.min("first").alias("component_id")), "root")
        .select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_copies(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """One row per document: its fingerprint and its group of near copies.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable over fingerprints at most ``bits`` bits
    apart. Texts that are null or without words share fingerprint 0 and are
    linked like any other; rows without an id take their group's smallest id.
    Other columns are ignored and an empty table gives an empty result.
    """
    return grouped(docs, shingle, bits).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_copies(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with
    the smallest id. Columns are unchanged. Rows that repeat that id, or a
    group without any id, keep one row per fingerprint."""
    marks = materialize(grouped(docs, shingle, bits).select(
        "doc_id", "fingerprint", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")), "kept")
    return retain(docs, marks, "fingerprint", lambda rows: with_fingerprint(rows, shingle))
