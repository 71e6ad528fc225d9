"""Removal of word passages that an earlier document has already.

A window is ``WINDOW`` consecutive words. Its minimiser is the smallest hash
among its word triples, so equal windows have equal minimisers. Consecutive
windows of a document that share one travel together, as one packed string,
to the bucket of that minimiser. A task sends its strings for one bucket as
one compressed block of rows. There they are sorted by minimiser and document,
and a window met before in a smaller document is a repeat. Strings are
compared whole; hashes only choose the bucket.

Before anything travels, each task settles repeats among its own documents:
only the smallest document of a string goes on. A passage that a third of
the corpus shares thus reaches its task once per block of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.llm.rows import raw_bytes

WINDOW = 13
TRIPLE = 3
BLOCK_BYTES = 6_000_000
"""Text whose packed strings a task compares at a time."""

RUNS = pa.schema([("minimiser", pa.int32()), ("doc_id", pa.int64()), ("text_hash", pa.int64()),
                  ("first", pa.int32()), ("windows", pa.int32()), ("packed", pa.binary())])
RUNS_SQL = "minimiser int, doc_id long, text_hash long, first int, windows int, packed binary"


def minimisers(words: list[bytes]) -> np.ndarray:
    """The minimiser of each window of a text with at least ``WINDOW`` words."""
    c = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    h = c[:-2] * np.uint64(0x9E3779B97F4A7C15) + c[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + c[2:]
    h = (h ^ h >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    span, low = 1, h
    while span * 2 <= WINDOW - TRIPLE + 1:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    rest = WINDOW - TRIPLE + 1 - span
    low = np.minimum(low[:-rest], low[rest:]) if rest else low
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def runs(text: bytes | None) -> Iterator[tuple[int, int, int, bytes]]:
    """Minimiser, first window, number of windows and packed words of each
    run of consecutive windows that share a minimiser."""
    words = (text or b"").split()
    if len(words) < WINDOW:
        return
    low = minimisers(words)
    starts = [0, *(np.flatnonzero(low[1:] != low[:-1]) + 1).tolist()]
    for key, start, end in zip(low[starts].tolist(), starts, [*starts[1:], len(low)]):
        yield key, start, end - start, b" ".join(words[start:end + WINDOW - 1])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Documents in blocks of bounded size, each sorted by id."""
    block, held = [], 0
    for batch in batches:
        for row in zip(batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist(),
                       raw_bytes(batch.column("text"))):
            block.append(row)
            held += len(row[2])
            if held >= BLOCK_BYTES:
                yield sorted(block)
                block, held = [], 0
    yield sorted(block)


def _block_runs(block: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    """Runs that must be compared; those of known repeats come without their words."""
    smallest: dict[bytes, int] = {}
    rows: tuple[list, ...] = ([], [], [], [], [], [])
    for doc_id, text_hash, text in block:
        for key, start, count, packed in runs(text):
            repeated = smallest.setdefault(packed, doc_id) < doc_id
            for into, value in zip(rows, (key, doc_id, text_hash, start, count, None if repeated else packed)):
                into.append(value)
    return pa.RecordBatch.from_arrays([pa.array(r, f.type) for r, f in zip(rows, RUNS)], schema=RUNS)


def _cut(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The runs of each block of documents, compressed per bucket."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
    for cut in map(_block_runs, _blocks(batches)):
        bucket = cut.column("minimiser").to_numpy() % buckets
        order = np.argsort(bucket, kind="stable")
        used, starts = np.unique(bucket[order], return_index=True)
        for number, members in zip(used.tolist(), np.split(order, starts[1:])):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, RUNS, options=options) as stream:
                stream.write_batch(cut.take(pa.array(members)))
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([sink.getvalue().to_pybytes()])],
                                             ["bucket", "block"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column("block"):
            yield from pa.ipc.open_stream(block.as_buffer())


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated windows, from runs sorted by minimiser and id."""
    current, seen = None, {}
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        keys = batch.column("minimiser").to_numpy()
        known = batch.column("packed").is_null().to_numpy(zero_copy_only=False)
        # A minimiser that comes once repeats nothing; the batch's ends may go on.
        alone = np.ones(n, dtype=bool)
        alone[1:] &= keys[1:] != keys[:-1]
        alone[:-1] &= keys[1:] != keys[:-1]
        alone[[0, -1]] = False
        look = np.flatnonzero(~alone & ~known)
        ids, packed = batch.column("doc_id").to_numpy(), batch.column("packed").take(pa.array(look)).to_pylist()
        at, first, count = [], [], []
        for row, key, doc_id, words in zip(look.tolist(), keys[look].tolist(), ids[look].tolist(), packed):
            if key != current:
                current, seen = key, {}
            words = words.split(b" ")
            for i in range(len(words) - WINDOW + 1):
                if seen.setdefault(b" ".join(words[i:i + WINDOW]), doc_id) < doc_id:
                    if at and at[-1] == row and first[-1] + count[-1] == i:
                        count[-1] += 1
                    else:
                        at.append(row)
                        first.append(i)
                        count.append(1)
        rows = np.array([*np.flatnonzero(known).tolist(), *at], dtype=np.int64)
        starts = batch.column("first").to_numpy()[rows].astype(np.int32)
        starts[known.sum():] += np.array(first, dtype=np.int32)
        windows = np.concatenate([batch.column("windows").to_numpy()[known], np.array(count, dtype=np.int32)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[rows]), pa.array(batch.column("text_hash").to_numpy()[rows]), pa.array(starts),
             pa.array(windows.astype(np.int32))], ["doc_id", "text_hash", "first", "windows"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, first, windows``: ranges of windows whose words
    also stand in a document with a smaller id."""
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = (docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
           .select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
           .mapInArrow(lambda batches: _cut(batches, buckets), "bucket int, block binary"))
    return (cut.repartitionById(buckets, "bucket").mapInArrow(_unpack, RUNS_SQL).sortWithinPartitions("minimiser", "doc_id")
            .mapInArrow(_compare, "doc_id long, text_hash long, first int, windows int"))


def _without(text: pa.Array, ranges: pa.Array) -> pa.Array:
    n_words, n_removed, kept = [], [], []
    for body, cuts in zip(raw_bytes(text), ranges.to_pylist()):
        words = (body or b"").split()
        if cuts:
            stay = np.ones(len(words), dtype=bool)
            for cut in cuts:
                stay[cut["first"]:cut["first"] + cut["windows"] + WINDOW - 1] = False
            left = list(compress(words, stay.tolist()))
        else:
            left = words
        n_words.append(len(words))
        n_removed.append(len(words) - len(left))
        kept.append(b" ".join(left))
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
        ["n_words", "n_removed", "kept"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept``.

    ``kept`` has the words that no repeated window covers, joined by one
    space. Windows are judged on the input, so a passage stays in the document
    with the smallest id. A null text has no words. Rows without an id are
    returned whole and compared with nothing; rows that share an id are not
    compared with each other.
    """
    ranges = (repeated_windows(docs).groupBy("doc_id", "text_hash")
              .agg(F.collect_list(F.struct("first", "windows")).alias("ranges"))
              .withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}))
    without = F.arrow_udf(_without, "n_words long, n_removed long, kept string")
    whole = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return (whole.join(ranges, (F.col("doc_id") == F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .withColumn("_left", without("text", "ranges"))
            .select("doc_id", "_left.n_words", "_left.n_removed", "_left.kept"))
