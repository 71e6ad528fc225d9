"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with more underscores in front if ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def raw_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, without decoding them."""
    return column.cast(pa.large_binary()).to_pylist()


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Numeric columns of key-sorted batches, cut only where the key changes.

    Every yielded block holds all rows of each key in it, so memory is
    bounded by one batch plus one key's rows.
    """
    held: dict[str, np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
        held = new if held is None else {n: np.concatenate([held[n], new[n]]) for n in new}
        starts = np.flatnonzero(changes(held, keys))
        cut = int(starts[-1])
        if cut:
            yield {n: v[:cut] for n, v in held.items()}
            held = {n: v[cut:] for n, v in held.items()}
    if held is not None:
        yield held


def changes(block: dict[str, np.ndarray], keys: list[str]) -> np.ndarray:
    """True at each row that starts a new key."""
    new = np.zeros(len(block[keys[0]]), dtype=bool)
    new[0] = True
    for key in keys:
        new[1:] |= block[key][1:] != block[key][:-1]
    return new


def retain(docs: DataFrame, marks: DataFrame, tag: str,
           add_tag: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``marks`` rejects, columns unchanged.

    ``marks`` (a stored table) has ``doc_id``, ``kept`` and ``tag`` per row.
    Where ids are unique the id alone decides. Rows that share an id, or have
    none, are told apart by ``tag``, which ``add_tag`` computes anew for just
    those rows; of rows equal in id and tag one stays.
    """
    own = unused(docs, "_id")
    same_id = F.col("doc_id").eqNullSafe(F.col(own))
    per_id = marks.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n"),
                                         F.bool_or("kept").alias("_kept"))
    leave = per_id.filter("_n > 1 OR NOT _kept").select(F.col("doc_id").alias(own))
    staying = docs.join(leave, same_id, "left_anti")
    shared = per_id.filter("_n > 1").select(F.col("doc_id").alias(own))
    if shared.isEmpty():
        return staying
    chosen = marks.filter("kept").select(F.col("doc_id").alias("_id"), F.col(tag).alias("_tag"))
    whole = docs.join(shared, same_id, "left_semi").select(F.struct("*").alias("_row"), "doc_id", "text")
    several = add_tag(whole)
    several = (several.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id"))
                            & F.col(tag).eqNullSafe(F.col("_tag")), "left_semi")
               .dropDuplicates(["doc_id", tag]))
    return staying.unionByName(several.select("_row.*"))
