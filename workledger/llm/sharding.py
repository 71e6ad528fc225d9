"""Stable placement of documents in shards through a lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table, and shards take turns claiming their next free slot. Shards end up
with equal numbers of slots, and adding or removing one moves few slots
between the others. The table's size is fixed, so it is broadcast and a
document is placed by one lookup of its key's hash.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm.rows import unused

SLOTS = 65_537


def slot_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of its shard; ``slots`` must be prime."""
    if not 0 < len(shards) <= slots or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct and no more than the slots")
    at = [xxhash.xxh64_intdigest(s, 1) % slots for s in shards]
    skip = [xxhash.xxh64_intdigest(s, 2) % (slots - 1) + 1 for s in shards]
    table, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % slots
            table[at[shard]] = shard
            free -= 1
            if not free:
                return table


def slots_frame(spark: SparkSession, shards: list[str]) -> DataFrame:
    table = ",".join(map(str, slot_table(shards)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    return (spark.range(1).select(F.posexplode(F.split(F.lit(table), ",")).alias("slot", "index"))
            .select("slot", F.element_at(names, F.col("index").cast("int") + 1).alias("shard")))


def place(docs: DataFrame, shards: list[str]) -> DataFrame:
    """``docs`` with the name of each row's ``shard``.

    The place depends on ``doc_id`` alone (rows that repeat an id share a
    shard), or on the text where the id is missing. An existing ``shard``
    column is replaced; no row moves between tasks. An empty table gives an
    empty result.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.col("text"), F.lit(""))
    slot = unused(docs, "_slot")
    return (docs.drop("shard").withColumn(slot, F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int"))
            .join(F.broadcast(slots_frame(docs.sparkSession, shards).withColumnRenamed("slot", slot)), slot)
            .drop(slot))


def write_shards(docs: DataFrame, shards: list[str], path: str) -> None:
    """Write ``docs`` as Parquet, one folder per shard."""
    place(docs, shards).repartition("shard").write.partitionBy("shard").parquet(path)
