"""Exact duplicate removal by merging sorted runs of digests.

Every scan task yields one run of digests. Runs merge in rounds, sixteen into
one, and each round keeps, per digest, the smallest id and the number of
copies. A text shared by a third of the corpus thus reaches each next round
as one row per run, never as all its copies. All steps are built-in
expressions; documents' texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.llm.rows import retain
from workledger.session import materialize

FAN_IN_BITS = 4


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space.

    The pattern leaves single spaces alone, as replacing them changes nothing.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")),
                            r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def with_digest(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_sha256", F.sha2(normalised(F.col("text")), 256))


def exact_copies(docs: DataFrame, rounds: int = 2) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are
    equal when identical after ``normalised``; null counts as empty. The
    smallest ``doc_id`` stays (a missing id only if the group has no other);
    of rows that repeat that id, exactly one is ``kept``. Other columns are
    ignored and an empty table gives an empty result.

    ``rounds`` merges of sixteen runs come before the last merge, which takes
    all that is left.
    """
    digests = materialize(
        docs.select("doc_id", normalised(F.col("text")).alias("_text"))
        .select("doc_id", F.unhex(F.sha2("_text", 256)).alias("digest"),
                F.length("_text").alias("chars"),
                F.monotonically_increasing_id().alias("row"),
                F.spark_partition_id().alias("run")), "digests")
    # Equal digests count as equal texts only where the lengths agree too.
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    merged = digests.select("digest", "chars", "run", first.alias("first"), F.lit(1).alias("copies"))
    for _ in range(rounds):
        merged = (merged.withColumn("run", F.shiftright("run", FAN_IN_BITS))
                  .groupBy("run", "digest", "chars")
                  .agg(F.min("first").alias("first"), F.sum("copies").alias("copies")))
    merged = merged.groupBy("digest", "chars").agg(F.min("first").alias("first"),
                                                   F.sum("copies").alias("copies"))
    groups = materialize(merged.filter("copies > 1"), "copies")
    return (digests.join(groups, ["digest", "chars"], "left")
            .select("doc_id",
                    F.when(F.col("copies").isNull(), F.col("doc_id"))
                    .otherwise(F.col("first.doc_id")).alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    marks = materialize(exact_copies(docs).select("doc_id", "kept", "text_sha256"), "kept")
    return retain(docs, marks, "text_sha256", with_digest)
