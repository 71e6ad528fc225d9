"""Spelling variants: rare words that are one edit from a frequent one.

Letters are reduced to a few symbols first. Words one edit apart are at most
one edit apart when reduced, and over so few symbols all strings one edit from
a reduced word can be listed. Joining these lists with the reduced vocabulary
finds every pair; the original words then tell which pairs are real.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.llm.rows import raw_bytes
from workledger.session import materialize

LETTERS = string.ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))
SYMBOLS = "01234567"
REDUCED = "".join(SYMBOLS[crc32(c.encode()) % len(SYMBOLS)] for c in LETTERS)
"""The symbol of each letter."""


def words(docs: DataFrame, shortest: int = 6) -> DataFrame:
    """``doc_id, word, n``: how often each word of at least ``shortest``
    letters stands in each document. Words are runs of Latin letters, those
    with accents (U+00C0 to U+00FF) included; only A-Z are lower-cased. A null
    text has no words; rows that share an id are counted one by one."""
    run = re.compile(rf"[a-z\u00c0-\u00ff]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(run.findall((text or b"").lower().decode())) for text in raw_bytes(batch.column("text"))]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array([w for f in found for w in f], pa.string()),
                 pa.array([n for f in found for n in f.values()], pa.int64())], ["doc_id", "word", "n"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, word string, n long")


def neighbourhood(reduced: str) -> set[str]:
    """All strings at most one edit from a reduced word, itself included."""
    cuts = [(reduced[:i], reduced[i:]) for i in range(len(reduced) + 1)]
    return ({a + b[1:] for a, b in cuts} | {a + s + b[1:] for a, b in cuts for s in SYMBOLS}
            | {a + s + b for a, b in cuts for s in SYMBOLS})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs, in both directions, of words that
    differ by one letter inserted, deleted or replaced. Each pair of reduced
    words is found from the later one."""

    @F.arrow_udf("array<string>")
    def earlier(reduced: pa.Array) -> pa.Array:
        return pa.array([[x for x in neighbourhood(r) if x <= r] for r in reduced.to_pylist()], pa.list_(pa.string()))

    words = vocabulary.select("word", "n", F.translate("word", LETTERS, REDUCED).alias("reduced"))
    reduced = words.select("reduced").distinct()
    tasks = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The planner takes the lists for as short as the vocabulary, hence the hints.
    listed = (reduced.repartition(tasks)
              .select(F.col("reduced").alias("a"), F.explode(earlier("reduced")).alias("b")).hint("merge"))
    pairs = listed.join(reduced, F.col("b") == F.col("reduced"), "left_semi").hint("merge")
    left, right = (words.select(F.col("reduced").alias(side), F.struct("word", "n").alias(f"{side}_word")) for side in "ab")
    real = (pairs.join(left, "a").hint("merge").join(right, "b")
            .filter(F.levenshtein("a_word.word", "b_word.word", 1) == 1))
    there, back = (F.struct(F.col(f"{x}_word").alias("x"), F.col(f"{y}_word").alias("y")) for x, y in ("ab", "ba"))
    both = F.when(F.col("a") == F.col("b"), F.array(there)).otherwise(F.array(there, back))
    return real.select(F.explode(both).alias("pair")).select(
        "pair.x.word", F.col("pair.y.word").alias("near"), F.col("pair.y.n").alias("near_n"))


def roots(links: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each ``word`` ends. Forms
    are ever more frequent, so no chain is a circle. Every round doubles the
    way that is covered."""
    reach = materialize(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reach.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = materialize(reach.join(onward, "root", "left"), "roots")
        reach = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.filter("next IS NOT NULL").isEmpty():
            return reach


def group_spellings(counted: DataFrame, shortest: int = 6, fewest: int = 5, ratio: int = 5) -> DataFrame:
    """Each word with the form it is a variant of.

    ``counted`` has ``word`` and ``n``, in any number of rows for a word, as
    from ``words``. Words of at least ``shortest`` letters that occur at least
    ``fewest`` times take part. Returns ``word``; ``form``, its most frequent
    near word (ties: the first in code-point order) if that occurs at least
    ``ratio`` times as often, else null; ``root``, the last of the forms that
    follow, or the word itself; ``n``; ``n_near``, how many words are near;
    ``form_n``. Without words there are no rows.
    """
    vocabulary = materialize(
        counted.filter(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
        .filter(F.col("n") >= fewest), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    variant = -F.col("best.less") >= ratio * F.col("n")
    formed = materialize(vocabulary.join(near, "word", "left").select(
        "word", F.when(variant, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(variant, -F.col("best.less")).alias("form_n")), "forms")
    ends = roots(formed.filter("form IS NOT NULL"))
    return formed.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
