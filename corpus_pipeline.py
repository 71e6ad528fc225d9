"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents
that the stage before it kept. ``run`` writes every stage's result as Parquet
in the folder named by ``spark.checkpoint.dir`` and gives it to the next one,
so a lost executor never repeats more than the stage it was lost in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workledger.llm import exact, language, mixing, packing, simhash
from workledger.llm.queries import word_tokenizer
from workledger.llm.rows import read_table
from workledger.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told. A prediction of ``und`` (no text,
    or no letter in it) rejects a document; any language keeps it. Where no
    document states its language there is no model, and all with a letter stay."""
    return language.drop_undetermined(docs, language.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle=3, bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that sources meet their target shares, shuffled."""
    return mixing.mix_sources(docs, mixing.source_rates(docs, exponent=0.5), copy=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack(docs, word_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
