"""The corpus operators with production settings, over a folder of tables.

Each function takes ``(spark, tables_dir)`` and returns its operator's whole
result; digests stand in for the texts that some operators produce.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm import (chat, exact, language, licenses, mixing, packing, passages, sharding, simhash,
                            topk, urls)
from workledger.llm.rows import read_table

SHARDS = [f"shard-{i:04d}" for i in range(256)]

URL_RULES = [
    # host, path, verdict
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def held_out() -> Column:
    """A fixed fifth of the documents, chosen by id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def word_tokenizer() -> str:
    """Path of the word-end BPE vocabulary on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simhash.near_copies(read_table(spark, tables_dir, "documents"), shingle=3, bits=2)


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.format_chats(read_table(spark, tables_dir, "conversations"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One epoch in which a source's share follows the root of its size."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix_sources(docs, mixing.source_rates(docs, exponent=0.5))


def placed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sharding.place(read_table(spark, tables_dir, "documents"), SHARDS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for all documents by a model that never saw the held-out
    fifth of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit(docs.filter(~held_out()))
    return language.with_language(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors = read_table(spark, tables_dir, "embeddings")
    return topk.top_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = passages.drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact.exact_copies(read_table(spark, tables_dir, "documents"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return packing.pack(read_table(spark, tables_dir, "documents"), word_tokenizer())


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)
