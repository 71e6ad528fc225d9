"""Language identification with multinomial naive Bayes.

Texts are bags of hashed character bigrams and trigrams. Fitting counts them
on Spark over a bounded sample of labelled rows; the resulting
log-probability matrix (buckets x languages) is broadcast. Texts are scored
in batches: one step gathers the matrix rows of many texts' n-grams and adds
them up by text. A step's size is fixed, so long texts need no more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.llm.rows import unused

BUCKETS = 1 << 15
BLOCK = 1 << 15
"""Characters whose n-grams are hashed, and n-grams scored, in one step."""
UNDETERMINED = "und"


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of a text's character n-grams, in blocks of bounded size."""
    text = f" {text.lower()} "
    for at in range(0, len(text) - 1, BLOCK):
        c = np.frombuffer(text[at:at + BLOCK + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        two = c[:-1] * np.uint32(0x9E3779B1) + c[1:] * np.uint32(0x85EBCA77)
        three = two[:-1] * np.uint32(0xC2B2AE3D) + c[2:] * np.uint32(0x27D4EB2F)
        yield np.concatenate([two[:BLOCK], three]) >> np.uint32(32 - 15)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    log_prob: np.ndarray
    """One row per bucket, one column per language."""

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's likeliest language and its posterior probability;
        ``und`` and 0 for a text that is missing or has no letter."""
        names, sure = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        known = [i for i, text in enumerate(texts) if text and self.languages and any(map(str.isalpha, text))]
        if known:
            scores = self._scores([texts[i] for i in known])
            best = scores.argmax(axis=1)
            sure[known] = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            for i, language in zip(known, best):
                names[i] = self.languages[language]
        return names, sure

    def _scores(self, texts: list[str]) -> np.ndarray:
        scores = np.tile(self.prior, (len(texts), 1))
        held: list[np.ndarray] = []
        of: list[int] = []

        def add() -> None:
            starts = np.cumsum([0, *map(len, held[:-1])])
            np.add.at(scores, of, np.add.reduceat(self.log_prob[np.concatenate(held)], starts))
            held.clear()
            of.clear()

        size = 0
        for i, text in enumerate(texts):
            for grams in ngrams(text):
                held.append(grams)
                of.append(i)
                size += len(grams)
                if size >= BLOCK:
                    add()
                    size = 0
        if held:
            add()
        return scores


def fit(labelled: DataFrame, rows_per_language: int = 5_000, smoothing: float = 0.1) -> LanguageModel:
    """Learn from rows with ``doc_id, text, lang``; null ``lang`` is skipped.

    Of a language with more than ``rows_per_language`` rows, about that many
    are used, chosen by a hash of their id. An empty table gives a model that
    answers ``und`` to everything.
    """
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    seen = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not seen:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0)))
    size = F.create_map(*[F.lit(x) for pair in seen.items() for x in pair])[F.col("lang")]
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = labelled.filter(share * size < rows_per_language).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                into = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for grams in ngrams(text):
                    into += np.bincount(grams, minlength=BUCKETS)
        for lang, n in totals.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used), pa.array(n[used])], ["lang", "bucket", "n"])

    counted = (sample.repartition(16).mapInArrow(count, "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(counted["lang"]))
    n = np.full((BUCKETS, len(languages)), smoothing)
    columns = counted["lang"].map({lang: i for i, lang in enumerate(languages)})
    n[counted["bucket"].to_numpy(np.int64), columns.to_numpy(np.int64)] += counted["n"].to_numpy(np.float64)
    prior = np.log(np.array([seen[lang] for lang in languages], dtype=float))
    return LanguageModel(languages, prior - np.log(sum(seen.values())), np.log(n / n.sum(axis=0)))


def predicted(docs: DataFrame, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of each whole text of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(text: pa.Array) -> pa.Array:
        names, sure = shared.value.predict(text.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure)], ["lang_pred", "score"])

    return predict("text")


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score``, in place of any
    that have these names. Only ``text`` is looked at."""
    found = unused(docs, "_language")
    return (docs.withColumn(found, predicted(docs, model))
            .withColumns({name: F.col(found)[name] for name in ("lang_pred", "score")}).drop(found))


def drop_undetermined(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the texts that no language can be told of: missing
    ones and those without a letter.

    Which language is predicted rejects no document. A model that has learned
    no language answers ``und`` to every text, so then only letters count.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(predicted(docs, model)["lang_pred"] != UNDETERMINED)
