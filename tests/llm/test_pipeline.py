"""The stages from documents to packed sequences."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from workledger.llm import sharding


def test_stages_keep_clean_documents(spark, scratch):
    text = "the old mill stands by the river and the road turns there toward the hills number {}".format
    rows = [(i, " ".join(text(chr(97 + i % 26) * (i % 7 + 2) + str(i * k)) for k in range(3, 9)), "en", "web", 1)
            for i in range(60)]
    rows += [(100, rows[0][1].replace(" ", "\n ", 3), "en", "web", 1), (101, None, "en", "web", 1), (102, "...", None, None, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(scratch, "documents.parquet"))
    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert kept.columns == docs.columns and kept.count() == 61
    kept = corpus_pipeline.drop_exact_copies(spark, kept, scratch)
    assert kept.count() == 60
    packed = corpus_pipeline.run(spark, scratch).toPandas()
    assert set(packed["doc_id"]) <= set(range(60))
    assert packed.groupby("sequence_id")["length"].sum().max() <= 4096


def test_columns_of_any_name_pass_through_unchanged(spark, scratch):
    names = ["_id", "_ROW", "_n", "_tag", "_kept", "_source", "_parts", "_steps", "_copies", "_copy", "_place", "copy",
             "_slot", "fingerprint", "text_sha256", "lang_pred", "score", "_language", "kept"]
    text = "a river runs by the old mill at {} and {} where roads turn".format
    rows = [(i // 2, text(i, i * i), "en", "web") for i in range(40)]  # each id twice, with other texts
    rows += [(7, rows[14][1], "en", "web"), (None, "one more text", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({name: F.concat_ws("/", F.lit(name), "doc_id", "text") for name in names})

    def whole(df):
        wrong = [F.col(name) != F.concat_ws("/", F.lit(name), "doc_id", "text") for name in names]
        return df.filter(F.greatest(*wrong)).isEmpty()

    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns and whole(kept) and not kept.isEmpty(), name
    assert corpus_pipeline.drop_exact_copies(spark, docs, scratch).count() == 41
    placed = sharding.place(docs, ["x", "y"])
    assert placed.drop("shard").columns == docs.columns and whole(placed) and placed.count() == 42
