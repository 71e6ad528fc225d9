"""Mixing, sharding, packing and nearest vectors."""

import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from workledger.llm import mixing, packing, sharding, topk

DOCS = "doc_id long, text string, source string, copy string, shard int"


def sources(spark, sizes):
    rows = [(i, f"t{i}", source, "x", 0) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame(rows, DOCS)


def test_poisson_steps(spark):
    for mean in (0.0, 0.3, 2.0, 16.0):
        got = spark.range(1).select(mixing.poisson_steps(F.lit(mean)).alias("p")).first()["p"]
        terms = [math.exp(-mean) * mean ** k / math.factorial(k) for k in range(len(got))]
        assert np.allclose(got, np.cumsum(terms))


def test_mix_meets_weights(spark):
    docs = sources(spark, {"a": 6000, "b": 300, None: 700})
    mixed = mixing.mix_sources(docs, mixing.source_rates(docs, {"a": 1, "b": 1}))
    assert mixed.columns == ["doc_id", "text", "source", "shard", "copy"]
    n = Counter({r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()})
    assert set(n) == {"a", "b"} and all(abs(n[s] - 3500) < 250 for s in n)
    again = mixing.mix_sources(docs.repartition(7), mixing.source_rates(docs, {"a": 1, "b": 1}))
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()


def test_mix_by_size_keeps_null_sources(spark):
    docs = sources(spark, {"a": 4000, None: 1000})
    rates = {r["source"]: r["rate"] for r in mixing.source_rates(docs, exponent=0.5).collect()}
    assert rates["a"] * 4000 == pytest.approx(rates[None] * 2000)
    assert rates["a"] * 4000 + rates[None] * 1000 == pytest.approx(5000)
    none = docs.filter("false")
    assert mixing.mix_sources(none, mixing.source_rates(none)).count() == 0


def test_slots_are_equal_and_stable():
    names = [f"s{i}" for i in range(20)]
    table, fewer = sharding.slot_table(names, 10_007), sharding.slot_table(names[:-1], 10_007)
    sizes = Counter(table).values()
    assert max(sizes) - min(sizes) <= 1
    moved = sum(a != b for a, b in zip(table, fewer) if a != 19)
    assert moved < 0.1 * len(table)


def test_place_depends_on_the_id_alone(spark):
    docs = sources(spark, {"a": 3000})
    odd = spark.createDataFrame([(5, "other", None, None, None), (None, None, None, None, None), (None, "t", "", "", 1)], DOCS)
    placed = sharding.place(docs.unionByName(odd), ["x", "y", "z"]).collect()
    assert len(placed) == 3003
    assert len({r["shard"] for r in placed if r["doc_id"] == 5}) == 1
    assert all(abs(n - 1000) < 150 for n in Counter(r["shard"] for r in placed).values())
    assert sharding.place(docs.filter("false"), ["x"]).count() == 0


def fewest(lengths, capacity):
    """A bound that no packing goes below: pieces over half a sequence need
    one each, and smaller ones from ``k`` on fit only beside those that leave
    room for ``k``."""
    bounds = []
    for k in range(1, capacity // 2 + 1):
        large = [x for x in lengths if 2 * x > capacity]
        room = sum(capacity - x for x in large if x <= capacity - k)
        small = sum(x for x in lengths if k <= x and 2 * x <= capacity)
        bounds.append(len(large) + max(0, -(-(small - room) // capacity)))
    return max(bounds)


@pytest.mark.parametrize("seed", range(30))
def test_fillings_hold_every_piece_in_few_sequences(seed):
    pick = random.Random(seed)
    lengths = [pick.randint(1, 20) for _ in range(pick.randint(1, 40))]
    packed = packing.fillings(Counter(lengths), 20)
    assert Counter(x for times, filling in packed for x in filling * times) == Counter(lengths)
    assert all(sum(filling) <= 20 for _, filling in packed)
    assert sum(times for times, _ in packed) <= fewest(lengths, 20) + 1


def test_best_filling_is_the_fullest():
    pick = random.Random(3)
    for _ in range(60):
        left = np.zeros(31, dtype=np.int64)
        for x in (pick.randint(2, 30) for _ in range(6)):
            left[x] += 1
        some = np.flatnonzero(left).tolist()
        fullest = max(sum(c) for k in range(6) for c in combinations_with_replacement(some, k)
                      if sum(c) <= 30 and all(n <= left[x] for x, n in Counter(c).items()))
        assert sum(packing.best_filling(left, 30, packing.sums_within(some, 30))) == fullest


@pytest.mark.parametrize("histogram, sequences", [
    ({1: 1700}, 1), ({1: 4096 * 3 + 1700, 4096: 2}, 6), ({2: 1500, 3: 1}, 1), ({2: 5000, 4095: 1}, 4)])
def test_thousands_of_short_pieces_share_a_sequence(histogram, sequences):
    packed = packing.fillings(histogram)
    assert sum((Counter({x: n * times for x, n in Counter(filling).items()}) for times, filling in packed),
               Counter()) == histogram
    assert all(sum(filling) <= 4096 for _, filling in packed)
    assert sum(times for times, _ in packed) == sequences


def test_packed_pieces_are_the_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pick = random.Random(8)
    words = ["Hello,", "world.", "naïve", "don't", "x_1", "日本", "12.5", " ", "<|end|>", "ÀB", "ok...", "\U0001f600", "a\tb"]
    texts = [" ".join(pick.choices(words, k=pick.choice([0, 1, 5, 60, 400]))) for _ in range(80)] + [None, "", "\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("piece", F.lit("x"))
    got = packing.pack(docs.repartition(5), path, 256).toPandas()
    tokenizer, expected = Tokenizer.from_file(path), []
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected += [(i, k, at, len(ids[at:at + 256]), zlib.crc32(ids[at:at + 256].tobytes()))
                     for k, at in enumerate(range(0, len(ids), 256))]
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert sorted(map(tuple, got[columns].to_numpy().tolist())) == expected
    got = got.sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id")["length"].cumsum()
    assert (ends - got["length"] == got["offset"]).all() and ends.max() <= 256
    assert got["sequence_id"].nunique() <= fewest(got["length"].tolist(), 256) + 1
    assert packing.pack(docs.filter("false"), path).count() == 0


@pytest.mark.parametrize("shard_rows, block_rows", [(10_000, 10_000), (300, 7)])
def test_top_products_match_all_products(spark, shard_rows, block_rows):
    pick = np.random.default_rng(5)
    vectors = pick.integers(-3, 4, (1500, 6)) / 4 + pick.choice([0, 0.0003], (1500, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [1.0, None] * 3), (5200, [float("nan")] * 6), (5300, [float("inf")] * 6), (None, [9.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    whole = np.floor(vectors * 1024).astype(int)
    expected = []
    for i in range(0, 1500, 50):
        score = whole @ whole[i]
        order = [j for j in np.lexsort((np.arange(1500), -score)).tolist() if j != i][:10]
        expected += [(i, k + 1, j, int(score[j])) for k, j in enumerate(order)]
    got = topk.top_products(table, F.col("vec_id") % 50 == 0, 10, shard_rows, block_rows)
    assert sorted(map(tuple, got.select("query_id", "rank", "vec_id", "score").collect())) == expected


def test_top_products_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (2, [2.0]), (3, [1.0, 1.0]), (4, [])], "vec_id long, embedding array<float>")
    got = topk.top_products(table, F.lit(True))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2, 2 << 20), (2, 1, 1, 2 << 20)]
    assert topk.top_products(table.filter("false"), F.lit(True)).count() == 0
