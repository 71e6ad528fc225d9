"""Hard negatives against a plain search over all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from workledger.llm import negatives

ROW = "vec_id long, label int, embedding array<double>"


@pytest.mark.parametrize("size, top", [(3, 10), (64, 256), (200, 10 ** 4), (65, 2 * 10 ** 8)])
def test_scores_from_residues_are_exact(size, top):
    pick = np.random.default_rng(size)
    a, b = pick.integers(-top, top + 1, (7, size)), pick.integers(-top, top + 1, (9, size))
    a[0] = b[0] = top
    b[1] = -top
    primes = negatives.enough(float(size) * top * top)
    found = negatives.inner_products(negatives.residues(a, primes), negatives.residues(b, primes), primes)
    assert found.tolist() == [[sum(x * y for x, y in zip(p, q)) for q in b.tolist()] for p in a.tolist()]


def plain(rows, anchor, positives=5, negatives_=5):
    """All results by sorting all rows for each anchor; ``rows`` are whole numbers."""
    out = []
    for own, label, v in rows:
        if own % anchor:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label)
                        for i, other, w in rows if i != own and len(w) == len(v))
        for s, positive, _ in [r for r in scored if r[2]][:positives]:
            fit = [r for r in scored if not r[2] and 80 * -s <= 100 * -r[0] <= 100 * -s][:negatives_]
            out += [(own, positive, k, i, -s, -t) for k, (t, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [2 ** 22, 40])
def test_negatives_match_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_VALUES", block)
    pick = np.random.default_rng(3)
    whole = pick.integers(-3, 5, (400, 6))
    whole[50:90] = whole[0]  # many ties
    rows = [(i, int(pick.integers(0, 4)), v.tolist()) for i, v in enumerate(whole)]
    rows += [(1000 + i, i % 2, [1, i]) for i in range(9)]
    given = [(i, label, [x / 256 + 0.001 for x in v]) for i, label, v in rows]
    odd = [(2000, None, [1.0] * 6), (2100, 1, None), (2200, 1, [None] + [1.0] * 5), (2300, 1, [float("inf")] * 6),
           (None, 1, [1.0] * 6), (2400, 1, []), given[0]]
    table = spark.createDataFrame(given + odd, ROW).withColumns({"score": F.lit("x"), "size": F.lit(1), "rank": F.lit(2)})
    got = negatives.hard_negatives(table.repartition(5), F.col("vec_id") % 20 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 20)


def test_no_rows_or_no_anchors(spark):
    table = spark.createDataFrame([(1, 1, [1.0]), (2, 1, [1.0])], ROW)
    for none in (table.filter("false"), table):
        assert negatives.hard_negatives(none, F.col("vec_id") > 5).count() == 0
    assert negatives.hard_negatives(table, F.lit(True)).count() == 0
