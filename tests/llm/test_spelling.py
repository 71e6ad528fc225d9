"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from workledger.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1:] or (len(a) == len(b) and a[at + 1:] == b[at + 1:])


def plain(counts, shortest=6, fewest=5, ratio=5):
    kept = {w: n for w, n in counts.items() if len(w) >= shortest and n >= fewest}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        form[w] = best if best and kept[best] >= ratio * kept[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, str(form[w]), root(w), n, len(near[w]), kept.get(form[w], 0)) for w, n in kept.items())


def test_variants_match_all_pairs(spark):
    pick = random.Random(4)
    counts = Counter()
    for _ in range(60):
        word = "".join(pick.choices("abcéÿz", k=pick.randint(5, 9)))
        n = pick.choice([5, 40, 700, 20_000])
        counts[word] += n
        for _ in range(6):  # misspelt now and then, and those again
            at, letter = pick.randrange(len(word) + 1), pick.choice(["", "a", "à"])
            word = word[:at] + letter + word[at + pick.randint(0, 1):]
            n = max(1, n // pick.choice([2, 6]))
            counts[word] += n
    rows = [(w, n - n // 2) for w, n in counts.items()] + [(w, n // 2) for w, n in counts.items()]
    got = spelling.group_spellings(spark.createDataFrame(rows, "word string, n long").repartition(3))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = [(r.word, str(r.form), r.root, r.n, r.n_near, r.form_n or 0) for r in got.collect()]
    expected = plain(counts)
    assert any(r[1] != "None" and r[1] != r[2] for r in expected)  # some chains
    assert sorted(got) == expected


def test_words_of_documents(spark):
    texts = ["Naïve ÉCLAIRS eclairs, eclairs; x_eclairs", None, "", "short", "日本eclairs\u0100eclairs×eclairs " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("n", F.lit("x"))
    expected = Counter()
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        expected.update((i, w) for w in re.findall("[a-z\u00c0-\u00ff]+", lower) if len(w) >= 6)
    assert {(r.doc_id, r.word): r.n for r in spelling.words(docs).collect()} == expected
    assert spelling.group_spellings(spelling.words(docs.filter("false"))).count() == 0
