"""Exact copies, near copies and repeated passages against plain versions."""

import hashlib
import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from workledger.llm import exact, passages, simhash
from workledger.llm.components import components

DOCS = "doc_id long, text string, kept string, copies int"
"""Two columns carry names that the operators use themselves."""


def frame(spark, texts):
    """One row per ``(doc_id, text)``."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS).repartition(5)


def made_up_texts(seed, n=60):
    """Random words with copies, edits, shared passages and odd rows."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdefgé", k=pick.randint(1, 7))) for _ in range(400)]
    shared = " ".join(pick.choices(vocabulary, k=30))
    texts = []
    for i in range(n):
        words = pick.choices(vocabulary, k=pick.choice([0, 1, 2, 3, 13, 60, 300]))
        if i % 5 == 1:
            words[len(words) // 2:len(words) // 2] = shared.split()
        texts.append(" ".join(words))
        if i % 4 == 0:
            texts.append(texts[pick.randrange(len(texts))].upper())
        if i % 6 == 0:
            again = texts[pick.randrange(len(texts))].split()
            texts.append("\n ".join(again[:-1] + ["new"]))
    texts += [None, "", " \t\n", " ", "one  two", "one two", "a " * 40_000]
    pick.shuffle(texts)
    return list(enumerate(texts))


def groups(nodes, linked):
    """The smallest member reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def plain_fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(spark):
    texts = made_up_texts(1)
    prints = {i: plain_fingerprint(t) for i, t in texts}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    root = groups(prints, near)
    got = simhash.near_copies(frame(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{p:016x}", root[i]) for i, p in prints.items()}
    kept = simhash.drop_near_copies(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "kept", "copies"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))


@pytest.mark.parametrize("spread", [40, 3000])
def test_links_connect_all_close_fingerprints(spark, spread):
    """Also where one list of the index is long."""
    pick = random.Random(spread)
    prints = sorted({pick.randrange(1 << 16) << 24 | 7 for _ in range(spread)} | {pick.randrange(1 << 63) for _ in range(50)})
    near = [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 2]
    links = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    found = [(r["a"], r["b"]) for r in links.collect()]
    assert groups(prints, found) == groups(prints, near)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 999), (999, 1000), (5, 5)]
    got = components(spark.createDataFrame(links, "a long, b long"))
    assert {(r["node"], r["root"]) for r in got.collect()} == (
        {(i, 0) for i in range(201)} | {(999, 999), (1000, 999)})


def test_exact_copies_match_a_plain_grouping(spark):
    texts = made_up_texts(2)
    same = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts}
    members = {}
    for i, t in sorted(same.items()):
        members.setdefault(t, []).append(i)
    got = {r["doc_id"]: r for r in exact.exact_copies(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, t in same.items():
        first, size = members[t][0], len(members[t])
        assert got[i][1:] == (first, size, i == first, hashlib.sha256(t.encode()).hexdigest())
    kept = exact.drop_exact_copies(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "kept", "copies"]
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(m[0] for m in members.values())


@pytest.mark.parametrize("drop", [exact.drop_exact_copies, simhash.drop_near_copies])
def test_rows_that_share_or_lack_an_id(spark, drop):
    a, b = "first text " * 9, "quite another one, with other words " * 9
    docs = frame(spark, [(1, a), (1, a), (2, a), (1, b), (3, b), (None, a), (None, "alone in this wide world")])
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in drop(docs).collect())
    assert kept == [(0, "alone in this wide world"), (1, a), (1, b)]


def test_repeated_passages_match_a_plain_search(spark):
    texts = made_up_texts(3)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    removed = 0
    got = {r["doc_id"]: r for r in passages.drop_repeated_passages(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, w in words.items():
        covered = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        left = " ".join(x for k, x in enumerate(w) if k not in covered)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept"]) == (len(w), len(covered), left)
        removed += len(covered)
    assert removed > 300


def test_passages_of_rows_that_share_or_lack_an_id(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = frame(spark, [(1, passage), (1, "x " + passage), (None, passage), (2, passage + " y")])
    got = {(r["doc_id"], r["kept"]) for r in passages.drop_repeated_passages(docs).collect()}
    assert got == {(1, passage), (1, "x " + passage), (None, passage), (2, "y")}


@pytest.mark.parametrize("operator", [exact.exact_copies, exact.drop_exact_copies, simhash.near_copies,
                                      simhash.drop_near_copies, passages.drop_repeated_passages])
def test_empty_table(spark, operator):
    assert operator(frame(spark, [(1, "a")]).filter(F.lit(False))).count() == 0
