"""Languages, licenses and chat roles."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from workledger.llm import chat, language, licenses

ALPHABETS = {"aa": "abcdeilnorst", "bb": "aehknouwyzzw", "cc": "éèaeçilqrstu"}
"""Letters of three made-up languages."""


def made_up_documents(seed, n=240):
    pick = random.Random(seed)
    words = {lang: ["".join(pick.choices(letters, k=pick.randint(2, 8))) for _ in range(300)]
             for lang, letters in ALPHABETS.items()}
    return [(i, " ".join(pick.choices(words[lang], k=pick.randint(5, 60))), lang)
            for i, lang in enumerate(pick.choices(list(words), k=n))]


def test_language_of_unseen_texts(spark):
    rows = made_up_documents(1)
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 34 !", "bb"), (903, rows[0][1], None), (None, rows[0][1], "aa")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    model = language.fit(docs.filter("doc_id % 3 > 0"))
    assert model.languages == sorted(ALPHABETS)
    got = {r["doc_id"]: r for r in language.with_language(docs, model).collect()}
    assert len(got) == len(rows) + len(odd)
    unseen = [got[i]["lang_pred"] == lang for i, _, lang in rows if i % 3 == 0]
    assert sum(unseen) >= 0.97 * len(unseen)
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert [got[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und"] * 3 + [rows[0][2]]
    known = language.drop_undetermined(docs, model)
    assert known.columns == docs.columns and known.count() == len(rows) + 2


def test_scores_match_a_plain_sum_over_ngrams():
    pick = random.Random(3)
    mask = (1 << 32) - 1
    model = language.LanguageModel(["aa", "bb", "cc"], np.log([0.2, 0.3, 0.5]),
                                   np.random.default_rng(3).normal(-9, 0.01, (language.BUCKETS, 3)))
    texts = ["".join(pick.choices("abcdé 日", k=k)) for k in (1, 2, 3, 50, 900, language.BLOCK - 2, language.BLOCK - 1,
                                                             language.BLOCK, 3 * language.BLOCK + 7)] + [None, "", "A", " 1 "]
    names, sure = model.predict(texts)
    for text, name, score in zip(texts, names, sure):
        if not text or not any(map(str.isalpha, text)):
            assert (name, score) == ("und", 0)
            continue
        c = [ord(x) for x in f" {text.lower()} "]
        two = [(a * 0x9E3779B1 + b * 0x85EBCA77) & mask for a, b in zip(c, c[1:])]
        three = [(t * 0xC2B2AE3D + b * 0x27D4EB2F) & mask for t, b in zip(two, c[2:])]
        total = model.prior + sum(model.log_prob[g >> 17] for g in two + three)
        chances = np.exp(total - total.max())
        assert name == model.languages[int(total.argmax())]
        assert score == pytest.approx(chances.max() / chances.sum())


def test_language_without_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    got = language.with_language(docs, language.fit(docs)).first()
    assert (got["lang_pred"], got["score"]) == ("und", 0.0)
    assert language.with_language(docs.filter("false"), language.fit(docs)).count() == 0


def test_documents_stay_where_no_language_is_stated(spark):
    rows = [(1, "some text", None), (2, "日本", None), (3, "12 !", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in language.drop_undetermined(docs, language.fit(docs)).orderBy("doc_id").collect()] == [1, 2]


def test_base_phrases_match_a_plain_search(spark):
    pick = random.Random(4)
    parts = ["GNU General Public License", "gnu", "general-public", "license", "Apache\nLicense", "apache", "CC-BY",
             "cc", "by", "MIT License", "mit", "é", "licensed", "cc by cc by", "...", "v2.0"]
    texts = [" ".join(pick.choices(parts, k=k)) for k in [1, 2, 3, 8, 30, 500] * 12] + [None, "", "mit", "no licence"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(k, label) for phrase, label in phrases.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
        starts, labels = [k for k, _ in at], {label for _, label in at}
        row = got[i]
        assert tuple(row[1:6]) == (len(words), len(at), min(starts, default=None), max(starts, default=None),
                                   ",".join(sorted(labels)))
        assert labels <= set(row["labels"].split(",")) | {""} and 0 <= row["score"] <= 1


@pytest.mark.parametrize("text, labels", [
    ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause"),
    ("under the GNU Lesser General Public License, version 2.1", "lgpl-2.1"),
    ("the GNU General Public License v3", "gpl,gpl-3.0"),
    ("Licensed under the Apache License, Version 2.0", "apache,apache-2.0"),
    ("released under CC BY-NC-SA 4.0", "cc-by,cc-by-nc-sa"),
    ("the commission by law may omit this", ""),
])
def test_overlapping_rules_leave_the_widest(text, labels):
    assert licenses.summary(text.encode())[5] == labels


@pytest.mark.parametrize("text, labels", [
    ("Licensed under GPLv3", "gpl-3.0"), ("gpl2", "gpl-2.0"), ("AGPLv3", "agpl-3.0"), ("LGPLv2.1", "lgpl-2.1"),
    ("LGPL3", "lgpl-3.0"), ("0BSD", "0bsd"), ("FreeBSD License", "bsd-2-clause")])
def test_names_written_as_one_word(text, labels):
    assert licenses.summary(text.encode())[5] == labels


@pytest.mark.parametrize("text, labels", [
    ("Released under the GPL", "gpl"), ("licensed under the LGPL", "lgpl"), ("GPL version 2", "gpl-2.0"),
    ("the GNU GPL version 3", "gpl-3.0"), ("under the MPL", "mpl"), ("MIT licence", "mit"),
    ("GNU General Public Licence", "gpl"), ("the Apache Licence, v2", "apache-2.0"), ("MPL v2.0", "mpl-2.0"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided", "bsd"),
    ("he works at the MIT under the dean", ""), ("the mpl of a lens", "")])
def test_everyday_mentions(text, labels):
    assert licenses.summary(text.encode())[5] == labels


def spellings(expression):
    """What an expression of groups, ``?`` and alternatives matches; a class
    of characters, and its repetition, stands for one digit."""
    def choices(at):
        found, so_far = [], [""]
        while at < len(expression) and expression[at] != ")":
            if expression[at] == "|":
                found, so_far, at = found + so_far, [""], at + 1
                continue
            if expression.startswith("(?:", at):
                part, at = choices(at + 3)
                at += 1
            elif expression[at] == "[":
                part, at = list(expression[at + 1:expression.index("]", at)]), expression.index("]", at) + 1
            elif expression[at] == "\\":
                part, at = ["1"], at + 2
                at += expression[at:at + 1] in ("+", "*")
            else:
                part, at = [expression[at]], at + 1
            if expression[at:at + 1] == "?":
                part, at = part + [""], at + 1
            so_far = [a + b for a in so_far for b in part]
        return found + so_far, at
    return choices(0)[0]


@pytest.mark.parametrize("rule", [*licenses.NAMES.values(), *licenses.CODES.values()], ids=lambda rule: rule[1][:30])
def test_every_spelling_has_a_keyword(rule):
    keywords, expression = rule
    for text in spellings(expression):
        assert re.fullmatch(expression, text) and set(keywords.split()) & set(text.split()), text


# Made-up chat turns.
TALK = [("system", "You answer briefly."), ("user", "How far is it?"), ("assistant", "About ten miles on the old road."),
        ("user", "And by train?"), ("assistant", "Half an hour, with one change at the junction.")]


def test_roles_are_recovered_where_markers_are_missing(spark):
    rows = [(c, t, role, text) for c in range(40) for t, (role, text) in enumerate(TALK)]
    rows += [(100, t, None, text) for t, (_, text) in enumerate(TALK)]
    rows += [(101, 0, None, "Human: How far is it?"), (101, 1, "", "AI: Ten miles."), (101, 2, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r["conv_id"], r["turn"]): r for r in chat.format_chats(turns).collect()}
    assert len(got) == len(rows)
    assert [got[100, t]["role"] for t in range(5)] == [role for role, _ in TALK]
    assert all(got[c, t]["role"] == role for c, t, role, _ in rows if role)
    assert got[101, 0]["rendered"] == "<|user|>\nHow far is it?\n<|end|>"
    assert got[101, 1]["rendered"] == "<|assistant|>\nTen miles.\n<|end|>"
    assert got[101, 2]["rendered"].endswith("|>\n\n<|end|>")


def test_texts_and_stated_roles_stay_whole(spark):
    # Made-up turns whose text opens like a marker though the role is stated.
    rows = [(1, 0, "user", "Question: which car?", "user", "Question: which car?"),
            (1, 1, "Assistant", "Model: Toyota Corolla, 2004", "assistant", "Model: Toyota Corolla, 2004"),
            (1, 2, "tool", "Answer: 42", "tool", "Answer: 42"), (1, 3, " Developer ", None, "developer", ""),
            (1, 4, " ", "Bot: Context: none", "assistant", "Context: none")]
    turns = spark.createDataFrame([r[:4] for r in rows], "conv_id long, turn int, role string, text string")
    got = {r["turn"]: (r["role"], r["rendered"]) for r in chat.format_chats(turns.withColumn("other", F.lit("x"))).collect()}
    assert got == {t: (role, f"<|{role}|>\n{body}\n<|end|>") for _, t, _, _, role, body in rows}


def test_odd_turns_stay(spark):
    rows = [(None, None, None, None)] * 2 + [(1, None, "user", "x")] * 3 + [(2, 10**6, "user", "late"), (2, 0, "ai", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert chat.format_chats(turns).count() == len(rows)
    assert chat.format_chats(turns.filter("false")).count() == 0


def test_marked_roles_stay_however_rare_their_order(spark):
    rows = [(c, t, role, text) for c in range(2000) for t, (role, text) in enumerate(TALK[1:3])]
    odd = [(9000, 0, "assistant", "Hello."), (9000, 1, "user", "Hi."), (9000, 2, "user", "Still there?"), (9000, 3, "system", "x")]
    turns = spark.createDataFrame(rows + odd, "conv_id long, turn int, role string, text string")
    got = chat.format_chats(turns).filter("conv_id = 9000").orderBy("turn").collect()
    assert [r["role"] for r in got] == [role for _, _, role, _ in odd]


@pytest.mark.parametrize("stretch", [2, 2048])
def test_roles_do_not_depend_on_stretches_or_partitions(spark, monkeypatch, stretch):
    monkeypatch.setattr(chat, "STRETCH", stretch)
    # Made-up turns: users and assistants alternate, and long rows of turns have no marker.
    rows = [(c, t, ("user", "assistant")[t % 2], "x") for c in range(50) for t in range(6)]
    rows += [(None, t, ("user", "assistant")[t % 2] if t in (0, 301) else None, "x") for t in range(600)]
    rows += [(70, None, None, "same")] * 300
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    got = chat.format_chats(turns).collect()
    assert len(got) == len(rows)
    assert all(r["role"] == ("user", "assistant")[r["turn"] % 2] for r in got if r["conv_id"] is None)
    assert sum(r["role"] == "user" for r in got if r["conv_id"] == 70) == 150
