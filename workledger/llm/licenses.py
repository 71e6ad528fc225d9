"""License mentions in texts, found by ordered signature rules.

Texts are reduced to lower-case words first, so a rule need not care about
case, punctuation or line breaks. Every rule names keywords, one of which is a
word of whatever it matches; only texts with such a word are matched against its
expression. Of overlapping finds, one that lies within a find of a rule of
higher (or equal, but earlier) order is dropped, so "gnu lesser general public
license version 3" is not also reported by its shorter forms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.llm.rows import raw_bytes

BASE = {
    b"gnu general public license": "gpl",
    b"apache license": "apache",
    b"cc by": "cc-by",
    b"mit license": "mit",
}
"""Phrases whose every place is counted."""

V = r"(?:version |v ?)?"

NAMES = {
    # label: (keywords, expression for its name in running text)
    "gpl": ("gnu", r"gnu general public license"),
    "apache": ("apache", r"apache (?:software )?license"),
    "mit": ("mit", r"mit license"),
    "agpl-3.0": ("affero", rf"(?:gnu )?affero general public license(?: {V}3(?: 0)?)?"),
    "lgpl-2.0": ("gnu", rf"gnu library general public license(?: {V}2(?: 0)?)?"),
    "lgpl-2.1": ("lesser", rf"(?:gnu )?lesser general public license {V}2 1"),
    "lgpl-3.0": ("lesser", rf"(?:gnu )?lesser general public license {V}3(?: 0)?"),
    "lgpl": ("lesser", r"(?:gnu )?lesser general public license"),
    "gpl-1.0": ("gnu", rf"gnu general public license {V}1(?: 0)?"),
    "gpl-2.0": ("gnu", rf"gnu general public license {V}2(?: 0)?"),
    "gpl-3.0": ("gnu", rf"gnu general public license {V}3(?: 0)?"),
    "gfdl": ("documentation", r"gnu free documentation license(?: version 1 [123])?"),
    "apache-1.1": ("apache", rf"apache (?:software )?license {V}1 1"),
    "apache-2.0": ("apache", rf"apache (?:software )?license {V}2(?: 0)?"),
    "mit-0": ("attribution", r"mit no attribution(?: license)?"),
    "x11": ("x11", r"x11 license"),
    "bsd-2-clause": ("bsd freebsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd) license"),
    "bsd-3-clause": ("bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd) license"),
    "bsd-4-clause": ("bsd", r"(?:original bsd|old bsd|bsd 4 clause|4 clause bsd) license"),
    "0bsd": ("bsd 0bsd", r"(?:zero clause bsd|bsd zero clause|0bsd)(?: license)?"),
    "bsd": ("bsd", r"(?:berkeley |style )?bsd (?:style )?license"),
    "isc": ("isc", r"isc license"),
    "zlib": ("zlib", r"zlib(?: libpng)? license"),
    "libpng": ("libpng", r"libpng license(?: version 2)?"),
    "mpl-1.1": ("mozilla", rf"mozilla public license {V}1 1"),
    "mpl-2.0": ("mozilla", rf"mozilla public license(?: {V}2(?: 0)?)?"),
    "epl-1.0": ("eclipse", rf"eclipse public license {V}1(?: 0)?"),
    "epl-2.0": ("eclipse", rf"eclipse public license(?: {V}2(?: 0)?)?"),
    "eupl": ("union", r"european union public license(?: v(?:ersion)? 1 [12])?"),
    "cddl": ("distribution", r"common development and distribution license(?: 1 [01])?"),
    "cpl": ("common", r"common public license(?: version 1(?: 0)?)?"),
    "artistic-2.0": ("artistic", r"artistic license (?:version )?2(?: 0)?"),
    "artistic": ("artistic", r"artistic license"),
    "bsl-1.0": ("boost", r"boost software license(?: version 1(?: 0)?)?"),
    "busl-1.1": ("business", r"business source license(?: 1 1)?"),
    "sspl": ("server", r"server side public license(?: version 1)?"),
    "elastic-2.0": ("elastic", r"elastic license(?: 2 0| version 2)?"),
    "unlicense": ("unlicense", r"(?:the )?unlicense"),
    "wtfpl": ("want", r"do what the f\w* you want to public license"),
    "psf": ("python", r"python software foundation license(?: version 2)?"),
    "php": ("php", r"php license(?: version 3 01?)?"),
    "ruby": ("ruby", r"ruby license"),
    "openssl": ("openssl", r"openssl license"),
    "postgresql": ("postgresql", r"postgresql license"),
    "ofl-1.1": ("font", r"(?:sil )?open font license(?: version 1 1)?"),
    "ncsa": ("illinois", r"university of illinois(?: ncsa)? open source license"),
    "afl-3.0": ("academic", r"academic free license(?: version 3(?: 0)?| v 3(?: 0)?)?"),
    "osl-3.0": ("open", r"open software license(?: version 3(?: 0)?| v 3(?: 0)?)?"),
    "ms-pl": ("microsoft", r"microsoft public license"),
    "ms-rl": ("microsoft", r"microsoft reciprocal license"),
    "odbl-1.0": ("database", r"open database license(?: 1 0)?"),
    "odc-by": ("data", r"open data commons attribution license"),
    "pddl": ("domain", r"public domain dedication and license"),
    "cecill": ("cecill", r"cecill(?: free software)?(?: license)?(?: 2 1)?"),
    "mulan-2.0": ("mulan", r"mulan (?:psl|permissive software license)(?: v2| version 2)?"),
    "cc0-1.0": ("cc0", r"cc0(?: 1 0)?(?: universal)?"),
    "cc-by-nc-nd": ("attribution", r"attribution non ?commercial no ?deriv\w+"),
    "cc-by-nc-sa": ("attribution", r"attribution non ?commercial share ?alike"),
    "cc-by-nc": ("attribution", r"attribution non ?commercial"),
    "cc-by-nd": ("attribution", r"attribution no ?deriv\w+"),
    "cc-by-sa": ("attribution", r"(?:creative commons )?attribution share ?alike"),
    "public-domain": ("domain", r"(?:released|dedicated|placed) (?:in)?to the public domain|in the public domain"),
    "proprietary": ("reserved", r"all rights reserved"),
}

CODES = {
    # label: (keywords, short identifier as it reads once punctuation is gone)
    "gpl": ("gpl", r"(?:gnu )?gpl"), "lgpl": ("lgpl", r"(?:gnu )?lgpl"), "agpl": ("agpl", r"(?:gnu )?agpl"),
    "agpl-3.0": ("agpl agplv3 agpl3", rf"(?:gnu )?agpl(?: {V}|v)?3(?: 0)?"),
    "gpl-2.0": ("gpl gplv2 gpl2", rf"(?:gnu )?gpl(?: {V}|v)?2(?: 0)?"),
    "gpl-3.0": ("gpl gplv3 gpl3", rf"(?:gnu )?gpl(?: {V}|v)?3(?: 0)?"),
    "lgpl-2.1": ("lgpl lgplv2 lgpl2", rf"(?:gnu )?lgpl(?: {V}|v)?2 1"),
    "lgpl-3.0": ("lgpl lgplv3 lgpl3", rf"(?:gnu )?lgpl(?: {V}|v)?3(?: 0)?"),
    "apache-2.0": ("apache", rf"apache {V}2 0"), "mpl": ("mpl", r"mpl"), "epl": ("epl", r"epl"),
    "bsd-2-clause": ("bsd", r"bsd 2 clause"), "bsd-3-clause": ("bsd", r"bsd 3 clause"),
    "mpl-2.0": ("mpl", rf"mpl {V}2(?: 0)?"), "epl-2.0": ("epl", rf"epl {V}2(?: 0)?"), "mit": ("mit", r"mit"),
    "isc": ("isc", r"isc"), "zlib": ("zlib", r"zlib"), "unlicense": ("unlicense", r"unlicense"),
    "cc-by-4.0": ("cc", r"cc by 4 0"), "cc-by-3.0": ("cc", r"cc by 3 0"), "cc-by-sa": ("cc", r"cc by sa(?: \d \d)?"),
    "cc-by-nc": ("cc", r"cc by nc(?: \d \d)?"), "cc-by-nd": ("cc", r"cc by nd(?: \d \d)?"),
    "cc-by-nc-sa": ("cc", r"cc by nc sa(?: \d \d)?"), "cc-by-nc-nd": ("cc", r"cc by nc nd(?: \d \d)?"),
    "cc0-1.0": ("cc0", r"cc0 1 0"),
}
BARE = {"gpl", "lgpl", "agpl", "mpl-2.0", "epl-2.0", "cc-by-4.0", "cc-by-3.0", "cc-by-sa", "cc-by-nc", "cc-by-nd", "cc-by-nc-sa", "cc-by-nc-nd", "cc0-1.0",
        "bsd-2-clause", "bsd-3-clause", "apache-2.0", "agpl-3.0", "gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0"}
"""Codes that mean the license wherever they stand."""

UNDER = {"mpl", "epl"}
"""Codes that mean the license after "under the"."""

TEXTS = {
    # label: (keywords, words from the opening of the license's own text)
    "mit": ("hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    "isc": ("hereby", r"permission to use copy modify and(?: or)? distribute this software for any purpose "
                      r"with or without fee is hereby granted"),
    "bsd": ("redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
}

GRANT = (r"(?:licensed|released|distributed|available|published|provided|redistribute it|covered)"
         r"(?: and or modify it)? (?:under|by)(?: the)?(?: terms of)?(?: the)? ")


@dataclass(frozen=True)
class Rule:
    label: str
    order: int
    """Lower goes first."""
    confidence: float
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]


@cache
def rules() -> tuple[Rule, ...]:
    """All signatures: each license's declared code, its name after words
    that grant it, its bare name, and codes that need no context."""
    found = []

    def add(order: int, confidence: float, label: str, keywords: str, pattern: str) -> None:
        found.append(Rule(label, order, confidence, frozenset(keywords.encode().split()),
                          re.compile(rf"(?<= )(?:{pattern})(?= )".encode())))

    for label, (keywords, code) in CODES.items():
        add(0, 1.0, label, keywords, rf"spdx license identifier (?:{code})(?: only| or later)?")
        add(1, 0.9, label, keywords, rf"{GRANT}(?:{code})(?: license)?")
        add(1, 0.9, label, keywords, rf"license (?:{code})")
        if label in BARE:
            add(3, 0.6, label, keywords, code)
        if label in UNDER:
            add(3, 0.6, label, keywords, rf"under the (?:terms of the )?{code}")
    for label, (keywords, opening) in TEXTS.items():
        add(1, 0.95, label, keywords, opening)
    for label, (keywords, name) in NAMES.items():
        add(1, 0.95, label, keywords, rf"{GRANT}(?:{name})")
        add(1, 0.95, label, keywords, rf"(?:subject to|see|read) the(?: terms of the)? (?:{name})")
        add(2, 0.8, label, keywords, name)
    return tuple(sorted(found, key=lambda r: r.order))


@dataclass(frozen=True)
class Find:
    label: str
    start: int
    end: int
    confidence: float


SEPARATORS = bytes(b if chr(b).isalnum() or b > 0x7F else 0x20 for b in range(128)) + bytes(range(128, 256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words: runs of letters, digits and non-ASCII characters."""
    return text.lower().translate(SEPARATORS).split()


def scan(words: set[bytes], line: bytes) -> list[Find]:
    """Finds in ``line`` (words joined and surrounded by single spaces) that
    no earlier-ordered find contains, by place."""
    kept: list[Find] = []
    order = None
    level: list[Find] = []

    def settle() -> None:
        for f in sorted(level, key=lambda f: (f.start, -f.end)):
            if not any(k.start <= f.start and f.end <= k.end for k in kept):
                kept.append(f)
        level.clear()

    for rule in rules():
        if not rule.keywords.isdisjoint(words):
            if rule.order != order:
                settle()
                order = rule.order
            level += [Find(rule.label, m.start(), m.end(), rule.confidence) for m in rule.pattern.finditer(line)]
    settle()
    return sorted(kept, key=lambda f: f.start)


def phrase_starts(line: bytes) -> Iterator[tuple[int, str]]:
    """Character offset and label of every place of a base phrase."""
    for phrase, label in BASE.items():
        at = line.find(b" " + phrase + b" ")
        while at >= 0:
            yield at, label
            at = line.find(b" " + phrase + b" ", at + 1)


@cache
def keywords() -> frozenset[bytes]:
    return frozenset().union(*[r.keywords for r in rules()], [p.split()[0] for p in BASE])


def summary(text: bytes | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, base places, first and last base word, base labels, all labels
    and the highest confidence of one text."""
    words = words_of(text or b"")
    present = keywords().intersection(words)
    if not present:
        return len(words), 0, None, None, "", "", 0.0
    line = b" %b " % b" ".join(words)
    places = sorted(phrase_starts(line))
    finds = scan(present, line.replace(b"licence", b"license"))
    base = {label for _, label in places}
    first = line.count(b" ", 0, places[0][0]) if places else None
    last = line.count(b" ", 0, places[-1][0]) if places else None
    score = max([f.confidence for f in finds] + [0.8] * bool(places), default=0.0)
    return (len(words), len(places), first, last, ",".join(sorted(base)),
            ",".join(sorted(base | {f.label for f in finds})), score)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License mentions of every document, one row each.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``: the places of base phrases and their first and last word
    (from 0; null without any), the distinct labels of these and of all rules,
    sorted and comma-joined, and the surest find's confidence (0 without any).
    A null text has no words; repeated rows are scanned one by one; an empty
    table gives none.
    """
    fields = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, "
                 "base_labels string, labels string, score double")
    def of_text(text: pa.Array) -> pa.Array:
        columns = zip(*map(summary, raw_bytes(text))) if len(text) else [[]] * len(fields)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], fields)

    return (docs.select("doc_id", of_text("text").alias("found"))
            .select("doc_id", *[f"found.{f}" for f in fields]))
