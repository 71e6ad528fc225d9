"""Token ids of whole texts under the word-end BPE vocabulary.

The tokenizer drops white space and never joins characters across it, so a
text's ids are those of its space-separated chunks in a row. Each Python
worker remembers the chunks it has met. New plain words go through the same
vocabulary's byte-pair ranks; every other chunk goes through the tokenizer.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

WORD_END = "</w>"
END_BYTE = b"\xff"
"""Marks a word's end in the ranks; it never occurs in UTF-8."""
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
"""Latin-1 letters, which the tokenizer only lower-cases, and a final mark,
which it always splits off."""
REMEMBERED = 1_000_000


def byte_of() -> dict[str, int]:
    """The printable character that byte-level vocabularies use for each byte:
    itself, or for unprintable bytes the next one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def word_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary entries as bytes; ids are in the order of the merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special, code = {t["id"] for t in spec["added_tokens"]}, byte_of()
    ranks = {}
    for token, i in spec["model"]["vocab"].items():
        if i not in special:
            ends = token.endswith(WORD_END)
            ranks[bytes(code[c] for c in token.removesuffix(WORD_END)) + END_BYTE * ends] = i
    return ranks


class ChunkIds(dict):
    """Ids (little-endian unsigned 32-bit) by space-separated chunk."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        ranks = tiktoken.Encoding("words", pat_str=".+", mergeable_ranks=word_ranks(path), special_tokens={})
        self.word = ranks._core_bpe.encode_single_piece

    def __missing__(self, chunk: str) -> bytes:
        if plain := PLAIN.fullmatch(chunk):
            ids = [i for part in plain.groups() if part for i in self.word(part.lower().encode() + END_BYTE)]
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        if len(self) >= REMEMBERED:
            self.clear()
        self[chunk] = found = np.array(ids, dtype="<u4").tobytes()
        return found

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_loaded: dict[str, ChunkIds] = {}


def load(path: str) -> ChunkIds:
    """This process's ids for the tokenizer file at ``path``."""
    if path not in _loaded:
        _loaded[path] = ChunkIds(path)
    return _loaded[path]
