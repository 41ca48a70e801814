"""Token ids of whole texts, exactly as the ``tokenizers`` library gives them, at less cost.

A byte-level BPE tokenizer never merges across a space that begins a word, so the ids of a text
are those of its words in a row, and a worker encodes a frequent word once.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re

import numpy as np
from tokenizers import Tokenizer

#: Words a worker remembers, and the longest of them.
REMEMBERED, LONGEST = 1 << 20, 48
WORD_START = re.compile(r" (?=\S)")


class OddSpacing(Exception):
    """A piece between two spaces that isn't a word."""


class Encoder(dict):
    """Maps a word to the ids of that word after a space, as little-endian 32-bit integers."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        self.by_word = (not parts.get("normalizer") and before.get("type") == "ByteLevel"
                        and not before.get("add_prefix_space") and before.get("use_regex", True)
                        and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"]
                                    for t in parts.get("added_tokens", ())))

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise OddSpacing
        ids = self.encode(" " + word)
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of the whole text, four bytes each."""
        if not self.by_word:
            return self.encode(text)
        first, *words = text.split(" ")
        try:
            return self.encode(first) + b"".join(map(self.__getitem__, words))
        except OddSpacing:
            first, *words = WORD_START.split(text)
            return self.encode(first) + b"".join(map(self.__getitem__, words))


@functools.lru_cache(2)
def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer definition, kept for the later tasks of a worker."""
    return Encoder(definition)


def read_definition(path: str) -> str:
    """The JSON of a tokenizer file, which jobs send to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def version(definition: str) -> str:
    """A digest that changes with the tokenizer."""
    return hashlib.sha256(definition.encode()).hexdigest()[:32]
