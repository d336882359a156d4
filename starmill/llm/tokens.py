"""Token ids of whole texts, with the work per repeated word done once."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from sys import byteorder

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from starmill.llm.common import Remembered

# Remembered per worker: parts of texts between white space, and words in them.
# A part's ids hold those of its words, so only words of many parts are worth
# keeping as well. Full, both take about 140 MB, for as long as the worker lives.
PARTS, WORDS = 340_000, 20_000

# The tokenizer's own split pattern, written for text of ASCII and accented
# Latin letters only.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|[0-9]|(?:[^\w\s]|_)+")
# Letters that lower-case to one letter each and are already composed.
_PLAIN = re.compile(r"[\x21-\x7EÀ-ÖØ-öø-įı-ňŊ-ž]+")
# White space for Python but ordinary characters for the tokenizer.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class WordEncoder:
    """Encodes texts with a word-level BPE tokenizer that ignores white space.

    Such a tokenizer treats the parts between white space independently, so
    the ids of a text are those of its parts in order, and a part that occurs
    often is encoded once. Ids are little-endian unsigned 32-bit integers.
    Parts outside plain Latin text go through the whole tokenizer.
    ``definition`` is the JSON text of the tokenizer file.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.parts = Remembered(self.part, PARTS)
        self.words = Remembered(self.word, WORDS)

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def word(self, word: str) -> bytes:
        if not word.isascii():
            word = self.bytes.pre_tokenize_str(word)[0][0]
        ids = array("I", [t.id for t in self.model.tokenize(word)])
        if byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def part(self, part: str) -> bytes:
        # Most parts are a plain word, or one and a last sign.
        if part.isascii() and part.isprintable():
            if part.isalpha():
                return self.words[part.lower()]
            if part[:-1].isalpha():
                return self.words[part[:-1].lower()] + self.words[part[-1]]
        if _PLAIN.fullmatch(part) and "<|" not in part:
            return b"".join(map(self.words.__getitem__, _PIECES.findall(part.lower())))
        return self.whole(part)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _SEPARATORS.search(text):
            return self.whole(text)
        return b"".join(map(self.parts.__getitem__, text.split()))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python process. Spark's workers run many tasks, and
    later ones find the words of earlier ones encoded."""
    return WordEncoder(definition)


def read_definition(path: str) -> str:
    """The tokenizer file's text (a few MB), to be sent along with tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
