"""Token ids of texts by a tokenizer file, with the work on repeated words done once."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer

LATIN_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_json(file: str, folder: str | None = None) -> str:
    """Content of a tokenizer file, for tasks that have no such file of their own.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")


def tokenizer_model(file: str, folder: str | None = None) -> bytes:
    """Content of a binary tokenizer file; see :func:`tokenizer_json`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file).read_bytes()


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Words(dict):
    """Ids of what stands before or after a single space, made at the first use."""

    def __init__(self, encode, encode_letters, most: int):
        super().__init__()
        self.encode, self.encode_letters, self.most = encode, encode_letters, most

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise LookupError("more than one space in a row")
        if LATIN_LETTERS.fullmatch(word):
            ids = self.encode_letters(word)
        elif word[-1] in ".," and LATIN_LETTERS.fullmatch(word, len(word) - 2, len(word) - 1):  # always a token of its own after a letter
            ids = self[word[:-1]] + self.encode(word[-1], "")
        else:
            ids = self.encode(word)
        if len(self) >= self.most:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids


class TextEncoder:
    """The ids that ``Tokenizer.encode(text, add_special_tokens=False)`` gives, as little-endian 32-bit integers.

    Splitting rules of the supported tokenizers always cut before a single space,
    and around a single line end, between two other characters.  Each such part
    can be encoded on its own and its ids be kept.  The strings of special
    tokens are ordinary text.
    """

    def __init__(self, json: str, most_words: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(json)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = {i: self._symbols(chr(i)) for i in range(256) if LATIN_LETTERS.fullmatch(chr(i))}
        self.signs = {sign: self._encode(sign) for sign in ".,\n"}
        self.first = self._words("", most_words // 8)
        self.later = self._words(" ", most_words)

    def _symbols(self, text: str) -> str:
        """What the tokenizer's model gets to see of a text that is not split."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _words(self, before: str, most: int) -> _Words:
        start = self._symbols(before + "a")[:-1]

        def encode(word: str, before: str = before) -> bytes:
            return self.signs.get(before + word) or self._encode(before + word)

        def encode_letters(word: str) -> bytes:
            """A word of letters alone is never split, so that it can go straight to the model."""
            return _packed([token.id for token in self.model.tokenize(start + word.translate(self.letters))])

        return _Words(encode, encode_letters, most)

    def _encode(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _line(self, line: str) -> bytes:
        first, *later = line.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        try:
            return self.signs["\n"].join(map(self._line, text.split("\n")))
        except LookupError:
            first, *later = BETWEEN_WORDS.split(text)  # only the outer ends can have white space now
            last = self._encode(" " + later.pop()) if later else b""
            return self._encode(first) + b"".join(map(self.later.__getitem__, later)) + last


@lru_cache(maxsize=2)
def text_encoder(json: str) -> TextEncoder:
    """The encoder of this process, which keeps its words from task to task."""
    return TextEncoder(json)
