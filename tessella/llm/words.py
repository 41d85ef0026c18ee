"""Subword ids by way of distinct words.

Byte-pair merges never cross a word, so a text's ids are its words' ids put
one after another.  ``WordEncoder`` splits texts into words, encodes every
distinct word once and puts the ids back in the words' places.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Distinct words remembered by one worker before it starts anew; it bounds
# memory and changes no result.
REMEMBERED_WORDS = 300_000

ID_TYPE = np.dtype("<u4")


# White space as Unicode's property has it; Python's \s adds four control characters.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def _char_class(kinds: str, last: int) -> str:
    """The inside of a pattern's [...]: the characters up to ``last`` whose
    general category begins with ``kinds``."""
    runs, start = [], None
    for code in range(last + 2):
        inside = code <= last and unicodedata.category(chr(code)).startswith(kinds)
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            runs.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(runs)


@lru_cache(maxsize=3)
def _word_pattern(last: int) -> re.Pattern:
    """Splits texts without characters after ``last``; small sets match fastest."""
    letters, numbers = _char_class("L", last), _char_class("N", last)
    return re.compile(
        f"[{letters}]+|'(?:[stmd]|re|ve|ll)|[{numbers}]|[^{SPACES}{letters}{numbers}]+"
    )


@lru_cache(maxsize=1)
def _unassigned() -> re.Pattern:
    """Characters that this Python's Unicode tables don't know."""
    return re.compile(f"[{_char_class('Cn', 0xFFFF)}\U00010000-\U0010ffff]")


def _bytes_as_chars() -> dict[int, str]:
    """The visible character that stands for each byte in byte-level vocabularies:
    itself where printable, else the next free one from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)`` for a
    tokenizer that lower-cases, drops white space and splits at words, and
    decodes like ``Tokenizer.decode(ids, skip_special_tokens=False)``.

    ``definition`` is the text of the tokenizer's JSON file.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self.special_tokens = set(special)
        self.bytes_as_chars = _bytes_as_chars()
        self.known: dict[str, bytes] = {}
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.pieces = np.array([self.tokenizer.id_to_token(i) or "" for i in range(size)], object)

    def split(self, text: str) -> list[str]:
        """The text's words; special tokens are words of their own."""
        if "<|" not in text:
            return self._split_plain(text)
        words: list[str] = []
        for part in self.special.split(text):
            words += [part] if part in self.special_tokens else self._split_plain(part)
        return words

    def _split_plain(self, text: str) -> list[str]:
        if text.isascii():
            return _word_pattern(0x7F).findall(text.lower())
        # Lower-casing goes character by character: a sigma that ends a word
        # becomes the ordinary small sigma.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if not _unassigned().search(plain):
            return _word_pattern(0xFFFF).findall(plain)
        # Rare characters, or newer than Python's tables: the tokenizer splits.
        text = self.tokenizer.normalizer.normalize_str(text)
        return [text[i:j] for _, (i, j) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _encode_word(self, word: str) -> bytes:
        if word in self.special_tokens:
            ids = [self.tokenizer.token_to_id(word)]
        else:
            if not (word.isascii() and word.isprintable()):
                word = word.encode().decode("latin-1").translate(self.bytes_as_chars)
            ids = [token.id for token in self.tokenizer.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null is empty."""
        return [self._encode_text(text) if text else b"" for text in texts]

    def _encode_text(self, text: str) -> bytes:
        known, words = self.known, self.split(text)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._encode_word(word)
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The pieces named by the ids, joined by blanks."""
        return " ".join(self.pieces[np.frombuffer(ids, ID_TYPE)])


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for each tokenizer and Python worker."""
    return WordEncoder(definition)
