"""Counting hashed items of whole texts: words, pairs of words and longer runs.

A task counts what its own texts hold and sends packed arrays, one for each part
of the hash space, so that an item costs about five bytes in the shuffle and a
very common one no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash

# Texts are worked on together up to this many characters, so memory stays bounded.
SLICE_CHARS = 3_000_000

PACKED_COUNTS = "part int, keys binary, counts binary"


def number_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's number, the distinct words in the order of these numbers, which
    is that of their first places, and a 64-bit hash of each distinct word."""
    listed = np.empty(len(words), object)
    listed[:] = words
    numbers, distinct = pd.factorize(listed)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return numbers, distinct, hashes


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly; equal values stay equal, others stay apart."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def follow(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The hash of a run of words from the hash of all but its last and the last one's."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + last)


def text_slices(texts: pd.Series, chars: int = SLICE_CHARS) -> Iterator[slice]:
    """Cuts a batch where ``chars`` are reached; a longer text is a slice of its own."""
    begin = size = 0
    for at, text in enumerate(texts):
        length = len(text) if isinstance(text, str) else 0
        if size and size + length > chars:
            yield slice(begin, at)
            begin, size = at, 0
        size += length
    if begin < len(texts):
        yield slice(begin, len(texts))


def place(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of the hash space that each hash is in, and its 32-bit key there."""
    return (hashes % np.uint64(parts)).astype(np.int64), (hashes >> np.uint64(32)).astype(np.uint32)


def packed_counts(hashes: np.ndarray, parts: int) -> pd.DataFrame:
    """How often each hash occurs, as rows of ``PACKED_COUNTS``."""
    found, counts = np.unique(hashes, return_counts=True)
    part, keys = place(found, parts)
    order = np.argsort(part, kind="stable")
    part, keys, counts = part[order], keys[order], counts[order].astype(np.uint32)
    used, begins = np.unique(part, return_index=True)
    ends = [*begins[1:], len(part)]
    return pd.DataFrame(
        {
            "part": used.astype(np.int32),
            "keys": [keys[b:e].tobytes() for b, e in zip(begins, ends)],
            "counts": [counts[b:e].tobytes() for b, e in zip(begins, ends)],
        }
    )


def merged_counts(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of one part's rows, ascending, with their summed counts."""
    keys = np.frombuffer(b"".join(rows["keys"]), np.uint32)
    counts = np.frombuffer(b"".join(rows["counts"]), np.uint32)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order].astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[begins], np.add.reduceat(counts, begins)
