"""Vectorised splitting and hashing of words over a slice of texts.

A word is a run of ASCII digits, ASCII letters (lower-cased) and non-ASCII
characters. In UTF-8 all of those are told apart byte by byte, so whole slices
of texts are split and hashed with array operations instead of a loop per word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[128:] = True

# bytes as they are, moved up by one so that a zero byte counts in a hash
_PLAIN = np.arange(1, 257, dtype=np.uint16)
_IS_PLAIN = np.ones(257, dtype=bool)
_IS_PLAIN[[10, 11, 12, 13, 14, 33]] = False

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of ``texts`` (null: none) and where each text starts,
    with the total length at the end."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


@dataclass
class Words:
    """Words of a slice of texts: byte spans, hashes, and the index of each
    text's first word (with the total at the end)."""
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: pa.Array) -> Words:
    return _split(texts, _LOWER, _IS_WORD)


def split_plain_words(texts: pa.Array) -> Words:
    """Words between ASCII white space, in their own case."""
    return _split(texts, _PLAIN, _IS_PLAIN)


def _split(texts: pa.Array, fold: np.ndarray, is_word: np.ndarray) -> Words:
    raw, at = text_bytes(texts)
    data = fold[raw]
    inside = is_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = before[1:].copy()
    after[:-1] = inside[1:]
    after[-1:] = False
    filled = at[:-1][np.diff(at) > 0]
    before[filled] = False
    after[filled[1:] - 1] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after) + 1
    size = 1 << max(20, int(len(data) + 1).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * power[: len(data)], dtype=np.uint64, out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start])
    return Words(data, start, end, hashes, np.searchsorted(start, at))


def run_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of ``size`` consecutive
    words that lies within one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = np.full(n, size, np.uint64)
    for j in range(size):
        h = h * np.uint64(_BASE) + words.hash[j: j + n]
    text = words.text_of_word()
    own = np.flatnonzero(text[:n] == text[size - 1:])
    return own, mix(h[own])
