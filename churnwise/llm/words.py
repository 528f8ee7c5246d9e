"""Vectorised word hashing over Arrow string columns.

The text operators compare runs of words.  Hashing them one by one in Python
would dominate every job, so a slice of texts is treated as one byte array:
word borders come from a byte table, word hashes from running polynomial sums,
and window hashes from running sums over the words.  Each hash is an unsigned
64-bit number that depends only on the bytes of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def in_share(column: str, share: float) -> Column:
    """Whether the 64-bit hash of ``column`` puts a row into a share (0 to 1) of all rows, however small."""
    return F.xxhash64(column) <= F.lit(min(int(share * 2**64) - 2**63, 2**63 - 1))


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and what each byte counts as in a hash."""

    inside: np.ndarray
    values: np.ndarray


def _rule(separators: list[int], lower: bool) -> WordRule:
    inside = np.ones(256, dtype=bool)
    inside[separators] = False
    values = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
    if lower:
        values[65:91] = values[97:123]
    return WordRule(inside, values)


WHITE_SPACE = [0x20, *range(0x09, 0x0E)]
PLAIN = _rule(WHITE_SPACE, lower=False)
LOWERED = _rule(WHITE_SPACE, lower=True)
# ASCII letters (either case), digits and every byte of a non-ASCII character.
ALPHANUMERIC = _rule([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], lower=True)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class _PowerTable:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64) -> None:
        self.base, self.inverse = base, np.uint64(pow(int(base), -1, 2**64))
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = _powers(self.base, size), _powers(self.inverse, size)
        return self.up[:n], self.down[:n]


_BYTES, _WORDS = _PowerTable(_BASE), _PowerTable(_WORD_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of consecutive texts.

    ``start`` and ``end`` are byte positions in ``data``; ``first`` has one
    entry more than there are texts: text i owns words first[i]:first[i+1].
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        up, down = _WORDS.get(len(self.hashes))
        values = self.hashes if seed == 0 else mix(self.hashes + np.uint64(seed))
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * up, dtype=np.uint64)])
        hashed = mix((sums[size:] - sums[:-size]) * down[:n])
        owner = self.text_of_word()
        at = np.flatnonzero(owner[:n] == owner[size - 1:])
        return at, hashed[at]


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    borders = borders[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return borders, raw


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text each (one text at least)."""
    if len(texts) == 0:
        return
    borders, _ = _buffers(texts)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(borders, borders[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield at, to
        at = to


def hash_words(texts: pa.Array, rule: WordRule) -> Words:
    """Words of each text; a null text has none."""
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, dtype=np.uint8), none, none, none.astype(np.uint64), np.zeros(1, dtype=np.int64))
    borders, raw = _buffers(texts)
    data = raw[borders[0]:borders[-1]]
    borders = borders - borders[0]
    inside = rule.inside[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    filled = borders[:-1][np.diff(borders) > 0]
    before[filled] = False
    after[filled[filled > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    up, down = _BYTES.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(rule.values[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return Words(data, start, end, hashes, np.searchsorted(start, borders))
