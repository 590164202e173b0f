"""Whole-batch text handling for Python workers: Arrow strings as byte arrays, rolling hashes, words and shingles.

Everything works on slices of half a megabyte, so a worker's memory depends on the slice and on the longest single
text, not on the Arrow batch or the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Word hashes of several texts in one row; text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one row, and where each text begins (null counts as empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``size`` bytes of ``column``, and one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths.astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for begin, end in zip(cuts, cuts[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class PowerTables:
    """Powers of the hash's base and of its inverse, worked out where they are used and never shipped with code."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __reduce__(self):
        return PowerTables, ()

    def cover(self, n: int) -> None:
        if len(self.up) <= n:
            size = max(SLICE_BYTES * 5 // 4, n + 1)
            self.up, self.down = _powers(BASE, size), _powers(INVERSE, size)


class RollingHash:
    """Hashes of any stretch of a byte array in constant time, equal for equal bytes wherever they stand."""

    byte_values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    powers = PowerTables()

    def __init__(self, raw: np.ndarray):
        self.powers.cover(len(raw))
        self.up, self.down = self.powers.up, self.powers.down
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self.byte_values[raw] * self.up[:len(raw)], out=self.sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.down[begin])


def word_bytes() -> np.ndarray:
    """Which bytes belong to words: ASCII letters and digits, and every byte of other characters."""
    table = np.zeros(256, bool)
    table[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
    return table


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z, and no other letters, in lower case."""
    return np.where((raw >= 65) & (raw <= 90), raw | np.uint8(32), raw)


def word_hashes(texts: pa.Array, ascii_case: bool = False) -> Words:
    """Hash each word of each text, in order, without regard to case; with ``ascii_case``, only A-Z have one."""
    if ascii_case:
        raw, offsets = flat_bytes(texts)
        raw = lower_ascii(raw)
    else:
        raw, offsets = flat_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = word_bytes()[raw]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    first[edges] = inside[edges + 1]  # a word never goes on in the next text
    last[edges - 1] = inside[edges]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(RollingHash(raw).of(begin, end), np.searchsorted(begin, offsets))


def shingles(words: Words, size: int) -> Words:
    """Hash each run of ``size`` words; a text of fewer words gives one shingle of all its words."""
    counts = np.diff(words.offsets)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], counts)
    total = np.zeros(len(words.hashes), np.uint64)
    left = counts[owner] - place
    for step in range(size):
        ahead = np.minimum(np.arange(len(total)) + step, len(total) - 1)
        total = total * np.uint64(BASE) + np.where(left > step, words.hashes[ahead], np.uint64(step + 1))
    keep = (left >= size) | ((place == 0) & (counts[owner] > 0))
    kept = np.cumsum(np.concatenate([[0], keep]))
    return Words(mix(total[keep]), kept[words.offsets])


def weighted(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words or shingles of each text: text, hash and number of occurrences, ordered by text and hash."""
    owner = np.repeat(np.arange(len(found.offsets) - 1), np.diff(found.offsets))
    order = np.lexsort((found.hashes, owner))
    owner, hashes = owner[order], found.hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return owner[first], hashes[first], np.diff(first, append=len(hashes))
