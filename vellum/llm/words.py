"""Words of many texts at once, as 64-bit keys in numpy arrays.

Words are runs of bytes other than space and ``\\x09-\\x0D``.  The functions work
on the UTF-8 buffer of an Arrow column, so no Python object exists per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15


@dataclass
class Block:
    """Consecutive texts ``first..last`` of a column: their bytes, and where each text starts and ends."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Word positions in a block, a key for each, and the number of words before each text."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of one value for each word."""
        return np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))[self.bounds])


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole texts of about ``size`` bytes, nulls as empty texts."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, places, values = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    values[SPACES] = 0
    return values


STRETCH = 1 << 16


@lru_cache(maxsize=2)
def _powers(inverse: bool) -> np.ndarray:
    base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    out = np.full(STRETCH, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _far_powers(stretches: int, inverse: bool) -> np.ndarray:
    """The powers at the start of each stretch; with those inside a stretch they give all powers from two small tables."""
    out = np.full(stretches, pow(_BASE, -STRETCH if inverse else STRETCH, 1 << 64), np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit key over the whole word."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def split(block: Block, fold_case: bool = True) -> Words:
    """Find the words of a block; ``fold_case`` gives A-Z and a-z the same keys."""
    data, offsets = block.data, block.offsets
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~SPACES[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < size)]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(starts, ends, np.zeros(0, np.uint64), bounds)
    values, stretches = _byte_values(fold_case)[data], -(-size // STRETCH)
    for i, far in enumerate(_far_powers(stretches, False)):
        part = values[i * STRETCH:(i + 1) * STRETCH]
        part *= _powers(False)[:len(part)]
        part *= far
    keys = np.add.reduceat(values, starts) * _powers(True)[starts % STRETCH] * _far_powers(stretches, True)[starts // STRETCH]
    return Words(starts, ends, mix(keys), bounds)


def combine(*keys: np.ndarray) -> np.ndarray:
    """One key for a sequence of keys, different for a different order."""
    out = keys[0]
    for key in keys[1:]:
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + key)
    return out


class Tally:
    """Counts by integer key, merged whenever more than ``room`` entries wait, so memory stays bounded."""

    def __init__(self, room: int = 4_000_000):
        self.room, self.waiting, self.parts = room, 0, []

    def add(self, keys: np.ndarray, *counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Add counts; yields a merged batch when the tally is full."""
        self.parts.append(merged(keys, *counts))
        self.waiting += len(self.parts[-1][0])
        if self.waiting > self.room:
            yield self.take()

    def take(self) -> tuple[np.ndarray, ...] | None:
        parts, self.parts, self.waiting = self.parts, [], 0
        return merged(*(np.concatenate(x) for x in zip(*parts))) if parts else None


def merged(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys with their summed counts."""
    if not len(keys):
        return (keys, *counts)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return (keys[first], *(np.add.reduceat(c[order], first) for c in counts))
