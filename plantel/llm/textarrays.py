"""Whole texts of an Arrow column as flat numpy arrays.

The operators on words look at every byte of every text.  Here a run of texts
is one byte array plus the offsets of its documents, so words, shingles and
counts per document come from a few numpy passes instead of a Python loop.

A word is a run of bytes other than the ASCII white space
``\\x20 \\x09-\\x0D``; it never spans two texts.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# An operator holds a few dozen bytes for each byte of a slice.
SLICE_BYTES = 500_000

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Texts:
    """Consecutive texts: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.concatenate(([0], np.cumsum(flags)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and for each text the offset of its first word."""
        inside = ~IS_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], inside))[:-1] & ~edge[:-1]
        after = np.concatenate((inside, [False]))[1:] & ~edge[1:]
        starts = np.flatnonzero(inside & ~before)
        return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's bytes, the same wherever the span stands."""
        power, inverse = _powers_up_to(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * power[: len(self.data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``, the same wherever the run stands."""
    power, inverse = _powers_up_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def texts_of(column: pa.Array, lower: bool = False) -> Texts:
    """The texts of a string column; ``lower`` turns A-Z into a-z."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return Texts(LOWER_ASCII[data] if lower else data, bounds - bounds[0])


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        ends = texts_of(batch.column(text)).bounds[1:]
        start = 0
        while start < batch.num_rows:
            begun = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, begun + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def groups_of_equal(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags in the order of ``keys``: shared with another entry; equal to an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = np.concatenate(([False], keys[order][1:] == keys[order][:-1], [False]))
    shared, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    shared[order] = (same[1:] | same[:-1])[: len(keys)]
    later[order] = same[: len(keys)]
    return shared, later
