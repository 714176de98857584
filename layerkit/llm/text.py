"""Words of whole Arrow text columns, found and hashed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are handled in blocks of a few megabytes, so
memory doesn't follow the batch size; a text longer than a block is a block of
its own. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    return h


_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (self._run(b, n) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _run(base: int, n: int) -> np.ndarray:
        p = np.full(n, base & _MASK, np.uint64)
        p[:1] = 1
        return np.cumprod(p, dtype=np.uint64)


_powers = _Powers()


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` (64-bit values) for each span."""
    up, down = _powers.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _VALUE[data]


@dataclass
class Texts:
    """Texts of one block: their bytes end to end, and where each one starts."""

    rows: slice
    data: np.ndarray
    bounds: np.ndarray

    def lower(self) -> "Texts":
        """A-Z in lower case; other letters stay."""
        return Texts(self.rows, _LOWER[self.data], self.bounds)


@dataclass
class Words:
    """Words of a block in text order; text ``i`` has words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, data: np.ndarray) -> np.ndarray:
        return span_hashes(_VALUE[data], self.starts, self.ends)


def blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The column's texts in row order, in blocks of about ``size`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield Texts(slice(at, to), data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at])
        at = to


def find_words(texts: Texts, space: np.ndarray = _SPACE) -> Words:
    """Runs of bytes that ``space`` doesn't mark."""
    data, bounds = texts.data, texts.bounds
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(bounds), np.int64))
    space = space[data]
    edge = np.ones(n + 1, bool)  # a space, or another text, lies before this byte
    edge[1:] = space
    edge[bounds] = True
    starts = np.flatnonzero(edge[:-1] & ~space)
    edge[:-1] = space
    edge[bounds] = True
    ends = np.flatnonzero(edge[1:] & ~space) + 1
    return Words(starts, ends, np.searchsorted(starts, bounds))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``start, start + 1, ...`` of every run, end to end."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
