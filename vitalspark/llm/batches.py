"""Arrow batches of texts as NumPy arrays: slices of bounded size, bytes, words and hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that one NumPy pass handles; a single longer text makes a slice of its own. A pass needs
#: about 35 times as much memory, in every worker process.
SLICE_BYTES = 512 << 10
#: Odd, so that its powers have inverses modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
#: All ASCII but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def slices(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice hold about ``limit`` bytes.

    Memory that Arrow holds for later use goes back after each batch, since workers outlive their task.
    """
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
            part = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // limit
            cuts = np.flatnonzero(np.diff(part)) + 1
            for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)
        del batch
        pa.default_memory_pool().release_unused()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each begins; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def letters(fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte; A-Z share those of a-z when case is folded."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_powers: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """base^0 .. base^(size-1) modulo 2^64, kept for the next slice."""
    if base not in _powers or len(_powers[base]) < size:
        values = np.full(max(size, SLICE_BYTES + SLICE_BYTES // 4), base, np.uint64)
        values[0] = 1
        _powers[base] = np.cumprod(values, dtype=np.uint64)
    return _powers[base][:size]


class RollingHash:
    """Hashes of any stretches of a byte array from one running sum."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters(fold_case)[data] * powers(BASE, len(data)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * powers(INVERSE, len(self.sums))[starts]
        return mix(raw + (ends - starts).astype(np.uint64))


def word_spans(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of bytes that are not ``between`` words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1
