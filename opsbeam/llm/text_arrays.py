"""Whole columns of text as numpy arrays: bytes, words and hashes of any stretch.

The functions here take the texts of many rows laid end to end, so that the work
per byte is vectorised and only the work per row is Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True  # the ASCII white space that separates words

SLICE_BYTES = 1 << 21

_MULTIPLIER = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the offset of each row; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset) if len(column) else \
        np.zeros(1, np.int64)
    body = column.buffers()[2]
    if body is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each; a longer text has a range of its own."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > limit:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the number of words before it."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SPACES[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each value scattered over all 64 bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=1)
def _powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_MULTIPLIER, -1, 2**64)
    both = []
    for base in (_MULTIPLIER, inverse):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers_up_to(max(1 << 21, 1 << int(size).bit_length()))


class Stretches:
    """Hashes of any stretch of a sequence, each in constant time.

    Equal stretches have equal hashes wherever they lie; different ones collide as
    rarely as random 64-bit values.
    """

    def __init__(self, symbols: np.ndarray):
        values = _SYMBOLS[symbols] if symbols.dtype == np.uint8 else symbols
        up, self._down = _powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[:len(values)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mixed(raw + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def grams(self, size: int) -> np.ndarray:
        """The hash of every stretch of ``size`` symbols."""
        count = max(0, len(self._sums) - size)
        return mixed((self._sums[size:] - self._sums[:count]) * self._down[:count])


def moving(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The least (or greatest) value of every ``width`` neighbours."""
    if len(values) < width:
        return values[:0]
    reach, out = 1, values
    while 2 * reach <= width:
        out = pick(out[:-reach], out[reach:])
        reach *= 2
    rest = width - reach
    return pick(out[:len(out) - rest], out[rest:]) if rest else out


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the given stretches."""
    steps = np.bincount(starts, minlength=size + 1)[:size + 1] - np.bincount(ends, minlength=size + 1)[:size + 1]
    return np.cumsum(steps[:size]) > 0
