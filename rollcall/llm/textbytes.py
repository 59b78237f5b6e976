"""Numpy kernels over Arrow text columns.

A text column arrives in a Python worker as one flat byte buffer with row
offsets.  These helpers find words and hash substrings on that buffer without
making a Python object per word.  Words are maximal runs of bytes other than
space and the control characters 0x09 to 0x0D; ASCII capitals count as their
lower-case letters where a function says so.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
LARGEST_ID = np.iinfo(np.int64).max

_GENERATOR = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _GENERATOR.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Text compared without regard to punctuation has words of letters, digits and non-ASCII characters.
_IS_PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]


def slices(texts: pa.ChunkedArray | pa.Array, limit: int = SLICE_BYTES
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``limit`` bytes.

    Yields (first row, end row, bytes, row offsets into the bytes).  A null is
    an empty text; a row longer than ``limit`` is a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def ids_of(column: pa.ChunkedArray) -> np.ndarray:
    """Integer ids as int64; a null id counts as the largest."""
    return pc.fill_null(column.cast(pa.int64()), int(LARGEST_ID)).to_numpy()


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


class SubstringHashes:
    """Constant-time 64-bit hashes of any byte range of a buffer."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        size = max(SLICE_BYTES, 1 << int(len(data)).bit_length()) + 1
        powers, self._inverse = _powers(size)
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
        values *= powers[:len(data)]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def every(self, width: int) -> np.ndarray:
        """Unmixed hashes of all ranges of ``width`` bytes, by start."""
        sums = self._sums
        if len(sums) <= width:
            return np.zeros(0, np.uint64)
        return (sums[width:] - sums[:-width]) * self._inverse[:len(sums) - width]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def words(data: np.ndarray, offsets: np.ndarray, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each row's first index into them.

    Without ``punctuation``, ASCII punctuation separates words like space.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~(_IS_SPACE if punctuation else _IS_PUNCTUATION)[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] |= inside[1:-1][cuts]
    ends[cuts - 1] |= inside[1:-1][cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Case-folded hash of every word, and each row's first index into them."""
    starts, ends, rows = words(data, offsets, punctuation)
    return SubstringHashes(data, fold_case=True).between(starts, ends), rows


def shingle_hashes(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and each row's first index into them.

    A row with fewer words, but at least one, has its whole sequence as its
    only shingle.  A row without words has none.
    """
    counts = np.diff(rows)
    shingles = np.maximum(counts - size + 1, np.minimum(counts, 1))
    out = np.zeros(len(shingles) + 1, np.int64)
    np.cumsum(shingles, out=out[1:])
    first = np.repeat(rows[:-1] - out[:-1], shingles) + np.arange(out[-1])
    end = np.repeat(rows[1:], shingles)
    value = np.zeros(len(first), np.uint64)
    padded = np.append(hashes, np.uint64(0))
    for step in range(size):
        at = first + step
        value = value * np.uint64(_BASE) + np.where(at < end, padded[np.minimum(at, len(hashes))], np.uint64(step + 1))
    return mix(value), out
