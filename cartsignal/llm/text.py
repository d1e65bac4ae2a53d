"""Array helpers over the UTF-8 bytes of many documents at once: words, rolling hashes, window minima.

A *word* is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
Hashes are polynomial prefix sums modulo 2**64, so the hash of any span costs one subtraction and one product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Documents are handled in groups of about so many bytes, which keeps the arrays in the processor's cache.
GROUP_BYTES = 1 << 18

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n; kept for later calls."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, GROUP_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        have = _powers[int(base)] = np.multiply.accumulate(have)
    return have[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class Spans:
    """Hashes of any span of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray) -> None:
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self.sums[1:])
        self.back = powers(BASE_INVERSE, len(values) + 1)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def hash_all(self, length: int) -> np.ndarray:
        """The hash of every span of one length, by its start."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.back[:n]) if n > 0 else np.zeros(0, dtype=np.uint64)


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and where each row starts; a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def groups(offsets: np.ndarray, limit: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``limit`` bytes together, or one longer row."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, min(last, n)
        first = last


class Words:
    """The words of a group of documents: starts and ends in bytes, and the range of words of each document.

    ``gap`` tells for each byte value whether it lies between words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = SPACE) -> None:
        inside = np.zeros(len(data) + 2, dtype=np.int8)
        inside[1:-1] = ~gap[data]
        step = np.diff(inside)
        cuts = offsets[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
        joined = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # a word of one document touches the next one's
        starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
        if len(joined):
            starts, ends = np.sort(np.append(starts, joined)), np.sort(np.append(ends, joined))
        self.starts, self.ends = starts, ends
        self.first = np.searchsorted(starts, offsets)

    def hashes(self, data: np.ndarray) -> np.ndarray:
        return Spans(BYTE_VALUES[data]).hash(self.starts, self.ends)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row, by the window's start."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each part take about ``limit`` bytes, or are one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        for a, b in groups(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), limit):
            yield batch.slice(a, b - a)
