"""Word positions and 64-bit hashes of whole Arrow text columns, with numpy.

A word is a run of characters other than the space and U+0009 to U+000D.
Hashes are polynomial sums modulo 2**64 over the UTF-8 bytes (or over the
hashes of consecutive words), so a window of any length costs three array
steps.  Such sums can agree for long words of a regular pattern, so words of
more than LONG_WORD bytes take a digest instead.  Work arrays are made in
slices; the words of one text are held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 19
#: Bytes of text whose words are held at a time; they take about twenty times as much memory.
CHUNK_BYTES = 1 << 20
#: Rows of a batch whose results are held at a time.
PART_ROWS = 1024
LONG_WORD = 256

_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = _BYTES.copy()
_LOWER[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(length, _BASE, np.uint64), np.full(length, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _span_hashes(
    codes: Callable[[int, int], np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash of ``codes`` over each span; starts and ends must both ascend."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + SLICE, side="right")))
        length = int(ends[j - 1]) - base
        up, down = _powers(SLICE if length <= SLICE else length)
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(codes(base, base + length) * up[:length], out=sums[1:])
        at = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[at]) * down[at]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of consecutive texts: byte spans, hashes, and each text's first word."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    def windows(self, length: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(word index, hash) of every window of ``length`` words inside one text.

        With ``whole_if_shorter`` a text of fewer words counts as one window.
        """
        text_end = np.repeat(self.first[1:], np.diff(self.first))
        at = np.arange(len(self.hashes))
        keep = at + length <= text_end
        if whole_if_shorter:
            short = np.flatnonzero((np.diff(self.first) > 0) & (np.diff(self.first) < length))
            keep[self.first[short]] = True
        at = at[keep]
        ends = np.minimum(at + length, text_end[keep])
        return at, _span_hashes(lambda a, b: self.hashes[a:b], at, ends)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null counts as an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def parts_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of at most ``PART_ROWS``, so that only few results are held at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(start, PART_ROWS)


def read_words(
    column: pa.Array, lower_ascii: bool = False, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, Words]]:
    """Yield (row of the first text, its ``Words``) for runs of whole texts of about ``chunk_bytes``."""
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        part = data[offsets[row] : offsets[end]]
        yield row, _find_words(part, offsets[row : end + 1] - offsets[row], lower_ascii)
        row = end


def _find_words(data: np.ndarray, offsets: np.ndarray, lower_ascii: bool) -> Words:
    inside = ~SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    if len(data):
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    table = _LOWER if lower_ascii else _BYTES
    hashes = _span_hashes(lambda a, b: table[data[a:b]], starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        word = data[starts[i] : ends[i]].tobytes()
        hashes[i] = int.from_bytes(blake2b(word.lower() if lower_ascii else word, digest_size=8).digest())
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes; starts and ends must both ascend."""
    return _span_hashes(lambda a, b: _BYTES[data[a:b]], starts, ends)
