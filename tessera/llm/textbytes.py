"""Whole texts as byte arrays: word boundaries and hashes for an Arrow batch at a time.

The helpers work inside Spark tasks (``mapInArrow``) on the UTF-8 bytes that
Arrow already holds, so no Python string is made per word. A batch is cut into
pieces of bounded size at document borders; only one document larger than the
bound makes a larger piece. Nothing is ever cut out of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2_000_000

_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes in the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Runs between spaces and the control characters tab to carriage return.
BLANK_SEPARATED = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Runs of digits, letters and non-ASCII characters.
LETTERS_DIGITS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def pieces(texts: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into ``(first row, end row, bytes, offsets)``; null counts as empty.

    ``offsets`` has one entry more than the piece has rows and starts at 0.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if n == 0:
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, where, content = texts.buffers()
    offsets = np.frombuffer(where, dtype=kind)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(content, dtype=np.uint8) if content is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        end = min(n, max(first + 1, end))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


class PrefixHash:
    """Hashes of any substrings of one byte array, each in constant time."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data)
        if len(PrefixHash._powers) < n + 1:
            size = max(n + 1, PIECE_BYTES + 1)
            for name, base in (("_powers", _ODD), ("_inverses", _ODD_INVERSE)):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(PrefixHash, name, np.multiply.accumulate(table))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * PrefixHash._powers[:n], out=self.sums[1:])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Unscrambled hashes of ``data[start:end]``; compare them only between equal lengths."""
        return (self.sums[end] - self.sums[start]) * PrefixHash._inverses[start]

    def windows(self, length: int) -> np.ndarray:
        """Unscrambled hash of every substring of ``length`` bytes, by start."""
        count = len(self.sums) - length
        if count <= 0:
            return np.zeros(0, np.uint64)
        return (self.sums[length:] - self.sums[:count]) * PrefixHash._inverses[:count]


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first word of each document)``; the last has one entry more than documents."""
    inside = table[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    before[borders] = False
    after[borders - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word."""
    return mix(PrefixHash(data).raw(starts, ends) + (ends - starts).astype(np.uint64))


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``data[start:end]`` of every pair as binary values; the pairs are in order and don't overlap."""
    if len(starts) == 0:
        return pa.array([], pa.binary())
    borders = np.column_stack([starts, ends]).ravel()
    kind, width = (pa.binary(), np.int32) if len(data) < 1 << 31 else (pa.large_binary(), np.int64)
    buffers = [None, pa.py_buffer(borders.astype(width)), pa.py_buffer(np.ascontiguousarray(data))]
    between = pa.Array.from_buffers(kind, len(borders) - 1, buffers)
    return between.take(pa.array(np.arange(0, len(borders) - 1, 2)))


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start:start + length]`` of every pair, one after another."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - ends + lengths, lengths)
    return values[shift + np.arange(len(shift))]
