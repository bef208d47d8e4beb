"""Words and hashes of many texts at once, computed with numpy over the UTF-8 bytes of an Arrow column.

These helpers run inside Spark tasks (``mapInArrow``). They never build Python strings: a batch of
texts is one byte array plus offsets, a word is a range of bytes, and the hash of any range comes
from prefix sums of a polynomial in 64-bit arithmetic. Memory per step is bounded by ``SLICE``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes worked on at once; a longer text is cut, between words where words are asked for.
SLICE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACES = (0x20, *range(0x09, 0x0E))


def mix(values: np.ndarray, salt: int | np.ndarray = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    if isinstance(salt, np.ndarray):
        x = values + salt.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
    else:
        x = values + np.uint64((salt * 0xD1B54A32D192ED03) % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_values(fold_case: bool) -> np.ndarray:
    """A 64-bit number for every byte; with ``fold_case`` A-Z share the numbers of a-z."""
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix(codes, 7)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to ``size``."""
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


class RangeHasher:
    """Hashes of byte ranges of one array, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_values(fold_case)[data] * up[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]

    def every(self, length: int) -> np.ndarray:
        """Hash of the range of ``length`` bytes from each position where one fits."""
        count = max(0, len(self._sums) - length)
        return (self._sums[length:] - self._sums[:count]) * self._down[:count]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (strings or binary) in a row, and where each text starts; a null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_groups(offsets: np.ndarray, size: int = SLICE) -> Iterator[tuple[int, int]]:
    """Split texts into runs ``(first, last + 1)`` of about ``size`` bytes, one text at least."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without ASCII white space) of texts: starts, ends, hashes, and each text's first word.

    The last array has one entry more than there are texts, so ``first[i]:first[i + 1]`` are the
    words of text ``i``. A slice ends at white space or a text's end, whatever the texts' length.
    """
    space = np.zeros(256, bool)
    space[list(_SPACES)] = True
    gap = space[data]
    head = np.zeros(len(data) + 1, bool)
    head[offsets] = True
    before = np.empty(len(data), bool)
    if len(data):
        before[0], before[1:] = True, gap[:-1]
    starts = np.flatnonzero(~gap & (before | head[:-1]))
    after = np.append(gap[1:], True) if len(data) else gap
    ends = np.flatnonzero(~gap & (after | head[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        base = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, base + SLICE, "right")))
        part = RangeHasher(data[base : ends[upto - 1]], fold_case)
        hashes[done:upto] = mix(part(starts[done:upto] - base, ends[done:upto] - base))
        done = upto
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of each text, and each text's first shingle.

    A text with fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(made)]).astype(np.int64)
    at = np.arange(begin[-1]) - np.repeat(begin[:-1], made) + np.repeat(first[:-1], made)
    limit = np.repeat(first[1:], made)
    out = np.zeros(len(at), np.uint64)
    padded = np.append(hashes, np.uint64(0))
    for k in range(size):
        inside = at + k < limit
        word = padded[np.where(inside, at + k, len(hashes))]
        out = mix(out + np.where(inside, word, np.uint64(0)), k + 1)
    return out, begin


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
