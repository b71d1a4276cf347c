"""Whole text columns as flat byte buffers, and hashed words over them, for Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; a longer word is still hashed whole.
BLOCK = 1 << 20

_STEP = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def return_memory() -> None:
    """Give freed memory back to the machine: Spark keeps its Python processes, and what they hold, for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` on the batches of a partition, which leaves no freed memory behind."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_memory_pool(pa.system_memory_pool())  # Arrow's own pool keeps much of what is freed
        try:
            yield from work(batches)
        finally:
            return_memory()

    return run


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows in one array, and the n + 1 offsets of the rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    text = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return text[offsets[0]:offsets[-1]], offsets - offsets[0]


def byte_slices(column: pa.Array, size: int) -> Iterator[pa.Array]:
    """A text column in slices of about ``size`` bytes; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield column.slice(at, to - at)
        at = to


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    inverse = pow(_STEP, -1, 1 << 64)
    up, down = (np.full(n, x, np.uint64) for x in (_STEP, inverse))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def span_hashes(text: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from each ``first`` place to its ``last`` one, both included."""
    up, down = _powers(max(BLOCK, 1 << max(0, len(text) - 1).bit_length()) + 1)
    sums = np.cumsum((text.astype(np.uint64) + np.uint64(1)) * up[:len(text)])
    before = np.where(first > 0, sums[first - 1], np.uint64(0))
    return _mixed((sums[last] - before) * down[first])


def word_hashes(column: pa.Array, prefix: int | None = None, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a text column, and the n + 1 offsets of the rows among them.

    Words are runs of bytes without ASCII white space; A-Z count as lower case if ``fold``. With
    ``prefix``, only so many bytes of each word count.
    """
    text, offsets = utf8_buffer(column)
    found, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(text):
        end = min(at + BLOCK, len(text))
        while end < len(text):  # a block ends at white space or at the end of a row
            last = np.flatnonzero(_SPACE[text[at:end]])
            row = offsets[np.searchsorted(offsets, end, "right") - 1]
            cut = max(at + last[-1] + 1 if len(last) else at, row)
            if cut > at:
                end = cut
                break
            end = min(end + BLOCK, len(text))
        block = text[at:end]
        word = ~_SPACE[block]
        first, final = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        final[:-1] &= ~word[1:]
        rows = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, end)] - at
        first[rows] = word[rows]
        final[rows - 1] = word[rows - 1]
        s, e = np.flatnonzero(first), np.flatnonzero(final)
        if prefix:
            e = np.minimum(e, s + prefix - 1)
        found.append(span_hashes(_LOWER[block] if fold else block, s, e))
        starts.append(s + at)
        at = end
    return np.concatenate(found), np.searchsorted(np.concatenate(starts), offsets)


def row_ids(offsets: np.ndarray) -> np.ndarray:
    """For each item, the row that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
