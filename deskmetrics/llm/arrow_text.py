"""Whole columns of text as NumPy arrays of UTF-8 bytes.

Tasks receive Arrow batches.  These helpers look at a batch's text buffer
directly, so that finding words and hashing them costs a few vector
operations per megabyte instead of Python work per document.  Words are
maximal runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that are no part of a term: all ASCII but letters.
NO_LETTER = np.array([c < 0x80 and not chr(c).isalpha() for c in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_RNG = np.random.default_rng(20240229)
BYTE_CODE = _RNG.integers(0, 2**64, (2, 256), dtype=np.uint64)
WORD_BASE = (0x9E3779B97F4A7C13, 0xD6E8FEB86659FD93)
LOW = 4096


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and the offset of each text in it (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch's rows in order, in pieces of about ``limit`` bytes of text (one row at least).

    Workers outlive their tasks, so what Arrow's allocator keeps for reuse goes back to the system after each batch.
    """
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(size, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges[:-1], edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def word_bounds(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text (and after all); ``outside`` marks the bytes between words."""
    full = ~outside[data]
    first, last = full.copy(), full.copy()
    first[1:] &= ~full[:-1]
    last[:-1] &= ~full[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    first[edge] = full[edge]
    last[edge - 1] = full[edge - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def coded_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Every term of the texts in order, as the number of its text and its place in the array of distinct terms.

    Terms are maximal runs of letters and characters beyond ASCII; only A-Z is lower-cased.
    """
    data, offsets = text_bytes(column)
    starts, ends, before = word_bounds(data, offsets, NO_LETTER)
    size = ends - starts
    at = np.concatenate([[0], np.cumsum(size)])
    joined = _LOWER[data[np.arange(at[-1]) + np.repeat(starts - at[:-1], size)]]
    coded = pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(at), pa.py_buffer(joined)]).dictionary_encode()
    return np.repeat(np.arange(len(column)), np.diff(before)), coded.indices.to_numpy().astype(np.int64), coded.dictionary


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a fixed bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's bytes; ``kind`` 0 and 1 are independent hashes."""
    out = np.zeros(len(starts), np.uint64)
    low, i = powers(WORD_BASE[kind], LOW), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + (SLICE_BYTES >> 2))))
        length = ends[i:j] - starts[i:j]
        at = np.concatenate([[0], np.cumsum(length)])
        inside = np.arange(at[-1]) - np.repeat(at[:-1], length)
        codes = BYTE_CODE[kind][data[inside + np.repeat(starts[i:j], length)]] * low[inside % LOW]
        if length.max() > LOW:
            codes *= powers(pow(WORD_BASE[kind], LOW, 2**64), int(length.max()) // LOW + 1)[inside // LOW]
        out[i:j] = mixed(np.add.reduceat(codes, at[:-1]) + length.astype(np.uint64))
        i = j
    return out


def run_hashes(words: np.ndarray, length: int, at: np.ndarray | None = None, kind: int = 0) -> np.ndarray:
    """A hash of ``length`` consecutive words from each position in ``at`` (default: all that fit)."""
    if at is None:
        at = np.arange(max(0, len(words) - length + 1))
    out = np.zeros(len(at), np.uint64)
    for k in range(length):
        out = out * np.uint64(WORD_BASE[kind]) + words[at + k]
    return mixed(out)
