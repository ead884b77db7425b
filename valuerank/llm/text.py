"""Whole-text primitives on Arrow batches: byte buffers, words and 64-bit hashes.

Python stages of this package read documents through ``mapInArrow``. A batch
holds its texts in one contiguous UTF-8 buffer, so words, shingles and windows
of all its documents are found with a few NumPy passes over that buffer
instead of a loop per word. ``text_blocks`` slices batches by bytes, which
bounds the memory of a task whatever the lengths of the documents; a single
longer document is a block of its own.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Those six never occur inside a multi-byte UTF-8
character, so splitting bytes and splitting characters agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = (1 << 20) - 1

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets) for slices of at most ``max_bytes`` of text.

    ``bytes`` is the UTF-8 of the slice's texts end to end, and text ``i``
    is ``bytes[offsets[i]:offsets[i + 1]]``. A null text counts as empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and every other byte as it was."""
    return _LOWER[data]


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's range in those arrays.

    Words of text ``i`` are ``starts[bounds[i]:bounds[i + 1]]`` with their ends.
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~_SPACE[data]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    edge = np.zeros_like(inside)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~inside))
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each sequence ``values[start:end]``, equal for equal sequences.

    It is a polynomial hash from prefix sums, so its cost is one pass over
    ``values`` however much the ranges overlap.
    """
    up, down = _powers(1 << max(20, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return range_hashes(_BYTE_VALUES[data], starts, ends)


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside one text, and each text's range in them."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    ranges = np.concatenate(([0], np.cumsum(counts)))
    starts = np.arange(ranges[-1]) + np.repeat(bounds[:-1] - ranges[:-1], counts)
    return range_hashes(words, starts, starts + size), ranges
