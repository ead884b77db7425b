"""The pieces that byte-level BPE encodes on their own.

The split pattern of the public rank files separates contractions, letters,
numbers, other signs and white space, with one leading space kept at a word:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A match depends only on the kinds of neighbouring characters, so the starts of
all matches of a block of texts follow from a few comparisons of whole arrays.
Most pieces of a corpus repeat: ``distinct_pieces`` hands each block's different
pieces to a tokenizer once and tells where they stand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from valuerank.llm.text import text_blocks, word_hashes

#: Pieces whose ids a worker remembers.
REMEMBERED = 500_000

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for match in regex.finditer(pattern, points):
            first, last = ord(match[0][0]), ord(match[0][-1])
            kinds[first:last + 1] = kind
    return kinds


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where pieces of a block's texts start, and each text's range in them.

    ``data`` and ``offsets`` are a block as ``text_blocks`` yields it. Every
    byte belongs to a piece, so a piece ends where the next one starts.
    """
    places = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(points)
    # One position more than there are characters, and another for what follows it.
    kinds = np.full(n + 4, _SPACE, np.uint8)
    kinds[:n] = _kinds()[points]
    chars = np.zeros(n + 4, np.uint32)
    chars[:n] = points
    edge = np.zeros(n + 4, bool)
    edge[np.searchsorted(places, offsets)] = True
    edge[n:] = True

    space = kinds == _SPACE
    last_kind, last_char = np.roll(kinds, 1), np.roll(chars, 1)
    word_next = np.roll(~space & ~edge, -1)
    starts = edge | np.where(space, (last_kind != _SPACE) | word_next, (kinds != last_kind) & (last_char != 0x20))

    # A contraction starts a piece at its apostrophe and ends it behind its letters.
    marks = np.flatnonzero(starts[:n] & (points == ord("'")))
    one, two = chars[marks + 1], chars[marks + 2]
    inside = ~edge[marks + 1]
    short = marks[inside & np.isin(one, [ord(c) for c in "stmd"])]
    pair = inside & ~edge[marks + 2]
    long = marks[pair & (((two == ord("e")) & np.isin(one, [ord("r"), ord("v")])) | ((one == ord("l")) & (two == ord("l"))))]
    starts[short + 1], starts[short + 2] = False, True
    starts[long + 1], starts[long + 2], starts[long + 3] = False, False, True

    begin = places[np.flatnonzero(starts[:n])]
    return begin, np.searchsorted(begin, offsets)


def distinct_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(begin, end, hashes, places, bounds) of a block of texts.

    ``data[begin:end]`` are the different pieces, and ``hashes`` their 64-bit
    hashes in ascending order. Text ``i`` is made of the pieces at
    ``places[bounds[i]:bounds[i + 1]]``.
    """
    begin, bounds = piece_starts(data, offsets)
    end = np.append(begin[1:], len(data))
    hashes, first, places = np.unique(word_hashes(data, begin, end), return_index=True, return_inverse=True)
    return begin[first], end[first], hashes, places, bounds


class IdTable:
    """Encodes blocks of texts to one array of ids by ``encode``, which gives the ids of one piece.

    The ids of all pieces met lie end to end in one array, so that known pieces
    cost a few array look-ups a block.
    """

    def __init__(self, encode: Callable[[bytes], list[int]]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._first = self._size = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def _learn(self, text: bytes, begin: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> None:
        """Add those of a block's pieces that are not known yet."""
        at = np.searchsorted(self._hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self._hashes)
        known[inside] = self._hashes[at[inside]] == hashes[inside]
        new = np.flatnonzero(~known)
        ids = [self._encode(text[a:b]) for a, b in zip(begin[new].tolist(), end[new].tolist())]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        self._hashes = np.insert(self._hashes, at[new], hashes[new])
        self._first = np.insert(self._first, at[new], len(self._ids) + np.cumsum(size) - size)
        self._size = np.insert(self._size, at[new], size)
        self._ids = np.concatenate((self._ids, np.fromiter(chain.from_iterable(ids), np.int32, int(size.sum()))))

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """(rows, ids, bounds): text ``i`` of the rows has ``ids[bounds[i]:bounds[i + 1]]``."""
        for rows, data, offsets in text_blocks(batches):
            begin, end, hashes, places, bounds = distinct_pieces(data, offsets)
            if len(self._ids) > 4 * REMEMBERED:
                self._forget()
            self._learn(data.tobytes(), begin, end, hashes)
            known = np.searchsorted(self._hashes, hashes)[places]
            size = self._size[known]
            ends = np.concatenate(([0], np.cumsum(size)))
            yield rows, self._ids[np.repeat(self._first[known] - ends[:-1], size) + np.arange(ends[-1])], ends[bounds]


class PieceMemory:
    """Encodes blocks of texts by ``encode``, which gives the ids of one piece, and remembers frequent pieces."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        self._encode = encode
        #: Ids by the hash of their piece: the pieces met lately, and those met before them.
        self._lately: dict[int, list[int]] = {}
        self._before: dict[int, list[int]] = {}

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[int]], list[list[int]]]]:
        """(rows, ids, texts): the ids of a block's different pieces, and which of these make up each text."""
        for rows, data, offsets in text_blocks(batches):
            begin, end, hashes, places, bounds = distinct_pieces(data, offsets)
            raw = data.tobytes()
            pieces = (raw[a:b] for a, b in zip(begin.tolist(), end.tolist()))
            keys, lately, before = hashes.tolist(), self._lately.get, self._before.get
            ids = [lately(k) or before(k) or self._encode(p) for k, p in zip(keys, pieces)]
            self._lately.update(zip(keys, ids))
            if 2 * len(self._lately) > REMEMBERED:
                self._lately, self._before = {}, self._lately
            order, cuts = places.tolist(), bounds.tolist()
            yield rows, ids, [order[a:b] for a, b in zip(cuts, cuts[1:])]
