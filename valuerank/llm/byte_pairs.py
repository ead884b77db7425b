"""Byte-level BPE in linear time by longest matches and backtracking.

Bytes are mapped to the Latin-1 characters of the same value, so an
Aho-Corasick automaton over all tokens finds the longest match at a place. The
encoder takes it, or a shorter token where that does not fit its neighbour. A sequence of
tokens is what merging by rank gives exactly when every two neighbours, joined
and merged on their own, give themselves back; that test is remembered for each
pair. A prefix has one such sequence only, so a place from which no token leads
on is never tried again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from valuerank.llm.pieces import IdTable, PieceMemory

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Pairs of tokens that a worker remembers before it starts afresh.
REMEMBERED = 500_000


class BytePairs:
    """Encodes pieces of bytes by a table of token ranks, which are also the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._fits: dict[tuple[int, int], bool] = {}
        #: No match is longer, so the automaton never needs more of a piece.
        self._reach = max(map(len, ranks), default=0)
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._automaton.add_word(token.decode("latin-1"), rank)
        self._automaton.make_automaton()

    def merge(self, piece: bytes) -> list[int]:
        """Merge the adjacent pair of lowest rank, the first of equals, until none is a token."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            joined = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            lowest = min(joined)
            if lowest == len(self.ranks):
                break
            i = joined.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def fits(self, a: int, b: int) -> bool:
        """Whether merging leaves tokens ``a`` and ``b`` side by side as they are."""
        known = self._fits.get((a, b))
        if known is None:
            if len(self._fits) >= REMEMBERED:
                self._fits.clear()
            known = self._fits[a, b] = self.merge(self.tokens[a] + self.tokens[b]) == [a, b]
        return known

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        text = piece.decode("latin-1")
        tokens, fits, longest = self._tokens, self._fits, self._automaton.longest_prefix
        ids: list[int] = []
        places: list[int] = []
        # The longest token to try at a place that was left once, and places that lead nowhere.
        shorter: dict[int, int] = {}
        dead: set[int] = set()
        at, size = 0, longest(text[:self._reach])
        while at < len(text):
            while size:
                token = tokens.get(text[at:at + size])
                if token is not None and at + size not in dead:
                    if not ids or (fits.get((ids[-1], token)) or self.fits(ids[-1], token)):
                        break
                size -= 1
            if size:
                ids.append(token)
                places.append(at)
                shorter[at] = size - 1
                at += size
                size = longest(text[at:at + self._reach])
            else:
                dead.add(at)
                ids.pop()
                at = places.pop()
                size = shorter[at]
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def load_ranks(path: str) -> BytePairs:
    """The encoder of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


@lru_cache(maxsize=2)
def _memory(path: str) -> PieceMemory:
    return PieceMemory(load_ranks(path).encode)


@lru_cache(maxsize=2)
def _table(path: str) -> IdTable:
    return IdTable(load_ranks(path).encode)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``: the token ids of the whole text.

    ``docs`` has a ``doc_id`` and a ``text``; other columns are ignored.
    ``path`` names a rank file that every executor can open. A null text counts
    as empty and has no ids.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, bounds in _table(path).encode(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(bounds.astype(np.int32), ids)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """(doc_id, decoded): the bytes that the ``ids`` of every row stand for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_ranks(path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([coder.decode(x or []) for x in batch.column(1).to_pylist()], pa.binary())],
                ["doc_id", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, decoded binary")


def fingerprint_encodings(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): what encoding and decoding every text gives.

    The digests are taken where the ids are made, so the ids do not travel:
    ``ids_sha256`` over the decimal ids joined by commas, ``decoded_sha256``
    over the decoded bytes. Rows are handled as in ``encode_texts``.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = load_ranks(path).decode
        for rows, ids, texts in _memory(path).encode(batches):
            sizes, written, decoded = list(map(len, ids)), [",".join(map(str, x)) for x in ids], list(map(decode, ids))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([sum(map(sizes.__getitem__, t)) for t in texts], pa.int64()),
                 pa.array([hashlib.sha256(",".join(map(written.__getitem__, t)).encode()).hexdigest() for t in texts], pa.string()),
                 pa.array([hashlib.sha256(b"".join(map(decoded.__getitem__, t))).hexdigest() for t in texts], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def fingerprint_encodings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode ``documents`` by the multilingual rank file in the folder ``TOKENIZER_DIR``."""
    return fingerprint_encodings(spark.read.parquet(f"{folder}/documents.parquet"),
                                 os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
