"""Byte-level BPE against the tiktoken library, and back to the bytes."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken

from valuerank.llm import pieces, text
from valuerank.llm.byte_pairs import RANKS, decode_ids, encode_texts, fingerprint_encodings, load_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def test_same_ids_as_tiktoken_and_the_same_bytes_back(spark, path):
    rng = random.Random(3)
    signs = ["'", "s", "re", "ll", "ve", " ", "  ", "\n", "\t", "a", "Zu", "12", "²", "!", "é", "漢字", "　", "\x1c", "\x85", "😀", "́"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [None, "", "x" * 50_000, "I'll say it's 'tis", "<|endoftext|>"]
    rows = spark.createDataFrame([("clash", i, t) for i, t in enumerate(texts)], "ids string, doc_id long, text string")
    coder = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=load_ranks(path).ranks, special_tokens={})
    expected = {i: coder.encode_ordinary(t or "") for i, t in enumerate(texts)}
    encoded = encode_texts(rows, path)
    assert dict(map(tuple, encoded.collect())) == expected
    assert {r.doc_id: bytes(r.decoded).decode() for r in decode_ids(encoded, path).collect()} == {i: t or "" for i, t in enumerate(texts)}
    for row in fingerprint_encodings(rows, path).collect():
        ids = expected[row.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_ids_stay_right_when_remembered_pieces_are_forgotten(spark, path, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 1)
    monkeypatch.setattr(text, "BLOCK_BYTES", 64)
    coder = load_ranks(path)
    texts = ["one two three", "two three four " * 9, "", "five one"] * 5
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    found = [ids[a:b].tolist() for _, ids, bounds in pieces.IdTable(coder.encode).encode(iter([batch.slice(i, 1) for i in range(len(texts))]))
             for a, b in zip(bounds, bounds[1:])]
    assert [coder.decode(ids).decode() for ids in found] == texts and found[:4] == found[4:8]


def test_long_pieces_take_no_more_than_their_reach(path):
    # A piece without a break is never handed to the automaton as a whole.
    coder = load_ranks(path)
    piece = b"abcdefghijklmnopqrstuvwxyz" * 20_000
    reach, automaton = max(map(len, coder.ranks)), coder._automaton

    class Watch:
        def longest_prefix(self, text):
            assert len(text) <= reach
            return automaton.longest_prefix(text)

    coder._automaton = Watch()
    try:
        assert coder.decode(coder.encode(piece)) == piece
    finally:
        coder._automaton = automaton


def test_empty_table(spark, path):
    assert fingerprint_encodings(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
