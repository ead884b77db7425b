"""Removal of repeated passages against brute force on made-up texts."""

from __future__ import annotations

import random

import pytest

from valuerank.llm.repeated_passages import remove_repeats


def _expected(texts, size):
    words = {i: [w for w in (t or "").encode().split()] for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][k:k + size]), i)
    rows = set()
    for i, ws in words.items():
        gone = {k + j for k in range(len(ws) - size + 1) if first[tuple(ws[k:k + size])] < i for j in range(size)}
        rows.add((i, len(ws), len(gone), b" ".join(w for k, w in enumerate(ws) if k not in gone).decode()))
    return rows


@pytest.mark.parametrize("size,seed", [(50, 10), (6, 2)])
def test_repeats_match_brute_force(spark, size, seed):
    rng = random.Random(size)
    word = lambda: rng.choice(["a", "b", "Ä", "cc", "dé", "e,", "f", "g"]) + rng.choice("xyz1234") * rng.randint(0, 2)
    passages = [[word() for _ in range(n)] for n in (size - 1, size, size + 1, 3 * size, 8 * size)]
    texts: dict[int, str | None] = {500: None, 501: "", 502: " \n", 503: "x " * 400, 504: "x " * (size - 1), 505: "y " + "x " * 60}
    for i in range(150):
        parts = [[word() for _ in range(rng.randint(0, 2 * size))] for _ in range(3)]
        parts[1:1] = [rng.choice(passages) for _ in range(rng.randint(0, 2))]
        texts[i] = rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p)
    texts[600], texts[601], texts[-5] = texts[3], texts[3], texts[9]
    rows = spark.createDataFrame([("clash", i, t) for i, t in texts.items()], "words string, doc_id long, text string")
    assert {tuple(r) for r in remove_repeats(rows, size, seed).collect()} == _expected(texts, size)
    assert remove_repeats(rows.limit(0)).collect() == []
