"""Near and exact duplicates against brute force on small tables."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from valuerank.llm import near_duplicates as near
from valuerank.llm.components import components
from valuerank.llm.exact_duplicates import exact_duplicates
from valuerank.llm.near_duplicates import near_duplicates

SCHEMA = "lang string, doc_id long, text string, component_id string, kept string"


def _texts() -> dict[int, str | None]:
    """Made-up texts: families of edited copies around the threshold, repeats and odd rows."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 6)))
    texts: dict[int, str | None] = {1000: None, 1001: "", 1002: " \n ", 1003: "One", 1004: "one", 1005: "one two", 1006: "ÉÉ É"}
    for family in range(12):
        base = [word() for _ in range(rng.choice([3, 40, 200]))]
        for copy in range(12):
            words = [word() if rng.random() < 0.012 * copy else w for w in base]
            texts[family * 20 + copy] = rng.choice([" ", "\n ", "\t"]).join(words)
    texts[990] = "long " * 200_000
    return texts


def _rows(spark, texts):
    return spark.createDataFrame([("xx", i, t, "clash", "clash") for i, t in texts.items()], SCHEMA)


def _expected_groups(texts, size):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i], group[i] == i) for i in texts}


def test_near_duplicates_match_brute_force(spark):
    texts = _texts()
    for size in (2, 5):
        assert {tuple(r) for r in near_duplicates(_rows(spark, texts), size).collect()} == _expected_groups(texts, size)


def test_near_duplicates_in_buckets_of_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_ROWS", 3)
    texts = _texts()
    assert {tuple(r) for r in near_duplicates(_rows(spark, texts), 2).collect()} == _expected_groups(texts, 2)


def test_a_large_family_around_the_threshold_loses_no_link(spark):
    # Made-up texts: 1,600 copies of one text, each with 2 to 6 of its 100 words replaced.
    rng = np.random.default_rng(3)
    words = np.tile(np.arange(100), (1600, 1))
    for row in words:
        spots = rng.choice(100, rng.integers(2, 7), replace=False)
        row[spots] = rng.integers(100, 130, len(spots))
    pairs = words[:, :-1] * 130 + words[:, 1:]
    holds = np.zeros((1600, 130 * 130), np.float32)
    np.put_along_axis(holds, pairs, 1, axis=1)
    holds = holds[:, holds.any(axis=0)]
    common, sizes = holds @ holds.T, holds.sum(axis=1)
    linked = 100 * common >= 80 * (sizes[:, None] + sizes - common)
    group = np.arange(1600)
    while True:
        lowest = np.where(linked, group, 1600).min(axis=1)
        if (lowest == group).all():
            break
        group = lowest
    assert 100 < len(set(group.tolist())) < 1500
    texts = {i: " ".join(f"w{w}" for w in row) for i, row in enumerate(words.tolist())}
    found = near_duplicates(_rows(spark, texts), 2).select("doc_id", "component_id").collect()
    assert dict(found) == dict(enumerate(group.tolist()))


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    for size in (1, 30, 500, 100_000):
        shared, left, right = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in (size, size // 7, size // 5))
        a, b = (np.frombuffer(near.odd_sketch(np.concatenate((shared, own))), np.uint8) for own in (left, right))
        short = min(len(a), len(b))
        a, b = (np.bitwise_xor.reduce(x.reshape(-1, short), axis=0) for x in (a, b))
        assert np.bitwise_count(a ^ b).sum() <= len(left) + len(right)


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(_rows(spark, {})).collect() == []


def test_exact_duplicates_match_brute_force(spark):
    texts = _texts() | {2000: "one\ttwo", 2001: "onetwo", 2002: "o n e t w o", 2003: " \t"}
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts.items()}
    expected = set()
    for i in texts:
        same = [j for j in texts if bare[j] == bare[i]]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        expected.add((i, keep, len(same), keep == i, hashlib.sha256(bare[i].encode()).hexdigest()))
    assert {tuple(r) for r in exact_duplicates(_rows(spark, texts)).collect()} == expected
    assert exact_duplicates(_rows(spark, {})).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (7, 3), (139, 60)]
    rows = spark.createDataFrame(links, "a long, b long")
    for task_links in (1000, 30):
        assert dict(components(rows, task_links).collect()) == {i: 0 for i in [*range(61), *range(100, 140)]}
