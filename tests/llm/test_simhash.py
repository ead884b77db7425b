"""SimHash fingerprints and their groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from valuerank.llm.simhash import fingerprint_links, link_bucket, simhash_groups

SCHEMA = "mark string, doc_id long, text string, component_id string"


def _fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(marks: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in marks}
    for a in marks:
        for b in marks:
            if a < b and (marks[a] ^ marks[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def _texts() -> dict[int, str | None]:
    """Made-up texts: families of lightly edited copies, repeats, short and blank ones."""
    rng = random.Random(3)
    texts: dict[int, str | None] = {500: None, 501: "", 502: " \t\n", 503: "One", 504: "one\n", 505: "one Two", 506: "ÉA é  É x"}
    for family in range(10):
        base = [f"w{rng.randrange(400)}" for _ in range(120)]
        for copy in range(12):
            words = [f"e{rng.randrange(9)}" if rng.random() < 0.004 * copy else w for w in base]
            texts[family * 20 + copy] = rng.choice([" ", " \n", "\t"]).join(words)
    return texts | {900: "a b c " * 60_000}


def test_fingerprints_and_groups_match_brute_force(spark):
    texts = _texts()
    marks = {i: _fingerprint(t) for i, t in texts.items()}
    groups = _groups(marks)
    assert len(set(groups.values())) < len(set(marks.values()))
    rows = spark.createDataFrame([("clash", i, t, "clash") for i, t in texts.items()], SCHEMA)
    expected = {(i, f"{marks[i]:016x}", groups[i]) for i in texts}
    assert {tuple(r) for r in simhash_groups(rows).collect()} == expected
    # Buckets of any size cut again find the same.
    assert {tuple(r) for r in simhash_groups(rows, bucket_nodes=1).collect()} == expected


def test_every_way_to_differ_in_three_bits_is_linked(spark):
    rng = random.Random(5)
    marks = {}
    for pair in range(400):
        base = rng.getrandbits(64)
        other = base
        for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 3, 4])):
            other ^= 1 << bit
        marks |= {2 * pair: base, 2 * pair + 1: other}
    signed = lambda x: x - (x >> 63 << 64)
    rows = spark.createDataFrame([(i, signed(m)) for i, m in marks.items()], "node long, mark long").repartition(3)
    expected = {(2 * p, 2 * p + 1) for p in range(400) if (marks[2 * p] ^ marks[2 * p + 1]).bit_count() <= 3}
    for size in (2048, 1):
        assert {tuple(sorted(r)) for r in fingerprint_links(rows, size).collect()} == expected


def test_a_bucket_gives_fewer_links_than_nodes():
    # All 12-bit values: a group in which nearly every node has hundreds of links.
    marks = np.arange(1 << 12, dtype=np.uint64)
    links = link_bucket(marks)
    assert len(links) == len(marks) - 1 and {b for _, b in links} == set(range(1, len(marks)))


def test_empty_table_and_rows_without_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash_groups(empty).collect() == []
    rows = spark.createDataFrame([("", None, "a b c", ""), ("", 4, "A b\nc", ""), ("", None, "x y z v w", "")], SCHEMA)
    assert sorted((r.doc_id is None, r.component_id is None) for r in simhash_groups(rows).collect()) == [
        (False, False), (True, False), (True, True)]
