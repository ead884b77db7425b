"""Lookup-table shards: even shares, few moves, whole results."""

from __future__ import annotations

from collections import Counter

import pytest

from valuerank.llm.sharding import assign_shards, fill_table


def test_shares_differ_by_one_slot_and_few_slots_move():
    names = [f"s{i}" for i in range(10)]
    before, after = fill_table(names, 5003), fill_table(names[:-1], 5003)
    shares = Counter(before).values()
    assert sum(shares) == 5003 and max(shares) - min(shares) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * 5003


def test_bad_tables_are_refused():
    for shards, slots in (([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)):
        with pytest.raises(ValueError):
            fill_table(shards, slots)


def test_every_row_is_placed_by_its_key(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (2, None), (None, "z"), (None, "w")], "doc_id long, shard string")
    found = assign_shards(rows, shards=["a", "b", "c"], slots=101).collect()
    assert len(found) == 5
    assert len({r.shard for r in found if r.doc_id == 1}) == 1 == len({r.shard for r in found if r.doc_id is None})
    assert assign_shards(rows.limit(0)).collect() == []
