"""Snapshot replacement: whole snapshots switch atomically, failed loads change nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from valuerank.sources.snapshots import RejectedLoad, SnapshotStore

LOADED = dt.datetime(2026, 12, 24, 1, 0, 0)


def _store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="valuerank-store-"))


def _load(spark, keys):
    return spark.createDataFrame([(k, f"p{k}") for k in keys], "k int, player string")


def test_replace_keeps_only_the_new_snapshot(spark):
    store = _store(spark)
    assert store.replace("t", _load(spark, [1, 2]), loaded_at=LOADED) == 2
    first_ids = {r["id"] for r in store.read("t").collect()}
    assert store.replace("t", _load(spark, [2, 3]), loaded_at=LOADED) == 2
    rows = store.read("t").collect()
    assert sorted(r["k"] for r in rows) == [2, 3]
    assert {r["updated_at"] for r in rows} == {LOADED}
    ids = [r["id"] for r in rows]
    assert len(set(ids)) == 2 and not set(ids) & first_ids
    assert store.read("t").columns == ["id", "k", "player", "updated_at"]


def test_null_name_is_rejected_and_old_snapshot_stays(spark):
    store = _store(spark)
    store.replace("t", _load(spark, [1, 2]), loaded_at=LOADED, name_column="player")
    before = store.current_path("t")
    bad = spark.createDataFrame([(3, "p3"), (4, None)], "k int, player string")
    with pytest.raises(RejectedLoad):
        store.replace("t", bad, loaded_at=LOADED, name_column="player")
    assert store.current_path("t") == before
    assert len(os.listdir(f"{store.root}/t")) == 1  # No file of the refused load was written.
    assert sorted(r["k"] for r in store.read("t").collect()) == [1, 2]


def test_empty_and_blank_names_are_not_null(spark):
    store = _store(spark)
    ok = spark.createDataFrame([(1, ""), (2, " ")], "k int, player string")
    assert store.replace("t", ok, name_column="player") == 2


def test_adopted_table_is_readable_then_replaced(spark, small_dir):
    store = _store(spark)
    store.adopt("salaries", f"{small_dir}/salaries.parquet")
    old = store.read("salaries")
    old_max = old.agg({"id": "max"}).collect()[0][0]
    store.replace("salaries", old.drop("id", "updated_at").limit(5), loaded_at=LOADED)
    new = store.read("salaries").collect()
    assert len(new) == 5 and min(r["id"] for r in new) > old_max


def test_missing_table_raises(spark):
    with pytest.raises(KeyError):
        _store(spark).read("nothing")


def test_load_time_is_stored_as_given_in_any_time_zone(spark, monkeypatch):
    from valuerank.sources.snapshots import add_audit_columns

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        row = add_audit_columns(spark.range(1).select(F.lit(1).alias("x")), dt.datetime(2026, 12, 1, 1, 0))
        assert row.select(F.col("updated_at").cast("string")).first()[0] == "2026-12-01 01:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()


def test_several_tables_switch_together_or_not_at_all(spark):
    store = _store(spark)
    assert store.replace_all({"a": _load(spark, [1]), "b": _load(spark, [1, 2])}) == {"a": 1, "b": 2}
    written = store.write({"a": _load(spark, [3]), "b": _load(spark, [4])})
    assert [store.read(t).count() for t in "ab"] == [1, 2]  # Written, but not published.
    bad = spark.createDataFrame([(5, None)], "k int, player string")
    with pytest.raises(RejectedLoad):
        store.replace_all({"a": _load(spark, [5]), "b": bad}, name_columns={"b": "player"})
    assert [store.read(t).count() for t in "ab"] == [1, 2]
    store.publish(written)
    assert [store.read(t).first().k for t in "ab"] == [3, 4]


def test_declared_types_hold_for_every_load(spark):
    store = _store(spark)
    declared = StructType.fromDDL("id long, k long, player string, x double, updated_at timestamp_ntz")
    assert store.create({"t": declared}, {"t": "player"}) == ["t"]
    assert store.read("t").schema == declared and store.read("t").count() == 0
    # Whole numbers convert, whatever the order of columns.
    store.replace("t", spark.createDataFrame([(1, "p", 2)], "x int, player string, k int"))
    assert store.create({"t": declared}) == [] and store.read("t").schema == declared
    assert store.read("t").drop("id", "updated_at").first() == (2, "p", 1.0)
    for load in ("text string, player string, k int", "x string, player string, k int"):
        with pytest.raises(RejectedLoad):
            store.replace("t", spark.createDataFrame([("1", "p", 2)], load))
    with pytest.raises(RejectedLoad):
        store.replace("t", spark.createDataFrame([(1, None, 2)], "x int, player string, k int"))
    assert store.read("t").count() == 1
