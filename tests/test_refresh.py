"""Refreshes: what a run stores is what reports read, whatever runs failed before it."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from comparing import spark_rows

from valuerank.plans import metrics
from valuerank.sources.snapshots import SnapshotStore
from valuerank.sources.tables import METRICS, RAW_TABLES, StoredTables

FIRST, SECOND = dt.datetime(2026, 12, 24, 1), dt.datetime(2026, 12, 25, 1)


@pytest.fixture(scope="module")
def pages(spark, small_dir):
    return StoredTables(spark, small_dir).pages()


def _contents(store):
    return {t: spark_rows(store.read(t).drop("id", "updated_at")) for t in (*RAW_TABLES, METRICS)}


def test_kept_tables_are_read_once_and_follow_a_refresh(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="valuerank-store-"))
    load = lambda name: spark.createDataFrame([(name,)], "player string")
    store.replace("t", load("old"))
    tables = StoredTables(spark, store.root, keep=True)
    first = tables.table("t")
    assert first.first().player == "old" and tables.table("t") is first and first.is_cached
    store.replace("t", load("new"))
    assert tables.table("t").first().player == "new" and not first.is_cached
    tables.release()
    assert not tables._kept
