"""Reports and matching jobs against their reference SQL."""

from __future__ import annotations

import pytest

from valuerank.operators.matching import unmatched_names
from valuerank.sources.tables import StoredTables


def test_unmatched_names_fold_each_source_once(spark, small_dir):
    t = StoredTables(spark, small_dir)
    plan = unmatched_names(t.advanced(), t.salaries(), t.minutes())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 3
