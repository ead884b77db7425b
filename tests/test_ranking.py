"""Mid-ranks: golden cases, and both strategies against pandas on random data."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from valuerank.operators.ranking import composite_rank, first_row_per_key, mid_rank


def _ranks(spark, scores, descending=True, strategy="window", groups=None, partitions=None):
    groups = groups or ["g"] * len(scores)
    rows = [(i, g, None if s is None else float(s)) for i, (g, s) in enumerate(zip(groups, scores))]
    df = spark.createDataFrame(rows, "i int, g string, s double")
    out = mid_rank(df, "s", "r", by=["g"], descending=descending, strategy=strategy,
                   partitions=partitions)
    return [r["r"] for r in out.orderBy("i").collect()]


@pytest.mark.parametrize("strategy", ["window", "partitioned"])
def test_golden(spark, strategy):
    assert _ranks(spark, [9, 5, 5, 5, 1], strategy=strategy) == [1, 3, 3, 3, 5]
    assert _ranks(spark, [7, 7, 7], strategy=strategy) == [2, 2, 2]
    assert _ranks(spark, [2, None, 1], strategy=strategy) == [1, None, 2]
    assert _ranks(spark, [1, 2, 2, 3], descending=False, strategy=strategy) == [1, 2, 2, 4]
    assert _ranks(spark, [math.inf, 0.0, -0.0, -math.inf], strategy=strategy) == [1, 2, 2, 4]


def _pandas_mid(scores, groups, descending):
    df = pd.DataFrame({"g": groups, "s": scores})
    df["s"] = df["s"].where(df["s"] != 0, 0.0)
    r = df.groupby("g")["s"].rank(ascending=not descending, method="average")
    return [None if pd.isna(x) else int(x) for x in r]


scores_st = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]),
              st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5, 2.0, math.inf, -math.inf]),
                        st.integers(-5, 5).map(float))),
    min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(data=scores_st, descending=st.booleans(), partitions=st.integers(1, 7))
def test_strategies_agree_with_pandas(spark, data, descending, partitions):
    groups = [g for g, _ in data]
    scores = [s for _, s in data]
    expected = _pandas_mid(scores, groups, descending)
    assert _ranks(spark, scores, descending, "window", groups) == expected
    assert _ranks(spark, scores, descending, "partitioned", groups, partitions) == expected


def test_hot_group_split_across_partitions(spark):
    # One group holds most rows; the partitioned path spreads it over slices.
    scores = [float(i % 37) for i in range(3000)] + [1.0, 2.0]
    groups = ["hot"] * 3000 + ["cold", "cold"]
    expected = _pandas_mid(scores, groups, True)
    assert _ranks(spark, scores, True, "partitioned", groups, partitions=6) == expected


def test_composite_rank(spark):
    df = spark.createDataFrame([(1, 1, 2), (2, 3, 3), (3, 3, 4), (4, 3, 1), (5, None, 1)],
                               "i int, a int, b int")
    out = composite_rank(df, ["a", "b"], "c", strategy="window").orderBy("i")
    assert [r["c"] for r in out.collect()] == [1, 3, 4, 2, None]


def test_first_row_per_key_nulls_last(spark):
    df = spark.createDataFrame([("x", None, "p2"), ("x", 2, "p1"), ("x", 2, "p0"), ("y", None, "q")],
                               "k string, r int, v string")
    out = first_row_per_key(df, ["k"], [("r", True), ("v", True)]).orderBy("k").collect()
    assert [(r["k"], r["r"], r["v"]) for r in out] == [("x", 2, "p0"), ("y", None, "q")]


def test_no_single_partition_window(spark):
    df = spark.range(100).select(F.lit("g").alias("g"), (F.col("id") % 7).cast("double").alias("s"))
    out = mid_rank(df, "s", "r", by=["g"], strategy="partitioned")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
