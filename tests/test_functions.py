"""Golden cases for the column expressions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from valuerank.functions import (
    guarded_divide,
    name_key,
    parse_currency,
    round_half_even,
    to_number,
    two_point_pct,
)

NAME_CASES = [
    ("Milo Perić", "milo peric"),
    ("Sam Vale Jr.", "sam vale"),
    ("Sam Vale Sr", "sam vale"),
    ("Sam Vale III", "sam vale"),
    ("Sam Vale Ⅲ", "sam vale"),
    ("SAM VALE JR.", "sam vale jr."),
    ("Sam Vale V", "sam vale v"),
    ("Sam Vale Jr. II", "sam vale jr."),
    ("Sam Vale, Jr.", "sam vale,"),
    ("Søren Đurić", "sren uric"),
    ("D’Arcy", "darcy"),
    ("D'Arcy", "d'arcy"),
    ("Иван", ""),
    ("\tSam  Vale   ", "sam  vale"),
    ("Sam Vale\x1fJr", "sam vale"),
    ("Jr.", "jr."),
    (None, None),
]


def _one_col(spark, values, dtype=StringType()):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("x", dtype)]))


def test_name_keys(spark):
    df = _one_col(spark, [n for n, _ in NAME_CASES])
    got = [r[0] for r in df.select(name_key("x")).collect()]
    assert got == [k for _, k in NAME_CASES]


def test_to_number(spark):
    texts = [".385", "1e3", "", " ", "1d", "NaN", "1,000", "+2", "-0.5", "inf", "-Infinity",
             "0x1p3", "1_000", " 7 ", None, "1.", "Salary"]
    got = [r[0] for r in _one_col(spark, texts).select(to_number("x")).collect()]
    expected = [0.385, 1000.0, None, None, None, None, None, 2.0, -0.5, math.inf, -math.inf,
                None, None, 7.0, None, 1.0, None]
    assert got == expected


def test_parse_currency(spark):
    got = [r[0] for r in _one_col(spark, ["$1,234,567", "Salary", "", "$0"]).select(
        parse_currency("x")).collect()]
    assert got == [1234567.0, None, None, 0.0]


def test_two_point_pct(spark):
    rows = [(8.0, 2.0, 16.0, 4.0), (1.0, 1.0, 3.0, 3.0), (2.0, 1.0, 3.0, 3.0),
            (0.0, 1.0, 3.0, 3.0), (None, 1.0, 3.0, 3.0)]
    df = spark.createDataFrame(rows, "fg double, fg3 double, fga double, fga3 double")
    got = [r[0] for r in df.select(two_point_pct("fg", "fg3", "fga", "fga3")).collect()]
    assert got == [0.5, None, math.inf, -math.inf, None]


def test_guarded_divide(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (3.0, 2.0), (None, 1.0)],
                               "a double, b double")
    got = [r[0] for r in df.select(guarded_divide("a", "b")).collect()]
    assert got == [math.inf, -math.inf, None, 1.5, None]


def test_rounding(spark):
    df = _one_col(spark, [0.5015, 2.675, math.inf, None, -1.0005], DoubleType())
    got = [r[0] for r in df.select(round_half_even("x", 3)).collect()]
    assert got == [0.501, 2.675, math.inf, None, -1.0]


def test_name_key_is_one_python_pass(spark):
    df = _one_col(spark, ["Milo Perić"]).withColumn("k", name_key("x"))
    joined = df.join(df.select(F.col("k"), F.lit(1).alias("one")), "k")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2
