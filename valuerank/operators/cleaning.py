"""Cleaning operators for extracted stat rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A multi-team total row's team: a digit followed by TM (2TM, 10TM). TOT is
# not one. Unicode digits count, as they do for Python's \d.
TOTAL_TEAM_PATTERN = r"\p{Nd}TM"
HEADER_LABEL = "Player"
SUMMARY_LABELS = ("League Average",)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_total_marker(team: Column | str) -> Column:
    """True when the team text marks a multi-team total row; null gives false."""
    return F.coalesce(_col(team).rlike(TOTAL_TEAM_PATTERN), F.lit(False))


def drop_header_rows(df: DataFrame, name: Column | str, label: str = HEADER_LABEL) -> DataFrame:
    """Drop header rows repeated in a table body; rows with a null name stay."""
    return df.where(~F.coalesce(_col(name) == F.lit(label), F.lit(False)))


def drop_summary_rows(df: DataFrame, name: Column | str,
                      labels: Sequence[str] = SUMMARY_LABELS) -> DataFrame:
    """Drop league summary rows such as ``League Average``; null names stay."""
    c = _col(name)
    return df.where(c.isNull() | ~c.isin(list(labels)))


def prefer_total_rows(df: DataFrame, entity: str, team: Column | str,
                      by: Sequence[str] = ("league", "season")) -> DataFrame:
    """Keep only a traded name's total rows; keep every row of other names.

    A name is traded in a group (``by``) when any of its rows has a total
    marker. Names are compared as exact text, so a namesake of a traded
    player loses its rows too; null names are never traded. The rule is an
    aggregation and a join on (group, name), not a window, so one name with very
    many rows is split across tasks. ``df`` is read twice: materialise it first
    if it is expensive to compute.
    """
    keys = [*by, entity]
    total = is_total_marker(team)
    traded = df.where(total).select(*keys).distinct().withColumn("__traded", F.lit(True))
    return df.join(traded, keys, "left").where(F.col("__traded").isNull() | total).select(*df.columns)


def cell(name: str) -> Column:
    """The text of a header-named cell; null when the page has no such column."""
    return F.try_element_at(F.col("cells"), F.lit(name))


def cell_texts(names: Sequence[str]) -> Column:
    """The texts of several header-named cells, as an array in the order of ``names``."""
    return F.transform(F.array(*[F.lit(n) for n in names]), lambda name: F.try_element_at(F.col("cells"), name))


def has_column(name: str) -> Column:
    return F.map_contains_key(F.col("cells"), F.lit(name))
