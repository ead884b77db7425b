"""Value metrics against reference SQL, and the ranks' golden cases."""

from __future__ import annotations

import pytest
from comparing import assert_same_rows, duck_over, duck_rows, scale_dir, spark_rows

from valuerank.operators import ranking
from valuerank.plans.metrics import (
    BEST_RANKED_ROWS_SQL,
    VALUE_METRICS_SQL,
    best_ranked_rows_job,
    value_metrics,
    value_metrics_job,
)
from valuerank.sources.tables import StoredTables


def test_value_metrics_matches_sql(spark, mid_dir):
    actual = spark_rows(value_metrics_job(spark, mid_dir))
    expected = duck_rows(duck_over(mid_dir), VALUE_METRICS_SQL)
    assert_same_rows(actual, expected)


def test_best_ranked_rows_matches_sql(spark, small_dir):
    df = best_ranked_rows_job(spark, small_dir)
    # Rows still tied on the order columns are equal in them; compare those.
    cols = ["league", "season", "player", "overall_value_rank", "player_id", "salary", "min"]
    actual = spark_rows(df.select(*cols))
    con = duck_over(small_dir)
    expected = duck_rows(con, f"SELECT {', '.join(cols)} FROM ({BEST_RANKED_ROWS_SQL})")
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_partitioned_ranks_match_sql(spark, folder):
    """The path large inputs take gives the same metrics as the reference SQL."""
    root = scale_dir(folder)
    t = StoredTables(spark, root)
    df = value_metrics(t.advanced(), t.salaries(), t.minutes(), strategy="partitioned")
    assert_same_rows(spark_rows(df), duck_rows(duck_over(root), VALUE_METRICS_SQL))


def test_many_small_leagues_are_ranked_by_window(spark, monkeypatch):
    """The largest league-season decides how ranks are computed, not the rows of all of them together."""
    monkeypatch.setattr(ranking, "WINDOW_ROWS_LIMIT", 2)
    rows = [("LG", season, name, float(i)) for season in (2024, 2025, 2026) for i, name in enumerate(("Al", "Bo"), 1)]
    source = spark.createDataFrame(rows, "league string, season int, player string, x double")
    advanced = source.selectExpr("league", "season", "player", "player AS player_id", "x AS bpm", "x AS vorp", "x AS per", "x AS ws")
    ranked = value_metrics(advanced, source.selectExpr("league", "season", "player", "100D AS salary"),
                           source.selectExpr("league", "season", "player AS player_name", "20D AS min"))
    assert "Join" not in ranked._jdf.queryExecution().executedPlan().toString()
    assert {(r.season, r.player, r.overall_value_rank) for r in ranked.collect()} == {
        (season, name, rank) for season in (2024, 2025, 2026) for name, rank in (("Al", 2), ("Bo", 1))}
