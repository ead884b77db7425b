"""Golden value metrics and peer results on small tables built here (invented players)."""

from __future__ import annotations

import pytest

from valuerank.operators.matching import match_report
from valuerank.plans.metrics import best_ranked_rows, value_metrics

# Invented players: (name, minutes, vorp, ws, salary or None for no salary row).
PLAYERS = [
    ("A", 30.0, 4.0, 8.0, 2_000_000.0),
    ("B", 28.0, 2.0, 6.0, 2_000_000.0),
    ("C", 27.0, 4.0, 4.0, 4_000_000.0),
    ("D", 33.0, 1.0, 5.0, 1_000_000.0),
    ("E", 10.0, 0.0, 1.0, 1_000_000.0),
    ("F", 20.0, -1.0, 2.0, 4_000_000.0),
    ("G", 9.9, 1.0, 1.0, 1_000_000.0),
    ("H", 25.0, 1.0, 1.0, None),
]


def _tables(spark, players=PLAYERS, league="LG", season=2026):
    adv = spark.createDataFrame(
        [(i, league, season, p, f"{p.lower()}01", 0.0, v, 10.0, w)
         for i, (p, _, v, w, _) in enumerate(players)],
        "id long, league string, season int, player string, player_id string, bpm double, "
        "vorp double, per double, ws double")
    sal = spark.createDataFrame(
        [(i, league, season, p, s) for i, (p, _, _, _, s) in enumerate(players) if s is not None],
        "id long, league string, season int, player string, salary double")
    mins = spark.createDataFrame(
        [(i, league, season, p, m) for i, (p, m, _, _, _) in enumerate(players)],
        "id long, league string, season int, player_name string, min double")
    return adv, sal, mins


@pytest.fixture(scope="module")
def metrics(spark):
    return value_metrics(*_tables(spark))


def test_league_ranks(metrics):
    got = {r["player"]: (r["vorp_per_dollar_rank"], r["ws_per_dollar_rank"],
                         r["overall_value_rank"]) for r in metrics.collect()}
    assert got == {"A": (1, 2, 1), "B": (3, 3, 3), "C": (3, 4, 4), "D": (3, 1, 2),
                   "E": (5, 4, 5), "F": (6, 6, 6)}


def test_unranked_players_and_match_report(spark):
    adv, sal, mins = _tables(spark)
    report = {r["source"]: (r["unmatched_count"], r["sample"])
              for r in match_report(adv, sal, mins).collect()}
    assert report == {"salaries": (1, ["h"]), "minutes": (0, [])}


def test_fan_out_and_first_row(spark):
    adv, sal, mins = _tables(spark, [("A", 30.0, 4.0, 8.0, 2_000_000.0),
                                     ("B", 30.0, 1.0, 1.0, 2_000_000.0)])
    extra = spark.createDataFrame([(99, "LG", 2026, "A", 1_000_000.0)], sal.schema)
    m = value_metrics(adv, sal.unionByName(extra), mins)
    assert m.where("player = 'A'").count() == 2
    first = best_ranked_rows(m).where("player = 'A'").collect()
    assert len(first) == 1 and first[0]["salary"] == 1_000_000.0


def test_strict_mode_fails_on_null_score(spark):
    adv, sal, mins = _tables(spark, [("A", 30.0, None, 8.0, 2_000_000.0)])
    assert value_metrics(adv, sal, mins).collect()[0]["vorp_per_dollar_rank"] is None
    with pytest.raises(Exception, match="strict"):
        value_metrics(adv, sal, mins, strict=True).collect()


def test_zero_salary_is_infinite_and_ranks_first(spark):
    m = value_metrics(*_tables(spark, [("A", 30.0, 1.0, 1.0, 0.0), ("B", 30.0, 9.0, 9.0, 1.0)]))
    got = {r["player"]: (r["vorp_per_dollar"], r["vorp_per_dollar_rank"]) for r in m.collect()}
    assert got == {"A": (float("inf"), 1), "B": (9.0, 2)}


def test_leagues_never_mix(spark):
    adv1, sal1, min1 = _tables(spark, PLAYERS[:3], league="L1")
    adv2, sal2, min2 = _tables(spark, PLAYERS[:3], league="L2")
    m = value_metrics(adv1.unionByName(adv2), sal1.unionByName(sal2), min1.unionByName(min2))
    assert m.count() == 6
    assert sorted(r["overall_value_rank"] for r in m.where("league = 'L2'").collect()) == [1, 2, 3]
