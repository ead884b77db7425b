"""Reports over the value metrics, on rows written by hand and against reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from comparing import assert_same_rows, duck_over, duck_rows, spark_rows

from valuerank.plans import value_reports as v

METRICS = ("league string, season int, player string, player_id string, salary double, min double, vorp double, bpm double, "
           "per double, ws double, vorp_per_dollar double, ws_per_dollar double, vorp_per_dollar_rank int, "
           "ws_per_dollar_rank int, overall_value_rank int")


def _metrics(spark, rows):
    """Rows of (league, season, player, salary, vorp, ws, rank); the other columns play no part."""
    full = [(g, s, p, p, pay, 20.0, vorp, 0.0, 0.0, ws, None, None, None, None, rank) for g, s, p, pay, vorp, ws, rank in rows]
    return spark.createDataFrame(full, METRICS)


FITS = {
    "full": [(5.0, 1.0, 2.0), (9.0, 2.0, 1.0), (4.0, 0.5, 3.0), (20.0, 4.0, 4.5), (1.0, 0.0, 0.1)],
    "one row": [(7e6, 1.5, 2.5)],
    "two rows": [(1e6, 0.1, 3.0), (9e6, 1.1, 2.0)],
    "constant vorp": [(1.0, 2.0, 1.0), (2.0, 2.0, 4.0), (9.0, 2.0, 5.0)],
    "constant ws": [(1.0, 1.0, 0.3), (2.0, 4.0, 0.3), (9.0, 5.0, 0.3)],
    "both constant": [(1.0, 1.0, 1.0), (4.0, 1.0, 1.0)],
    "proportional": [(1.0, 0.1, 0.3), (2.0, 0.2, 0.6), (9.0, 0.7, 2.1), (3.0, 0.4, 1.2)],
}


@pytest.mark.parametrize("scale", [1.0, 2.0])
def test_expected_salary_equals_a_direct_least_squares_solve(spark, scale):
    rows = [(name, 2026, f"p{i}", scale * pay, vorp, ws, 1) for name, fit in FITS.items() for i, (pay, vorp, ws) in enumerate(fit)]
    rows += [("full", 2026, "no pay", None, 1.0, 1.0, 1), ("full", 2026, "no end", 1.0, math.inf, 1.0, 1)]
    found = {(r.league, r.player): r.expected_salary for r in v.expected_salary(_metrics(spark, rows)).collect()}
    assert len(found) == len(rows) and found["full", "no pay"] is found["full", "no end"] is None
    for name, fit in FITS.items():
        pay, vorp, ws = np.array(fit).T
        measures = np.stack([np.ones(len(fit)), vorp, ws], 1)
        fitted = measures @ np.linalg.lstsq(measures, scale * pay, rcond=None)[0]
        assert [found[name, f"p{i}"] for i in range(len(fit))] == pytest.approx(fitted.tolist(), rel=1e-9)


def test_team_totals_take_the_last_team_of_each_name(spark):
    metrics = _metrics(spark, [
        ("L", 2026, "Al Roe", 10.0, 1.0, 1.0, 1), ("L", 2026, "Al Roe", 99.0, 9.0, 1.0, 2),  # Only the first row counts.
        ("L", 2026, "Bo Poe", 20.0, 0.125, 1.0, 3), ("L", 2026, "Cy", None, 2.0, 1.0, None), ("L", 2026, "Di", 5.0, None, 1.0, 4)])
    day = lambda d: dt.datetime(2026, 12, d)
    teams = spark.createDataFrame([
        (1, "L", 2026, "Al Roe Jr.", "2TM", day(5)), (2, "L", 2026, "Al Roe Jr.", "AAA", day(5)), (3, "L", 2026, "AL ROE", "BBB", day(5)),
        (4, "L", 2026, "Al Roe", "OLD", day(1)), (5, "L", 2026, "Bo Poe", "BBB", day(5)), (6, "L", 2026, "Bo Poe", None, day(6)),
        (7, "L", 2025, "Cy", "AAA", day(5)), (8, "L", 2026, "Di", "TOT", day(5))],
        "id long, league string, season int, player string, team string, updated_at timestamp_ntz")
    assert spark_rows(v.team_value_totals(metrics, teams)) == sorted(
        [("L", 2026, "BBB", 2, 30.0, 1.12, 1.12 / 30.0), ("L", 2026, None, 2, 5.0, 2.0, 2.0 / 5.0)], key=lambda r: r[2] is None)


def test_movers_bridge_no_gap_and_keep_zero_changes(spark):
    metrics = _metrics(spark, [("L", season, player, 1.0, 1.0, 1.0, rank) for player, seasons in {
        "up": {2024: 9, 2025: 4}, "same": {2025: 3, 2026: 3}, "gap": {2024: 1, 2026: 2}, "none": {2025: None, 2026: 5}}.items()
        for season, rank in seasons.items()] + [("L", 2025, "up", 1.0, 1.0, 1.0, 7), ("M", 2026, "up", 1.0, 1.0, 1.0, 1)])
    assert spark_rows(v.value_rank_movers(metrics)) == [("L", 2025, "up", 9, 4, 5), ("L", 2026, "same", 3, 3, 0)]


def test_bands_hold_their_upper_edge(spark):
    # Of 1000 rows, ranks 901 and 900 have the percentiles 10.0 and 10.1.
    rows = [("L", 2026, f"p{i}", 1.0, 1.0, 1.0, {0: 901, 1: 900, 2: 1, 3: 1000}.get(i)) for i in range(1000)]
    found = v.percentile_bands(_metrics(spark, rows + [("M", 2026, "unranked", 1.0, 1.0, 1.0, None)]))
    assert spark_rows(found) == [("L", 2026, b, {1: 2, 2: 1, 10: 1}.get(b, 0)) for b in range(1, 11)]


@pytest.mark.parametrize("job,sql", [(v.value_rank_movers_job, v.VALUE_RANK_MOVERS_SQL), (v.percentile_bands_job, v.PERCENTILE_BANDS_SQL)])
def test_reports_match_reference_sql(spark, mid_dir, job, sql):
    assert_same_rows(spark_rows(job(spark, mid_dir)), duck_rows(duck_over(mid_dir), sql))


def test_team_totals_count_every_ranked_name(spark, mid_dir):
    names = {}
    for r in v.stored_value_metrics(spark, mid_dir).select("league", "season", "player").distinct().collect():
        names[r.league, r.season] = names.get((r.league, r.season), 0) + 1
    counted = {}
    for r in v.team_value_totals_job(spark, mid_dir).collect():
        counted[r.league, r.season] = counted.get((r.league, r.season), 0) + r.players
    assert counted == names
