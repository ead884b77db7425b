"""Ingest: traded-player rule, latest fetches, missing tables and an HTML round trip.

The round trip renders stored rows into pages with Spark, extracts them
again and expects the same rows back.
"""

from __future__ import annotations

import datetime as dt

import pytest
from comparing import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from valuerank.functions.names import trim_ascii_space
from valuerank.operators.cleaning import prefer_total_rows
from valuerank.plans.ingest import ingest_advanced, ingest_salaries
from valuerank.sources.pages import latest_pages, page_scan, pages_missing_table, parse_partitions
from valuerank.sources.tables import StoredTables

TOTAL_CASES = [
    (["2TM", "AAA", "BBB"], ["2TM"]),
    (["AAA", "BBB"], ["AAA", "BBB"]),
    (["TOT", "AAA"], ["AAA", "TOT"]),
    (["2TM", "3TM", "AAA"], ["2TM", "3TM"]),
    ([None], [None]),
    (["2TM", None], ["2TM"]),
    (["10TM", "AAA"], ["10TM"]),
]


@pytest.mark.parametrize("teams,kept", TOTAL_CASES)
def test_prefer_total_rows(spark, teams, kept):
    rows = [("L", 2026, "P", t) for t in teams] + [("L", 2026, "Other", "AAA"),
                                                   ("L", 2026, None, "AAA")]
    df = spark.createDataFrame(rows, "league string, season int, player string, team string")
    out = prefer_total_rows(df, "player", "team")
    got = sorted((r["team"] for r in out.where("player = 'P'").collect()),
                 key=lambda t: (t is None, t))
    assert got == sorted(kept, key=lambda t: (t is None, t))
    assert out.where("player = 'Other'").count() == 1
    assert out.where("player IS NULL").count() == 1


def test_shuffle_partitions_do_not_split_small_pages(spark, small_dir):
    """A session with many shuffle partitions reads few small pages in as many tasks as any other."""
    pages = StoredTables(spark, small_dir).pages()
    before, kept = parse_partitions(pages), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 500)
    try:
        assert parse_partitions(pages) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)


def _pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, fetched_at timestamp_ntz, html string")


T0 = dt.datetime(2026, 12, 1, 10, 0, 0)
URL = "https://stats.example/leagues/LG_2026_per_game.html"


def test_latest_fetch_wins_even_when_it_lands_first(spark):
    rows = [
        (2, URL, T0 + dt.timedelta(days=1), "<table><tr><th>Player</th></tr><tr><td>new</td></tr></table>"),
        (1, URL, T0, "<table><tr><th>Player</th></tr><tr><td>old</td></tr></table>"),
        (2, URL, T0 + dt.timedelta(days=1), "<table><tr><th>Player</th></tr><tr><td>new</td></tr></table>"),
        (3, URL.replace("LG_2026", "LG_2025") + "?page=2", T0, "<p>rate limited</p>"),
    ]
    latest = {r["url"]: r["page_id"] for r in latest_pages(_pages(spark, rows)).collect()}
    assert latest[URL] == 2
    scan = {r["url"]: r for r in page_scan(_pages(spark, rows)).collect()}
    assert scan[URL]["fetches"] == 2 and scan[URL]["kind"] == "per_game"
    other = scan[URL.replace("LG_2026", "LG_2025") + "?page=2"]
    assert (other["league"], other["season"], other["page_no"]) == ("LG", 2025, 2)
    missing = [r["page_id"] for r in pages_missing_table(_pages(spark, rows)).collect()]
    assert missing == [3]


def test_copies_collapse_before_the_shuffle(spark):
    # One fetch landed 300 times over eight input partitions, and an older fetch.
    page = "<table><tr><th>Player</th></tr><tr><td>kept</td></tr></table>"
    rows = [(7, URL, T0 + dt.timedelta(hours=1), page)] * 300 + [(6, URL, T0, "<table></table>")]
    pages = _pages(spark, rows).repartition(8)
    out = latest_pages(pages, ("per_game",))
    assert [(r["page_id"], r["html"]) for r in out.collect()] == [(7, page)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by(struct(page_id" in plan and plan.count("partial_max_by(") == plan.count("Scan ExistingRDD")


def test_commented_advanced_table_is_missing(spark):
    adv = "https://stats.example/leagues/LG_2026_advanced.html"
    rows = [(1, adv, T0, "<!-- <table id='advanced'></table> --><table id='x'></table>"),
            (2, "https://stats.example/about.html", T0, "<p>no table</p>")]
    missing = [(r["page_id"], r["kind"]) for r in pages_missing_table(_pages(spark, rows)).collect()]
    assert missing == [(1, "advanced")]


def _escape(c):
    c = F.regexp_replace(c, "&", "&amp;")
    return F.regexp_replace(F.regexp_replace(c, "<", "&lt;"), ">", "&gt;")


def _text(c):
    return F.coalesce(_escape(c.cast("string")), F.lit(""))


def _render(rows, kind, header, cells_html):
    """One page per league-season with the rows in id order."""
    tr = F.concat(F.lit("<tr>"), cells_html, F.lit("</tr>"))
    body = rows.groupBy("league", "season").agg(
        F.array_sort(F.collect_list(F.struct("id", tr.alias("tr")))).alias("trs"))
    if kind == "advanced":
        url = F.format_string("https://stats.example/leagues/%s_%d_advanced.html", "league", "season")
    else:
        url = F.format_string("https://stats.example/contracts/%s_%d_players.html", "league", "season")
    html = F.concat(F.lit("<html><body><table id=\"" + kind + "\">"), header,
                    F.lit("<tbody>"), F.array_join(F.transform("trs", lambda x: x["tr"]), ""),
                    F.lit("</tbody></table></body></html>"))
    return body.select(F.xxhash64("league", "season").alias("page_id"), url.alias("url"),
                       F.lit(T0).cast("timestamp_ntz").alias("fetched_at"), html.alias("html"))


def test_advanced_round_trip(spark, small_dir):
    stored = StoredTables(spark, small_dir).advanced()
    cells = F.concat(
        F.lit('<td data-stat="name_display"'),
        F.when(F.col("player_id").isNotNull(),
               F.concat(F.lit(' data-append-csv="'), _escape(F.col("player_id")), F.lit('"')))
        .otherwise(F.lit("")),
        F.lit('><a href="#">'), _text(F.col("player")), F.lit("</a></td>"),
        F.lit('<td data-stat="team_name_abbr">ABC</td>'),
        *[F.concat(F.lit(f'<td data-stat="{c}">'), _text(F.col(c)), F.lit("</td>"))
          for c in ("bpm", "vorp", "per", "ws")])
    pages = _render(stored, "advanced", F.lit("<thead><tr><th>Player</th></tr></thead>"), cells)
    actual = spark_rows(ingest_advanced(pages))
    expected_df = stored.select(
        "league", "season", trim_ascii_space(F.col("player")).alias("player"),
        F.coalesce("player_id", F.lit("")).alias("player_id"), "bpm", "vorp", "per", "ws")
    expected_df = expected_df.where(F.col("player") != "League Average")
    assert_same_rows(actual, spark_rows(expected_df))


def test_salaries_round_trip(spark, small_dir):
    stored = StoredTables(spark, small_dir).salaries()
    money = F.concat(F.lit("$"), F.col("salary").cast("string"))
    cells = F.concat(F.lit("<td><a>"), _text(F.col("player")), F.lit("</a></td><td>ABC</td><td>"),
                     F.coalesce(money, F.lit("")), F.lit("</td>"))
    label = F.format_string("%d-%02d", F.col("season") - 1, F.col("season") % 100)
    header = F.concat(F.lit('<thead><tr><th colspan="2"></th><th>Salary</th></tr>'
                            '<tr><th>Player</th><th>Tm</th><th>'), label,
                      F.lit("</th></tr></thead>"))
    rows = stored.withColumn("label", label)
    pages = _render_contracts(rows, header, cells)
    actual = spark_rows(ingest_salaries(pages))
    expected = (stored.select("league", "season", trim_ascii_space(F.col("player")).alias("player"),
                              "salary")
                .where(F.col("salary").isNotNull() & (F.col("player") != "Player")).distinct())
    assert_same_rows(actual, spark_rows(expected))


def _render_contracts(rows, header, cells):
    tr = F.concat(F.lit("<tr>"), cells, F.lit("</tr>"))
    body = rows.groupBy("league", "season").agg(
        F.array_sort(F.collect_list(F.struct("id", tr.alias("tr")))).alias("trs"),
        F.first(header).alias("head"))
    url = F.format_string("https://stats.example/contracts/%s_%d_players.html", "league", "season")
    html = F.concat(F.lit("<html><body><table>"), F.col("head"), F.lit("<tbody>"),
                    F.array_join(F.transform("trs", lambda x: x["tr"]), ""),
                    F.lit("</tbody></table></body></html>"))
    return body.select(F.xxhash64("league", "season").alias("page_id"), url.alias("url"),
                       F.lit(T0).cast("timestamp_ntz").alias("fetched_at"), html.alias("html"))
