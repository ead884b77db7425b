"""Reports over landed pages, on small hand-written pages (all names and numbers invented)."""

from __future__ import annotations

import datetime as dt

import pytest

from valuerank.plans import ingest

AT = dt.datetime(2026, 12, 1)


def _page(spark, *pages):
    rows = [(i, f"https://stats.example/{path}.html", AT, html) for i, (path, html) in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, html string")


def _table(*lines):
    head, *body = [line.split("|") for line in lines]
    cells = lambda tag, row: "<tr>" + "".join(f"<{tag}>{c}</{tag}>" for c in row) + "</tr>"
    return f"<table><thead>{cells('th', head)}</thead><tbody>{''.join(cells('td', r) for r in body)}</tbody></table>"


def test_only_columns_in_use_are_pinned(spark):
    pages = _page(spark, ("contracts/LG_2026_players", _table("Rk|Player|Tm|2025-26|Guaranteed", "1|Al|A|$1|$1")),
                  ("leagues/LG_2026_per_game", _table("Player|Pos|Team|MP|FT%", "Al|C|A|9|.5")))
    header = ingest.read_pages(pages)["header"].where("found IS NULL").select("cells").collect()
    assert sorted(sorted(r.cells) for r in header) == [["2025-26", "Player", "Tm"], ["FT%", "MP", "Player", "Team"]]
