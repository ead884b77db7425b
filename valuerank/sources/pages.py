"""Landed pages: the latest fetch of every URL, what kind of page it is, and its tables.

A page row is ``(page_id, url, fetched_at, html)``. The same URL may be
fetched many times and rows may land out of fetch order, so every reader
starts from the *latest fetch* of each URL: the row with the greatest
``fetched_at``, ties broken by the greatest ``page_id``. Rows equal in
``page_id`` are copies and count once.

Extraction runs the per-page readers of :mod:`valuerank.sources.html` in
Python workers over Arrow batches (``mapInArrow``). Only the columns the
reader needs go in; the batch size is capped in bytes by
``spark.sql.execution.arrow.maxBytesPerBatch``, so large pages do not pile
up in one batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from valuerank.operators.ranking import estimated_bytes
from valuerank.sources import html as H

# Page kinds and where they sit in a URL path.
STAT_KINDS = ("advanced", "per_game", "per_minute", "per_poss")
CONTRACTS = "contracts"
KINDS = (*STAT_KINDS, CONTRACTS)
HEADER_KINDS = (CONTRACTS, "per_game", "per_minute", "per_poss")

_PATH = r"^[^?#]*"
_LEAGUE_PAGE = _PATH + r"/leagues/([^/_?#]+)_([0-9]+)_(advanced|per_game|per_minute|per_poss)\.html(?:[?#].*)?$"
_CONTRACT_PAGE = _PATH + r"/contracts/([^/_?#]+)_([0-9]+)_players\.html(?:[?#].*)?$"
_PAGE_NO = r"[?&]page=([0-9]+)"

# Fields of the advanced table read by data-stat, in output order.
ADVANCED_TABLE_ID = "advanced"
ADVANCED_NAME_STAT = "name_display"
ADVANCED_ID_ATTR = "data-append-csv"
ADVANCED_STATS = {"team": "team_name_abbr", "bpm": "bpm", "vorp": "vorp", "per": "per", "ws": "ws"}


def _page_kind(url: Column) -> Column:
    return (F.when(url.rlike(_LEAGUE_PAGE), F.regexp_extract(url, _LEAGUE_PAGE, 3))
            .when(url.rlike(_CONTRACT_PAGE), F.lit(CONTRACTS)))


def url_parts(url_col: str = "url") -> list:
    """kind, league, season and page_no parsed from a page URL; null when unrecognised."""
    url = F.col(url_col)
    is_league = url.rlike(_LEAGUE_PAGE)
    is_contract = url.rlike(_CONTRACT_PAGE)
    kind = _page_kind(url)
    league = (F.when(is_league, F.regexp_extract(url, _LEAGUE_PAGE, 1))
              .when(is_contract, F.regexp_extract(url, _CONTRACT_PAGE, 1)))
    season = (F.when(is_league, F.regexp_extract(url, _LEAGUE_PAGE, 2))
              .when(is_contract, F.regexp_extract(url, _CONTRACT_PAGE, 2))).try_cast("int")
    page_no = F.when(kind.isNotNull() & url.rlike(_PAGE_NO),
                     F.regexp_extract(url, _PAGE_NO, 1).try_cast("int"))
    return [kind.alias("kind"), league.alias("league"), season.alias("season"),
            page_no.alias("page_no")]


def latest_fetches(pages: DataFrame) -> DataFrame:
    """``(url, page_id, fetched_at)`` of each URL's latest fetch (metadata only)."""
    newest = F.max(F.struct("fetched_at", "page_id")).alias("m")
    return (pages.select("url", "fetched_at", "page_id").groupBy("url").agg(newest)
            .select("url", F.col("m.page_id").alias("page_id"),
                    F.col("m.fetched_at").alias("fetched_at")))


# Compressed page bytes per parsing task: a few seconds of Python parsing.
PARSE_BYTES_PER_TASK = 4 * 1024 * 1024
# Parsing tasks per core at least.
TASKS_PER_CORE = 3


def parse_partitions(pages: DataFrame) -> int:
    """How many tasks the pages are parsed in: by their size, at least a few per core.

    Pages differ in size and hash unevenly, so several tasks per core keep
    every core busy to the end. More would only add small tasks and files to
    all that reads the rows afterwards.
    """
    floor = TASKS_PER_CORE * pages.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(pages)
    if size is None:
        return floor
    return max(floor, -(-size // PARSE_BYTES_PER_TASK))


def latest_pages(pages: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """The latest fetch of every URL, with its kind, league, season and page number.

    One aggregation finds it. Older fetches and copies drop out inside each map
    task, so a page landed many times sends at most one row per task through the
    shuffle. The chosen pages are then spread by page over
    :func:`parse_partitions` partitions; the count is explicit because
    adaptive execution would otherwise merge small partitions, and parsing
    is CPU work per byte.
    """
    if kinds is not None:
        pages = pages.where(_page_kind(F.col("url")).isin(list(kinds)))
    newest = F.max_by(F.struct("page_id", "fetched_at", "html"), F.struct("fetched_at", "page_id"))
    chosen = pages.groupBy("url").agg(newest.alias("page")).select("url", "page.*")
    spread = chosen.repartition(parse_partitions(pages), "page_id")
    return spread.select("page_id", "url", "fetched_at", "html", *url_parts())


def page_scan(pages: DataFrame) -> DataFrame:
    """One row per URL: its latest fetch, kind, league, season, page number and fetch count."""
    latest = latest_fetches(pages)
    fetches = pages.groupBy("url").agg(F.count_distinct("page_id").alias("fetches"))
    return (latest.join(fetches, "url")
            .select("url", "page_id", F.col("fetched_at").cast("timestamp_ntz"), *url_parts(),
                    F.col("fetches").cast("long")))


# -- extraction in Python workers --------------------------------------------------------------

_PRESENCE_SCHEMA = StructType([
    StructField("url", StringType()), StructField("page_id", LongType()),
    StructField("kind", StringType()), StructField("league", StringType()),
    StructField("season", IntegerType()), StructField("has_table", BooleanType()),
    StructField("has_advanced", BooleanType())])
_PRESENCE_ARROW = pa.schema([("url", pa.string()), ("page_id", pa.int64()),
                             ("kind", pa.string()), ("league", pa.string()),
                             ("season", pa.int32()), ("has_table", pa.bool_()),
                             ("has_advanced", pa.bool_())])


def _presence_batches(batches):
    for batch in batches:
        any_t, adv_t = [], []
        for h in batch.column("html").to_pylist():
            found = H.table_ids(h or "")
            any_t.append(bool(found))
            adv_t.append(ADVANCED_TABLE_ID in found)
        arrays = [batch.column(n) for n in _PRESENCE_ARROW.names[:5]]
        arrays += [pa.array(any_t, pa.bool_()), pa.array(adv_t, pa.bool_())]
        yield pa.RecordBatch.from_arrays(arrays, schema=_PRESENCE_ARROW)


def pages_missing_table(pages: DataFrame) -> DataFrame:
    """Latest pages of a known kind that lack the table their kind needs.

    An advanced page needs a table with id ``advanced``; other kinds need
    any table. Tables inside HTML comments do not count.
    """
    latest = latest_pages(pages, KINDS)
    joined = latest.select("url", "page_id", "kind", "league", "season", "html").mapInArrow(
        _presence_batches, _PRESENCE_SCHEMA)
    missing = F.when(F.col("kind") == "advanced", ~F.col("has_advanced")).otherwise(
        ~F.col("has_table"))
    return joined.where(missing).select("url", "page_id", "kind", "league", "season")


def page_tables(pages: DataFrame) -> DataFrame:
    """(page_id, has_table, has_advanced) of every page, the latest of its URL or not."""
    single = pages.groupBy("page_id").agg(F.max_by(F.struct("url", "html"), "page_id").alias("page")).select("page_id", "page.*")
    spread = single.repartition(parse_partitions(pages), "page_id")
    return (spread.select("url", "page_id", *url_parts()[:3], "html").mapInArrow(_presence_batches, _PRESENCE_SCHEMA)
            .select("page_id", "has_table", "has_advanced"))


_ADV_FIELDS = ["player", "player_id", *ADVANCED_STATS]
_META = [("page_id", LongType(), pa.int64()), ("kind", StringType(), pa.string()),
         ("league", StringType(), pa.string()), ("season", IntegerType(), pa.int32())]


def _schemas(extra):
    extra = [("found", BooleanType(), pa.bool_()), *extra]
    spark_schema = StructType([StructField(n, t) for n, t, _ in _META]
                              + [StructField(n, t) for n, t, _ in extra])
    arrow_schema = pa.schema([(n, a) for n, _, a in _META] + [(n, a) for n, _, a in extra])
    return spark_schema, arrow_schema


ADVANCED_ROWS_SCHEMA, _ADV_ARROW = _schemas(
    [("row_no", IntegerType(), pa.int32()), ("is_thead", BooleanType(), pa.bool_()),
     ("has_name_cell", BooleanType(), pa.bool_()), ("has_link", BooleanType(), pa.bool_())]
    + [(f, StringType(), pa.string()) for f in _ADV_FIELDS])
HEADER_ROWS_SCHEMA, _HDR_ARROW = _schemas(
    [("row_no", IntegerType(), pa.int32()),
     ("cells", MapType(StringType(), StringType()), pa.map_(pa.string(), pa.string()))])


def _column(values: list, kind: pa.DataType) -> pa.Array:
    """An Arrow column; maps come as dicts, whose keys and items are laid out flat."""
    if not pa.types.is_map(kind):
        return pa.array(values, kind)
    ends = accumulate((len(v) if v else 0 for v in values), initial=0)
    starts = [None if v is None else start for v, start in zip(values, ends)]
    keys = pa.array([k for v in values if v for k in v], kind.key_type)
    items = pa.array([x for v in values if v for x in v.values()], kind.item_type)
    return pa.MapArray.from_arrays(pa.array([*starts, len(keys)], pa.int32()), keys, items)


def _page_batches(batches, read_page, arrow_schema):
    """A row for each page, whose ``found`` tells if it has its table, then the table's rows.

    ``read_page(html)`` gives the rows as dicts, or None without a table. Every
    row repeats the page's metadata.
    """
    names = arrow_schema.names
    meta = [n for n, _, _ in _META]
    for batch in batches:
        cols = {n: [] for n in names}
        page_meta = [batch.column(n).to_pylist() for n in meta]
        for i, h in enumerate(batch.column("html").to_pylist()):
            rows = read_page(h or "")
            records = [{"found": rows is not None}, *(rows or [])]
            for n, values in zip(meta, page_meta):
                cols[n] += [values[i]] * len(records)
            for n in names[len(meta):]:
                cols[n] += [rec.get(n) for rec in records]
        yield pa.RecordBatch.from_arrays([_column(cols[f.name], f.type) for f in arrow_schema], schema=arrow_schema)


def _read_advanced(h: str) -> list[dict] | None:
    return H.attribute_rows(h, ADVANCED_TABLE_ID, ADVANCED_NAME_STAT, ADVANCED_ID_ATTR,
                            ADVANCED_STATS)


def _read_header(h: str, wanted: Callable[[str], object] | None = None) -> list[dict] | None:
    parsed = H.header_rows(h, wanted)
    return parsed and parsed[1]


def _advanced_batches(batches):
    return _page_batches(batches, _read_advanced, _ADV_ARROW)


def _header_batches(columns: str | None):
    """The batch reader that keeps the header names which match ``columns`` whole, or all."""
    def read(batches):
        wanted = re.compile(columns).fullmatch if columns else None
        return _page_batches(batches, lambda h: _read_header(h, wanted), _HDR_ARROW)
    return read


def _page_input(latest: DataFrame) -> DataFrame:
    return latest.select(*[n for n, _, _ in _META], "html")


def read_advanced_pages(pages: DataFrame) -> DataFrame:
    """Each latest advanced page (``found`` set) and the body rows of its table (``found`` null)."""
    return _page_input(latest_pages(pages, ("advanced",))).mapInArrow(_advanced_batches, ADVANCED_ROWS_SCHEMA)


def read_header_pages(pages: DataFrame, kinds: tuple[str, ...] = HEADER_KINDS, columns: str | None = None) -> DataFrame:
    """Each latest page of ``kinds`` (``found`` set) and the rows of its first table (``found`` null).

    With ``columns``, a regular expression, ``cells`` hold only the columns whose whole names match.
    """
    return _page_input(latest_pages(pages, kinds)).mapInArrow(_header_batches(columns), HEADER_ROWS_SCHEMA)


def table_rows(read: DataFrame) -> DataFrame:
    """Only the table rows of read pages."""
    return read.where(F.col("found").isNull()).drop("found")


def advanced_page_rows(pages: DataFrame) -> DataFrame:
    """Every body row of the advanced table of each latest advanced page, before any filter."""
    return table_rows(read_advanced_pages(pages)).select(
        "page_id", "league", "season", "row_no", "is_thead", "has_name_cell", "has_link", *_ADV_FIELDS)


def header_table_rows(pages: DataFrame, kinds: tuple[str, ...] = HEADER_KINDS) -> DataFrame:
    """Rows of the first table of each latest page of ``kinds``, as header-named cells."""
    return table_rows(read_header_pages(pages, kinds)).select("page_id", "kind", "league", "season", "row_no", "cells")
