"""Ingest: landed pages to the six raw stored tables.

Each job reads the latest fetch of every URL, extracts its table, drops
repeated header rows, applies the traded-player rule per league-season
(a league-season's pages count together) and types the numbers. Extracted
rows are pinned with a checkpoint before the traded-player rule reads them
twice, so every page is parsed once.

The jobs at the end also store what they extract: they replace their tables, and
the list of pages that lack theirs, in the store of the folder they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuerank.functions.numbers import parse_currency, to_number, two_point_pct
from valuerank.operators.cleaning import (
    cell,
    cell_texts,
    drop_header_rows,
    drop_summary_rows,
    has_column,
    prefer_total_rows,
)
from valuerank.session import ensure_checkpoint_dir, in_parallel, store_path
from valuerank.sources.pages import (
    advanced_page_rows,
    header_table_rows,
    page_scan,
    pages_missing_table,
    read_advanced_pages,
    read_header_pages,
    table_rows,
)
from valuerank.sources.snapshots import SnapshotStore
from valuerank.sources.tables import (
    ADVANCED,
    BOX_MODES,
    BOX_TABLES,
    LEAGUE_SEASON,
    MINUTES,
    MISSING_PAGES,
    NAME_COLUMN,
    RAW_TABLES,
    SALARIES,
    StoredTables,
    business_columns,
    create_tables,
)

LS = list(LEAGUE_SEASON)

# Page kind read for each box-stat mode.
MODE_PAGE_KIND = {"per_game": "per_game", "per_36": "per_minute", "per_100": "per_poss"}

# Page kind that each raw table is loaded from.
TABLE_PAGE_KIND = {ADVANCED: "advanced", SALARIES: "contracts", MINUTES: "per_game",
                   **{table: MODE_PAGE_KIND[mode] for mode, table in BOX_TABLES.items()}}

ADVANCED_COLUMNS = ["league", "season", "player", "player_id", "bpm", "vorp", "per", "ws"]
SALARY_COLUMNS = ["league", "season", "player", "salary"]
MINUTES_COLUMNS = ["league", "season", "player_name", "min"]
BOX_COLUMNS = ["league", "season", "mode", "player", "min", "pts", "reb", "ast", "fg3_pct",
               "fg2_pct", "ft_pct"]


# Header names of the columns that the stored tables and the contract reports are made from.
USED_COLUMNS = r"Player|Team|Tm|MP|PTS|TRB|AST|FG|FGA|3P|3PA|3P%|FT%|-?[0-9]+-[0-9]{2}"


def _pin(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def season_label(season) -> F.Column:
    """The contracts column of a season: 2026 -> ``2025-26``."""
    s = F.col(season) if isinstance(season, str) else season
    return F.format_string("%d-%02d", s - 1, F.pmod(s, F.lit(100)))


def clean_advanced(rows: DataFrame) -> DataFrame:
    """Advanced page rows to ``advanced_stats`` rows."""
    kept = rows.where(~F.col("is_thead") & F.col("has_name_cell") & F.col("has_link"))
    kept = prefer_total_rows(kept, "player", "team", LS)
    kept = drop_summary_rows(kept, "player")
    return kept.where(F.col("player").isNotNull()).select(
        *LS, "player", "player_id",
        *[to_number(c).alias(c) for c in ("bpm", "vorp", "per", "ws")])


def ingest_advanced(pages: DataFrame) -> DataFrame:
    return clean_advanced(_pin(advanced_page_rows(pages)))


def clean_salaries(rows: DataFrame) -> DataFrame:
    """Contracts page rows to ``salaries`` rows: one salary per name and season column."""
    named = rows.where(F.col("kind") == "contracts").withColumn("player", cell("Player"))
    named = drop_header_rows(named, "player")
    salary = parse_currency(F.try_element_at(F.col("cells"), season_label("season")))
    typed = named.select(*LS, "player", salary.alias("salary"))
    return (typed.where(F.col("player").isNotNull() & F.col("salary").isNotNull())
            .distinct().select(*SALARY_COLUMNS))


def ingest_salaries(pages: DataFrame) -> DataFrame:
    return clean_salaries(header_table_rows(pages, ("contracts",)))


def _with_team(named: DataFrame, prefer: str, fallback: str) -> DataFrame:
    team = F.when(has_column(prefer), cell(prefer)).otherwise(cell(fallback))
    return named.withColumn("team", team)


def clean_minutes(rows: DataFrame) -> DataFrame:
    """Per-game page rows to ``minutes_played`` rows (team column ``Team``, else ``Tm``)."""
    named = rows.where(F.col("kind") == "per_game").withColumn("player", cell("Player"))
    named = _with_team(drop_header_rows(named, "player"), "Team", "Tm")
    kept = prefer_total_rows(named.select(*LS, "player", "team", cell("MP").alias("min")), "player", "team", LS)
    typed = kept.select(*LS, F.col("player").alias("player_name"), to_number("min").alias("min"))
    return typed.where(F.col("player_name").isNotNull() & F.col("min").isNotNull())


def ingest_minutes(pages: DataFrame) -> DataFrame:
    return clean_minutes(_pin(header_table_rows(pages, ("per_game",))))


def clean_box_stats(rows: DataFrame, mode: str, in_page_order: bool = False) -> DataFrame:
    """Box-score page rows of one mode to its stored rows (team column ``Tm``, else ``Team``)."""
    if mode not in MODE_PAGE_KIND:
        raise ValueError(f"unknown mode {mode!r}; expected one of {BOX_MODES}")
    named = (rows.where(F.col("kind") == MODE_PAGE_KIND[mode])
             .withColumn("player", cell("Player")))
    named = _with_team(drop_header_rows(named, "player"), "Tm", "Team")
    # One array of the texts that are used is joined and sorted, not whole maps of cells.
    numbers = {"min": "MP", "pts": "PTS", "reb": "TRB", "ast": "AST", "fg3_pct": "3P%", "ft_pct": "FT%",
               "fg": "FG", "fg3": "3P", "fga": "FGA", "fga3": "3PA"}
    order = ["page_id", "row_no"] if in_page_order else []
    lines = named.select(*order, *LS, "player", "team", cell_texts(list(numbers.values())).alias("texts"))
    kept = prefer_total_rows(lines, "player", "team", LS)
    if in_page_order:
        kept = kept.orderBy(*order)

    # Each text becomes a number once; the percentage reads its four several times.
    typed = (kept.select(*LS, F.lit(mode).alias("mode"), "player", *[to_number(F.col("texts")[i]).alias(n) for i, n in enumerate(numbers)])
             .withColumn("fg2_pct", two_point_pct("fg", "fg3", "fga", "fga3")))
    return typed.where(F.col("player").isNotNull()).select(*BOX_COLUMNS)


def ingest_box_stats(pages: DataFrame, modes=BOX_MODES) -> DataFrame:
    """Box-score lines of the given modes, tagged by mode."""
    kinds = tuple(MODE_PAGE_KIND[m] for m in modes)
    rows = _pin(header_table_rows(pages, kinds))
    out = None
    for m in modes:
        part = clean_box_stats(rows, m)
        out = part if out is None else out.unionByName(part)
    return out


def traded_total_rows(pages: DataFrame) -> DataFrame:
    """Per-game page rows after the traded-player rule, keyed by page and row."""
    rows = _pin(header_table_rows(pages, ("per_game",)))
    named = _with_team(drop_header_rows(rows.withColumn("player", cell("Player")), "player"),
                       "Team", "Tm")
    kept = prefer_total_rows(named, "player", "team", LS)
    return kept.select("page_id", "row_no", *LS, "player", "team")


def read_pages(pages: DataFrame, tables: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    """The pages that the given raw tables are loaded from, each read once and pinned: ``advanced`` and ``header``."""
    ensure_checkpoint_dir(pages.sparkSession)
    kinds = {TABLE_PAGE_KIND[t] for t in tables}
    readers = {"advanced": lambda: read_advanced_pages(pages).checkpoint(),
               "header": lambda: read_header_pages(pages, tuple(sorted(kinds - {"advanced"})), USED_COLUMNS).checkpoint()}
    wanted = [name for name, used in (("advanced", "advanced" in kinds), ("header", bool(kinds - {"advanced"}))) if used]
    return dict(zip(wanted, in_parallel(pages.sparkSession, [readers[name] for name in wanted])))


def raw_loads(pages: DataFrame, tables: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    """New rows of the given raw tables, and the pages that lack their table, from one reading of each page."""
    return loads_of(read_pages(pages, tables), tables)


def loads_of(read: dict[str, DataFrame], tables: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    """New rows of the given raw tables, and the pages that lack their table, from pages that are read.

    Box-score lines come in the order of their pages, so that row ids rise in it.
    """
    loads = {}
    for table in tables:
        rows = table_rows(read["advanced" if table == ADVANCED else "header"])
        if table == ADVANCED:
            load = clean_advanced(rows)
        elif table == SALARIES:
            load = clean_salaries(rows)
        elif table == MINUTES:
            load = clean_minutes(rows)
        else:
            mode = next(m for m, t in BOX_TABLES.items() if t == table)
            load = clean_box_stats(rows, mode, in_page_order=True)
        loads[table] = load.select(*business_columns(table))
    missing = [rows.where("NOT found").select("page_id", "kind", *LS) for rows in read.values()]
    loads[MISSING_PAGES] = missing[0] if len(missing) == 1 else missing[0].unionByName(missing[1])
    return loads


# -- jobs over a folder holding stat_pages ------------------------------------------------------

def _pages(spark: SparkSession, root: str) -> DataFrame:
    return StoredTables(spark, root).pages()


def replace_from_pages(spark: SparkSession, root: str, *tables: str) -> SnapshotStore:
    """Replace raw tables, in the store of folder ``root``, by what its pages hold."""
    store = SnapshotStore(spark, store_path(spark, root))
    create_tables(store)
    store.replace_all(raw_loads(_pages(spark, root), tables), name_columns={t: NAME_COLUMN[t] for t in tables})
    return store


def page_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return page_scan(_pages(spark, root))


def pages_missing_table_job(spark: SparkSession, root: str) -> DataFrame:
    return pages_missing_table(_pages(spark, root))


def advanced_page_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return advanced_page_rows(_pages(spark, root))


def header_table_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return header_table_rows(_pages(spark, root))


def traded_total_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return traded_total_rows(_pages(spark, root))


def ingest_advanced_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored ``advanced_stats`` from pages and return its new rows."""
    return replace_from_pages(spark, root, ADVANCED).read(ADVANCED).select(*ADVANCED_COLUMNS)


def ingest_salaries_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored ``salaries`` from pages and return its new rows."""
    return replace_from_pages(spark, root, SALARIES).read(SALARIES).select(*SALARY_COLUMNS)


def ingest_minutes_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored ``minutes_played`` from pages and return its new rows."""
    return replace_from_pages(spark, root, MINUTES).read(MINUTES).select(*MINUTES_COLUMNS)


def ingest_box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the three stored box-score tables from pages and return their new rows by mode."""
    store = replace_from_pages(spark, root, *BOX_TABLES.values())
    per_game, per_36, per_100 = (store.read(table).withColumn("mode", F.lit(mode)).select(*BOX_COLUMNS)
                                 for mode, table in BOX_TABLES.items())
    return per_game.unionByName(per_36).unionByName(per_100)


# -- reference SQL ------------------------------------------------------------------------------

# The page catalogue, with URLs parsed by regular expressions in DuckDB.
PAGE_SCAN_SQL = r"""
WITH latest AS (
  SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id,
         max(fetched_at) AS fetched_at, count(DISTINCT page_id) AS fetches
  FROM stat_pages GROUP BY url),
parsed AS (
  SELECT *, regexp_extract(url, '^[^?#]*/leagues/([^/_?#]+)_([0-9]+)_(advanced|per_game|per_minute|per_poss)\.html([?#].*)?$', 3) AS lk,
         regexp_extract(url, '^[^?#]*/leagues/([^/_?#]+)_([0-9]+)_(advanced|per_game|per_minute|per_poss)\.html([?#].*)?$', 1) AS ll,
         regexp_extract(url, '^[^?#]*/leagues/([^/_?#]+)_([0-9]+)_(advanced|per_game|per_minute|per_poss)\.html([?#].*)?$', 2) AS ls,
         regexp_extract(url, '^[^?#]*/contracts/([^/_?#]+)_([0-9]+)_players\.html([?#].*)?$', 1) AS cl,
         regexp_extract(url, '^[^?#]*/contracts/([^/_?#]+)_([0-9]+)_players\.html([?#].*)?$', 2) AS cs,
         regexp_extract(url, '[?&]page=([0-9]+)', 1) AS pn
  FROM latest)
SELECT url, page_id, fetched_at,
       CASE WHEN lk <> '' THEN lk WHEN cl <> '' THEN 'contracts' END AS kind,
       CASE WHEN lk <> '' THEN ll WHEN cl <> '' THEN cl END AS league,
       TRY_CAST(CASE WHEN lk <> '' THEN ls WHEN cl <> '' THEN cs END AS INTEGER) AS season,
       CASE WHEN (lk <> '' OR cl <> '') AND pn <> '' THEN TRY_CAST(pn AS INTEGER) END AS page_no,
       fetches::BIGINT AS fetches
FROM parsed"""
