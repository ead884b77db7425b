"""Stored tables: names, schemas and readers.

``StoredTables`` reads a folder of tables. Where the folder is a
:class:`~valuerank.sources.snapshots.SnapshotStore`, a table is its current
snapshot there; otherwise it is the Parquet dataset ``<root>/<name>.parquet``.
Every stored row carries ``id`` and ``updated_at`` besides its business
columns, and every raw table carries its league-season (``league``, ``season``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from valuerank.sources.snapshots import SnapshotStore

LEAGUE_SEASON = ("league", "season")

ADVANCED = "advanced_stats"
SALARIES = "salaries"
MINUTES = "minutes_played"
METRICS = "player_metrics"
PAGES = "stat_pages"
# Pages of the last ingest that lack the table their kind needs.
MISSING_PAGES = "pages_without_table"

# Box-stat tables by mode.
BOX_TABLES = {
    "per_game": "player_game_stats_per_game",
    "per_36": "player_game_stats_per_36",
    "per_100": "player_game_stats_per_100",
}
BOX_MODES = tuple(BOX_TABLES)

RAW_TABLES = (ADVANCED, SALARIES, MINUTES, *BOX_TABLES.values())

# Column that holds the display name in each table.
NAME_COLUMN = {ADVANCED: "player", SALARIES: "player", MINUTES: "player_name",
               **{t: "player" for t in BOX_TABLES.values()}, METRICS: "player"}


def _fields(*pairs) -> list[StructField]:
    return [StructField(n, t, True) for n, t in pairs]


_AUDIT = _fields(("id", LongType()))
_LS = _fields(("league", StringType()), ("season", IntegerType()))
_BOX = _fields(("player", StringType()), ("min", DoubleType()), ("pts", DoubleType()),
               ("reb", DoubleType()), ("ast", DoubleType()), ("fg3_pct", DoubleType()),
               ("fg2_pct", DoubleType()), ("ft_pct", DoubleType()))
_LOADED = _fields(("updated_at", TimestampNTZType()))

# Business columns of each stored table, in stored order.
SCHEMAS: dict[str, StructType] = {
    ADVANCED: StructType(_AUDIT + _LS + _fields(
        ("player", StringType()), ("player_id", StringType()), ("bpm", DoubleType()),
        ("vorp", DoubleType()), ("per", DoubleType()), ("ws", DoubleType())) + _LOADED),
    SALARIES: StructType(_AUDIT + _LS + _fields(
        ("player", StringType()), ("salary", DoubleType())) + _LOADED),
    MINUTES: StructType(_AUDIT + _LS + _fields(
        ("player_name", StringType()), ("min", DoubleType())) + _LOADED),
    **{t: StructType(_AUDIT + _LS + _BOX + _LOADED) for t in BOX_TABLES.values()},
    METRICS: StructType(_AUDIT + _LS + _fields(
        ("player", StringType()), ("player_id", StringType()), ("salary", DoubleType()),
        ("min", DoubleType()), ("vorp", DoubleType()), ("bpm", DoubleType()),
        ("per", DoubleType()), ("ws", DoubleType()), ("vorp_per_dollar", DoubleType()),
        ("ws_per_dollar", DoubleType()), ("vorp_per_dollar_rank", IntegerType()),
        ("ws_per_dollar_rank", IntegerType()), ("overall_value_rank", IntegerType())) + _LOADED),
}


def create_tables(store: SnapshotStore) -> list[str]:
    """Create the stored tables that ``store`` lacks, with their declared columns; return their names.

    Names may not be null. Later loads are converted to these types or refused.
    """
    return store.create(SCHEMAS, NAME_COLUMN)


def business_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if f.name not in ("id", "updated_at")]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(root, name))


class StoredTables:
    """The stored tables of one folder or snapshot store, read lazily.

    With ``keep``, a table of a store is persisted when it is first read, and
    every later read in the session uses that copy. A new snapshot is noticed at
    the next read, which drops the old copy.
    """

    def __init__(self, spark: SparkSession, root: str, keep: bool = False):
        self.spark = spark
        self.root = root
        self.keep = keep
        self._store = SnapshotStore(spark, root)
        self._kept: dict[str, tuple[str | None, DataFrame]] = {}

    def table(self, name: str) -> DataFrame:
        found = self._store.snapshot(name)
        if found is None:
            return read_table(self.spark, self.root, name)
        if not self.keep:
            return self._store.rows(found)
        path, rows = self._kept.get(name, (None, None))
        if rows is None or path != found.path:
            self.release(name)
            rows = self._store.rows(found).persist()
            self._kept[name] = (found.path, rows)
        return rows

    def release(self, *names: str) -> None:
        """Drop the kept copies of the named tables, or of all."""
        for name in names or list(self._kept):
            if name in self._kept:
                self._kept.pop(name)[1].unpersist()

    def metrics(self) -> DataFrame | None:
        """The stored value metrics, or None where no refresh has stored any."""
        return self.table(METRICS) if self._store.has(METRICS) else None

    def advanced(self) -> DataFrame:
        return self.table(ADVANCED)

    def salaries(self) -> DataFrame:
        return self.table(SALARIES)

    def minutes(self) -> DataFrame:
        return self.table(MINUTES)

    def box(self, mode: str) -> DataFrame:
        if mode not in BOX_TABLES:
            raise ValueError(f"unknown mode {mode!r}; expected one of {BOX_MODES}")
        return self.table(BOX_TABLES[mode])

    def pages(self) -> DataFrame:
        return self.table(PAGES)
