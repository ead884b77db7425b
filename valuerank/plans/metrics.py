"""Value metrics: who gives the most per salary dollar, per league-season.

The flagship job. It inner-joins advanced measures, salaries and minutes on
the name key, keeps rows with at least ten minutes per game, divides VORP
and win shares by salary, and mid-ranks both ratios and their composite
within each league-season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuerank.functions.numbers import per_cost_ratio
from valuerank.operators.matching import joined_row_counts, matched_rows
from valuerank.operators.ranking import (
    choose_strategy,
    composite_rank,
    first_row_per_key,
    largest_group,
    mid_rank,
)
from valuerank.session import ensure_checkpoint_dir, store_path
from valuerank.sources.snapshots import SnapshotStore
from valuerank.sources.tables import LEAGUE_SEASON, METRICS, StoredTables, business_columns, create_tables

LS = list(LEAGUE_SEASON)

# Minutes per game a player needs to be ranked.
MIN_USAGE = 10.0

METRIC_COLUMNS = ["league", "season", "player", "player_id", "salary", "min", "vorp", "bpm",
                  "per", "ws", "vorp_per_dollar", "ws_per_dollar", "vorp_per_dollar_rank",
                  "ws_per_dollar_rank", "overall_value_rank"]

# How a name's "first row" is chosen wherever one row per name is shown:
# best overall rank, then player id, salary and minutes, nulls last. The
# measures break any remaining tie, so the same row is shown every time.
FIRST_ROW_ORDER = [("overall_value_rank", True), ("player_id", True), ("salary", True),
                   ("min", True), ("vorp", True), ("bpm", True), ("per", True), ("ws", True)]


class NullScoreError(ValueError):
    """A qualified row has no ratio to rank, and strict mode was asked for."""


def value_metrics(advanced: DataFrame, salaries: DataFrame, minutes: DataFrame, *,
                  min_usage: float = MIN_USAGE, strict: bool = False,
                  strategy: str = "auto") -> DataFrame:
    """The 15 columns of ``player_metrics`` (without id and load time).

    Every combination of matching rows is a row. A ratio with a zero salary
    is infinite by the measure's sign, and null for a zero or missing
    measure. Null ratios get null ranks and are not counted; with
    ``strict=True`` they fail the job instead.
    """
    spark = advanced.sparkSession
    ensure_checkpoint_dir(spark)
    joined = matched_rows(advanced, salaries, minutes, min_usage=min_usage)
    scored = joined.select(
        *LS, "player", "player_id", "salary", "min", "vorp", "bpm", "per", "ws",
        per_cost_ratio("vorp", "salary").alias("vorp_per_dollar"),
        per_cost_ratio("ws", "salary").alias("ws_per_dollar"))
    if strict:
        message = "value metrics: a qualified row has a null ratio (strict mode)"
        for c in ("vorp_per_dollar", "ws_per_dollar"):
            scored = scored.withColumn(
                c, F.when(F.col(c).isNull(), F.raise_error(F.lit(message)).cast("double"))
                .otherwise(F.col(c)))
    # Materialise the joined rows once: the three ranks each read them twice.
    scored = scored.checkpoint(eager=True)
    strategy = choose_strategy(scored, strategy, rows=largest_group(scored, LS))
    ranked = mid_rank(scored, "vorp_per_dollar", "vorp_per_dollar_rank", by=LS,
                      strategy=strategy)
    ranked = mid_rank(ranked, "ws_per_dollar", "ws_per_dollar_rank", by=LS, strategy=strategy)
    ranked = composite_rank(ranked, ["vorp_per_dollar_rank", "ws_per_dollar_rank"],
                            "overall_value_rank", by=LS, strategy=strategy)
    return ranked.select(*METRIC_COLUMNS)


def best_ranked_rows(metrics: DataFrame) -> DataFrame:
    """One row per league-season and display name: its first row, all columns kept."""
    return first_row_per_key(metrics.select(*METRIC_COLUMNS), [*LS, "player"], FIRST_ROW_ORDER)


def league_population(advanced: DataFrame, salaries: DataFrame, minutes: DataFrame,
                      metrics: DataFrame) -> DataFrame:
    """Per league-season of ``advanced``: source, joined, ranked and unranked row counts."""
    adv_rows = advanced.groupBy(*LS).agg(F.count(F.lit(1)).alias("advanced_rows"))
    joined = joined_row_counts(advanced, salaries, minutes).withColumnRenamed("rows",
                                                                               "joined_rows")
    ranked = metrics.groupBy(*LS).agg(
        F.count(F.lit(1)).alias("ranked_rows"),
        F.count_distinct("player").alias("ranked_names"),
        F.count_if(F.col("overall_value_rank").isNull()).alias("unranked_rows"))
    out = adv_rows.join(joined, LS, "left").join(ranked, LS, "left")
    zero = F.lit(0).cast("long")
    return out.select(*LS, F.col("advanced_rows").cast("long"),
                      *[F.coalesce(F.col(c).cast("long"), zero).alias(c)
                        for c in ("joined_rows", "ranked_rows", "ranked_names", "unranked_rows")])


def metrics_load(advanced: DataFrame, salaries: DataFrame, minutes: DataFrame, **options) -> DataFrame:
    """The value metrics with the columns that ``player_metrics`` stores."""
    return value_metrics(advanced, salaries, minutes, **options).select(*business_columns(METRICS))


# -- jobs over a folder of stored tables ------------------------------------------------------

def stored_value_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The value metrics that a refresh stored in ``root``; computed where there are none."""
    t = StoredTables(spark, root)
    stored = t.metrics()
    return stored.select(*METRIC_COLUMNS) if stored is not None else value_metrics(t.advanced(), t.salaries(), t.minutes())


def first_league_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The value metrics of the first league-season that has any; only its rows are matched and ranked."""
    t = StoredTables(spark, root)
    stored = t.metrics()
    if stored is not None:
        first = stored.select(*LS).orderBy(*LS).limit(1)
        return stored.join(F.broadcast(first), LS, "left_semi").select(*METRIC_COLUMNS)
    sources = (t.advanced(), t.salaries(), t.minutes())
    shared = sources[0].select(*LS).distinct()
    for other in sources[1:]:
        shared = shared.join(other.select(*LS), LS, "left_semi")
    found = value_metrics(*(df.limit(0) for df in sources))
    for league, season in shared.orderBy(*LS).toLocalIterator():
        here = (F.col("league") == league) & (F.col("season") == season)
        found = value_metrics(*(df.where(here) for df in sources))
        if not found.isEmpty():
            break
    return found


def value_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``player_metrics``, in the store of folder ``root``, from its three source tables; return the new rows."""
    t = StoredTables(spark, root)
    store = SnapshotStore(spark, store_path(spark, root))
    create_tables(store)
    store.replace(METRICS, metrics_load(t.advanced(), t.salaries(), t.minutes()))
    return store.read(METRICS).select(*METRIC_COLUMNS)


def best_ranked_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return best_ranked_rows(stored_value_metrics(spark, root))


# -- reference SQL ----------------------------------------------------------------------------

def _value_metrics_sql() -> str:
    from valuerank.functions.sql import divide_sql, mid_rank_sql, name_key_sql

    ls = "league, season"
    return f"""
WITH adv AS (
  SELECT league, season, {name_key_sql('player')} AS k, player, player_id, bpm, vorp, per, ws
  FROM advanced_stats),
sal AS (SELECT league, season, {name_key_sql('player')} AS k, salary FROM salaries),
mins AS (SELECT league, season, {name_key_sql('player_name')} AS k, min FROM minutes_played
         WHERE min >= 10),
j AS (
  SELECT a.league, a.season, a.player, a.player_id, s.salary, m.min, a.vorp, a.bpm, a.per, a.ws,
         {divide_sql('a.vorp', 's.salary')} AS vorp_per_dollar,
         {divide_sql('a.ws', 's.salary')} AS ws_per_dollar
  FROM adv a JOIN sal s ON a.league = s.league AND a.season = s.season AND a.k = s.k
             JOIN mins m ON a.league = m.league AND a.season = m.season AND a.k = m.k),
r1 AS (
  SELECT *, {mid_rank_sql('vorp_per_dollar', ls)} AS vorp_per_dollar_rank,
            {mid_rank_sql('ws_per_dollar', ls)} AS ws_per_dollar_rank
  FROM j)
SELECT league, season::INTEGER AS season, player, player_id, salary, min, vorp, bpm, per, ws,
       vorp_per_dollar, ws_per_dollar, vorp_per_dollar_rank, ws_per_dollar_rank,
       {mid_rank_sql('vorp_per_dollar_rank + ws_per_dollar_rank', ls, descending=False)}
         AS overall_value_rank
FROM r1
"""


# Value metrics computed by plain window ranks in DuckDB.
VALUE_METRICS_SQL = _value_metrics_sql()

# One row per league-season and name: its first row of the value metrics.
BEST_RANKED_ROWS_SQL = f"""
WITH vm AS ({VALUE_METRICS_SQL})
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY league, season, player ORDER BY
         overall_value_rank ASC NULLS LAST, player_id ASC NULLS LAST, salary ASC NULLS LAST,
         min ASC NULLS LAST, vorp ASC NULLS LAST, bpm ASC NULLS LAST, per ASC NULLS LAST,
         ws ASC NULLS LAST) AS rn
  FROM vm) WHERE rn = 1
"""
