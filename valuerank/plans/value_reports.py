"""Reports over the value metrics: fair salaries, teams, movers and percentile bands.

All of them take the value metrics as they are: every league-season stands
alone, and a display name's rank is the best of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuerank.functions.labels import rank_percentile
from valuerank.functions.names import name_key
from valuerank.functions.numbers import per_cost_ratio, round_half_even
from valuerank.operators.cleaning import is_total_marker
from valuerank.operators.ranking import first_row_per_key, population
from valuerank.plans.metrics import stored_value_metrics
from valuerank.sources.tables import LEAGUE_SEASON, StoredTables

LS = list(LEAGUE_SEASON)

# Tenths of the league percentile.
BANDS = 10
# Team text of a total row in seasons before 2015.
OLD_TOTAL = "TOT"
# Squared correlation from which two measures count as proportional.
PROPORTIONAL = 1 - 1e-12


def _finite(*names: str) -> Column:
    usable = F.lit(True)
    for name in names:
        c = F.col(name)
        usable = usable & c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return usable


def expected_salary(metrics: DataFrame) -> DataFrame:
    """Each row's salary by its league-season's going rate for VORP and win shares.

    The rate is the least-squares fit of salary on both measures with an
    intercept, from one aggregation of variances and covariances. Where a measure
    is constant, or both are proportional, one of them decides alone: the fitted
    salaries are the same for every solution. Rows with a missing or infinite
    value get null and do not influence the fit.
    """
    usable = _finite("salary", "vorp", "ws")
    sums = metrics.where(usable).groupBy(*LS).agg(
        *[F.avg(c).alias(f"mean_{c}") for c in ("salary", "vorp", "ws")],
        F.var_pop("vorp").alias("vv"), F.var_pop("ws").alias("ww"), F.covar_pop("vorp", "ws").alias("vw"),
        F.covar_pop("vorp", "salary").alias("vs"), F.covar_pop("ws", "salary").alias("ws_s"))
    vv, ww, vw, vs, ws = (F.col(c) for c in ("vv", "ww", "vw", "vs", "ws_s"))
    alone = (vv == 0) | (ww == 0) | (vw * vw >= PROPORTIONAL * vv * ww)
    determinant = vv * ww - vw * vw
    per_vorp = F.when(vv == 0, 0.0).when(alone, F.try_divide(vs, vv)).otherwise(F.try_divide(vs * ww - ws * vw, determinant))
    per_ws = (F.when(ww == 0, 0.0).when(alone, F.when(vv == 0, F.try_divide(ws, ww)).otherwise(0.0))
              .otherwise(F.try_divide(ws * vv - vs * vw, determinant)))
    rates = sums.select(*LS, "mean_salary", "mean_vorp", "mean_ws", per_vorp.alias("per_vorp"), per_ws.alias("per_ws"))
    fitted = (F.col("mean_salary") + F.col("per_vorp") * (F.col("vorp") - F.col("mean_vorp"))
              + F.col("per_ws") * (F.col("ws") - F.col("mean_ws")))
    return metrics.join(rates, LS, "left").select(
        *LS, "player", "player_id", "salary", "vorp", "ws", F.when(usable, fitted).alias("expected_salary"))


def team_value_totals(metrics: DataFrame, player_teams: DataFrame) -> DataFrame:
    """Per team: ranked names, their salaries, and the VORP that a dollar of them buys.

    A name counts once, by its first row, for the last team that ``player_teams``
    lists for its name key; names without one share a null team. VORP totals are
    rounded to two places.
    """
    order = [("overall_value_rank", True), ("player_id", True), ("salary", True), ("min", True), ("vorp", False)]
    names = first_row_per_key(metrics.select(*LS, "player", *[c for c, _ in order]), [*LS, "player"], order)
    lines = player_teams.where(F.col("team").isNotNull() & (F.col("team") != OLD_TOTAL) & ~is_total_marker("team"))
    teams = (lines.select(*LS, name_key("player").alias("name_key"), "team", "updated_at", "id")
             .groupBy(*LS, "name_key").agg(F.max_by("team", F.struct("updated_at", "id")).alias("team")))
    totals = (names.withColumn("name_key", name_key("player")).join(teams, [*LS, "name_key"], "left")
              .groupBy(*LS, "team").agg(F.count(F.lit(1)).alias("players"), F.sum("salary").alias("salary"),
                                        F.sum("vorp").alias("total"))
              .withColumn("vorp", round_half_even("total", 2)))
    return totals.select(*LS, "team", "players", "salary", "vorp", per_cost_ratio("vorp", "salary").alias("vorp_per_dollar"))


def _name_ranks(metrics: DataFrame) -> DataFrame:
    """The best overall rank of each display name that has one."""
    return (metrics.groupBy(*LS, "player").agg(F.min("overall_value_rank").alias("rank"))
            .where(F.col("rank").isNotNull()))


def value_rank_movers(metrics: DataFrame) -> DataFrame:
    """Change of each name's overall value rank from the season before; a missed season is not bridged."""
    seasons = Window.partitionBy("league", "player").orderBy("season")
    before = F.lag(F.struct("season", "rank")).over(seasons)
    return (_name_ranks(metrics).withColumn("before", before).where("before.season = season - 1")
            .select(*LS, "player", F.col("before.rank").alias("previous_rank"), "rank",
                    (F.col("before.rank") - F.col("rank")).alias("rank_change")))


def percentile_bands(metrics: DataFrame) -> DataFrame:
    """Names in each tenth of the league percentile; ten rows per league-season with a ranked name.

    Band ``b`` holds rounded percentiles above ``10 * (b - 1)`` up to ``10 * b``, and the first one 0 too.
    """
    placed = _name_ranks(metrics).join(population(metrics, LS, "n"), LS)
    band = F.greatest(F.lit(1), F.ceil(rank_percentile("rank", "n") / BANDS))
    counts = placed.withColumn("band", band).groupBy(*LS).agg(
        F.array(*[F.count_if(F.col("band") == b) for b in range(1, BANDS + 1)]).alias("counts"))
    return (counts.select(*LS, F.posexplode("counts").alias("band", "players"))
            .select(*LS, (F.col("band") + 1).alias("band"), "players"))


# -- jobs over a folder of stored tables ------------------------------------------------------

def expected_salary_job(spark: SparkSession, root: str) -> DataFrame:
    return expected_salary(stored_value_metrics(spark, root))


def team_value_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return team_value_totals(stored_value_metrics(spark, root), StoredTables(spark, root).table("player_teams"))


def value_rank_movers_job(spark: SparkSession, root: str) -> DataFrame:
    return value_rank_movers(stored_value_metrics(spark, root))


def percentile_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return percentile_bands(stored_value_metrics(spark, root))


# -- reference SQL ----------------------------------------------------------------------------

def _reports_sql() -> tuple[str, str]:
    from valuerank.functions.sql import percentile_sql
    from valuerank.plans.metrics import VALUE_METRICS_SQL

    ranks = f"""WITH vm AS ({VALUE_METRICS_SQL}),
ranks AS (SELECT league, season, player, min(overall_value_rank) AS rank FROM vm
          GROUP BY ALL HAVING min(overall_value_rank) IS NOT NULL)"""
    movers = f"""{ranks}
SELECT b.league, b.season, b.player, a.rank AS previous_rank, b.rank, a.rank - b.rank AS rank_change
FROM ranks a JOIN ranks b ON a.league = b.league AND a.player = b.player AND a.season + 1 = b.season"""
    bands = f"""{ranks},
sizes AS (SELECT league, season, count(*) AS n FROM vm GROUP BY ALL),
placed AS (SELECT league, season, {percentile_sql('rank', 'n')} AS p FROM ranks JOIN sizes USING (league, season))
SELECT league, season, b::INTEGER AS band,
       count(*) FILTER (WHERE p <= 10 * b AND (p > 10 * (b - 1) OR b = 1))::BIGINT AS players
FROM placed, range(1, 11) t(b) GROUP BY league, season, b"""
    return movers, bands


# Ranks of consecutive seasons joined, and names counted by percentile.
VALUE_RANK_MOVERS_SQL, PERCENTILE_BANDS_SQL = _reports_sql()
