"""Matching records across sources by name key, and auditing the misses.

Work is per league-season: rows of different league-seasons never join or
count together, so every join key starts with (league, season).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuerank.functions.names import name_key
from valuerank.session import ensure_checkpoint_dir
from valuerank.sources.tables import LEAGUE_SEASON

LS = list(LEAGUE_SEASON)

# Source labels used in key listings and match reports.
SOURCE_ADVANCED = "advanced"
SOURCE_SALARIES = "salaries"
SOURCE_MINUTES = "minutes"

# Keys listed per league-season and source in a match report.
SAMPLE_SIZE = 20


def with_name_key(df: DataFrame, name_col: str, out: str = "name_key") -> DataFrame:
    return df.withColumn(out, name_key(name_col))


def name_keys(advanced: DataFrame, salaries: DataFrame, minutes: DataFrame) -> DataFrame:
    """One row per source and distinct display name, with its key.

    Names are made distinct before the key is computed, so the Python fold
    runs once per name rather than once per row.
    """
    names = (advanced.select(F.lit(SOURCE_ADVANCED).alias("source"), F.col("player").alias("name"))
             .unionByName(salaries.select(F.lit(SOURCE_SALARIES).alias("source"),
                                          F.col("player").alias("name")))
             .unionByName(minutes.select(F.lit(SOURCE_MINUTES).alias("source"),
                                         F.col("player_name").alias("name")))
             .distinct())
    return names.select("source", "name", name_key("name").alias("name_key"))


def keyed_sources(advanced: DataFrame, salaries: DataFrame, minutes: DataFrame,
                  min_usage: float | None = None):
    """The three sources projected to the join columns, each with its key.

    ``min_usage`` keeps only minutes rows at or above it; the filter comes
    before the key so it reaches the Parquet scan.
    """
    if min_usage is not None:
        minutes = minutes.where(F.col("min") >= F.lit(float(min_usage)))
    adv = advanced.select(*LS, name_key("player").alias("name_key"), "player", "player_id",
                          "bpm", "vorp", "per", "ws")
    sal = salaries.select(*LS, name_key("player").alias("name_key"),
                          F.col("player").alias("salary_player"), "salary")
    mins = minutes.select(*LS, name_key("player_name").alias("name_key"),
                          F.col("player_name").alias("minutes_player"), "min")
    return adv, sal, mins


MATCHED_COLUMNS = ["league", "season", "name_key", "player", "player_id", "salary_player",
                   "salary", "minutes_player", "min", "vorp", "bpm", "per", "ws"]


def matched_rows(advanced: DataFrame, salaries: DataFrame, minutes: DataFrame,
                 min_usage: float | None = None) -> DataFrame:
    """Three-way inner join on (league, season, name key), every fan-out row kept.

    ``min_usage``, when given, keeps only minutes rows at or above it; the
    filter is applied to the minutes scan before the join.
    """
    adv, sal, mins = keyed_sources(advanced, salaries, minutes, min_usage)
    keys = [*LS, "name_key"]
    return adv.join(sal, keys, "inner").join(mins, keys, "inner").select(*MATCHED_COLUMNS)


def joined_row_counts(advanced: DataFrame, salaries: DataFrame, minutes: DataFrame,
                      min_usage: float | None = None) -> DataFrame:
    """Rows the three-way join would produce, per league-season, without producing them.

    Per key the join yields (advanced rows) x (salary rows) x (minutes rows);
    summing those products counts the fan-out with three small aggregations.
    """
    adv, sal, mins = keyed_sources(advanced, salaries, minutes, min_usage)
    keys = [*LS, "name_key"]
    a = adv.where(F.col("name_key").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("a"))
    s = sal.where(F.col("name_key").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("s"))
    m = mins.where(F.col("name_key").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("m"))
    return (a.join(s, keys).join(m, keys)
            .groupBy(*LS).agg(F.sum(F.col("a") * F.col("s") * F.col("m")).alias("rows")))


def unmatched_names(advanced: DataFrame, salaries: DataFrame, minutes: DataFrame) -> DataFrame:
    """Distinct advanced keys per league-season with no equal key in a source.

    Only advanced keys are checked against the sources, not the reverse. A
    null key never matches and is not listed.
    """
    adv, sal, mins = keyed_sources(advanced, salaries, minutes)
    keys = [*LS, "name_key"]
    adv_keys = adv.select(*keys).where(F.col("name_key").isNotNull()).distinct()
    found = adv_keys
    for label, source in ((SOURCE_SALARIES, sal), (SOURCE_MINUTES, mins)):
        have = source.select(*keys).where(F.col("name_key").isNotNull()).distinct()
        found = found.join(have.withColumn(label, F.lit(True)), keys, "left")
    missing = F.array_compact(F.array(*[F.when(F.col(label).isNull(), F.lit(label)) for label in (SOURCE_SALARIES, SOURCE_MINUTES)]))
    return found.select(*LS, F.explode(missing).alias("source"), "name_key")


def match_report(advanced: DataFrame, salaries: DataFrame, minutes: DataFrame,
                 sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Per league-season and source: how many advanced keys are unmatched, and the first few.

    The sample is the ``sample_size`` smallest keys in code-point order. The
    per-group limit is applied before the shuffle (a partial window group
    limit), so a league-season with many misses never gathers them in one task.
    Exactly two rows per league-season of ``advanced``; zero counts are kept.
    The unmatched keys are pinned, as both the count and the sample read them.
    """
    ensure_checkpoint_dir(advanced.sparkSession)
    misses = unmatched_names(advanced, salaries, minutes).checkpoint()
    groups = [*LS, "source"]
    counts = misses.groupBy(*groups).agg(F.count(F.lit(1)).alias("unmatched_count"))
    # Spark compares strings by their UTF-8 bytes, which is code-point order.
    w = Window.partitionBy(*groups).orderBy("name_key")
    firsts = (misses.withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") <= sample_size)
              .groupBy(*groups)
              .agg(F.sort_array(F.collect_list("name_key")).alias("sample")))
    sources = F.array(F.lit(SOURCE_SALARIES), F.lit(SOURCE_MINUTES))
    frame = advanced.select(*LS).distinct().select(*LS, F.explode(sources).alias("source"))
    return (frame.join(counts, groups, "left").join(firsts, groups, "left")
            .select(*groups,
                    F.coalesce("unmatched_count", F.lit(0)).cast("long").alias("unmatched_count"),
                    F.coalesce("sample", F.array().cast("array<string>")).alias("sample")))


def name_key_collisions(advanced: DataFrame) -> DataFrame:
    """Keys shared by two or more distinct display names in one league-season.

    ``names`` lists the display names once each in code-point order; the
    empty key (a wholly non-Latin name) is included.
    """
    keys = [*LS, "name_key"]
    per_name = (advanced.groupBy(*LS, "player").agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("name_key", name_key("player"))
                .where(F.col("name_key").isNotNull()))
    grouped = per_name.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_names"),
        F.sum("rows").alias("n_rows"),
        F.sort_array(F.collect_list("player")).alias("names"))
    return (grouped.where(F.col("n_names") >= 2)
            .select(*keys, "names",
                    F.col("n_names").cast("long"), F.col("n_rows").cast("long")))


def salary_pairs(salaries: DataFrame) -> DataFrame:
    """Distinct (league, season, player, salary); null salaries left out."""
    return (salaries.where(F.col("salary").isNotNull())
            .select(*LS, "player", "salary").distinct())
