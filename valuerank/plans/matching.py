"""Jobs that audit name matching: keys, collisions, joins and misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuerank.functions.sql import name_key_sql
from valuerank.operators import matching as m
from valuerank.plans.metrics import VALUE_METRICS_SQL, league_population
from valuerank.plans.metrics import value_metrics
from valuerank.sources.tables import StoredTables


def _sources(spark: SparkSession, root: str):
    t = StoredTables(spark, root)
    return t.advanced(), t.salaries(), t.minutes()


def name_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return m.name_keys(*_sources(spark, root))


def name_key_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return m.name_key_collisions(StoredTables(spark, root).advanced())


def matched_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return m.matched_rows(*_sources(spark, root))


def unmatched_names_job(spark: SparkSession, root: str) -> DataFrame:
    return m.unmatched_names(*_sources(spark, root))


def match_report_job(spark: SparkSession, root: str) -> DataFrame:
    return m.match_report(*_sources(spark, root))


def salary_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return m.salary_pairs(StoredTables(spark, root).salaries())


def league_population_job(spark: SparkSession, root: str) -> DataFrame:
    adv, sal, mins = _sources(spark, root)
    return league_population(adv, sal, mins, value_metrics(adv, sal, mins))


# -- reference SQL ----------------------------------------------------------------------------

_KEYED = f"""
adv AS (SELECT league, season, player, {name_key_sql('player')} AS k, player_id, bpm, vorp, per, ws
        FROM advanced_stats),
sal AS (SELECT league, season, player, {name_key_sql('player')} AS k, salary FROM salaries),
mins AS (SELECT league, season, player_name, {name_key_sql('player_name')} AS k, min
         FROM minutes_played)"""

# Display names of the three sources with their keys.
NAME_KEYS_SQL = f"""
WITH names AS (
  SELECT DISTINCT 'advanced' AS source, player AS name FROM advanced_stats
  UNION SELECT DISTINCT 'salaries', player FROM salaries
  UNION SELECT DISTINCT 'minutes', player_name FROM minutes_played)
SELECT source, name, {name_key_sql('name')} AS name_key FROM names"""

# Keys that two or more display names of one league-season share.
NAME_KEY_COLLISIONS_SQL = f"""
WITH k AS (SELECT league, season, player, {name_key_sql('player')} AS name_key
           FROM advanced_stats)
SELECT league, season::INTEGER AS season, name_key,
       list_sort(list(DISTINCT player)) AS names,
       count(DISTINCT player)::BIGINT AS n_names, count(*)::BIGINT AS n_rows
FROM k WHERE name_key IS NOT NULL
GROUP BY league, season, name_key HAVING count(DISTINCT player) >= 2"""

# The three-way name-key join before any filter.
MATCHED_ROWS_SQL = f"""
WITH {_KEYED}
SELECT a.league, a.season::INTEGER AS season, a.k AS name_key, a.player, a.player_id,
       s.player AS salary_player, s.salary, n.player_name AS minutes_player, n.min,
       a.vorp, a.bpm, a.per, a.ws
FROM adv a JOIN sal s ON a.league = s.league AND a.season = s.season AND a.k = s.k
           JOIN mins n ON a.league = n.league AND a.season = n.season AND a.k = n.k"""

# Advanced keys with no equal key in a source of the same league-season.
UNMATCHED_NAMES_SQL = f"""
WITH {_KEYED},
ak AS (SELECT DISTINCT league, season, k FROM adv WHERE k IS NOT NULL)
SELECT league, season::INTEGER AS season, 'salaries' AS source, k AS name_key FROM ak
WHERE NOT EXISTS (SELECT 1 FROM sal s WHERE s.league = ak.league AND s.season = ak.season
                  AND s.k = ak.k)
UNION ALL
SELECT league, season::INTEGER, 'minutes', k FROM ak
WHERE NOT EXISTS (SELECT 1 FROM mins n WHERE n.league = ak.league AND n.season = ak.season
                  AND n.k = ak.k)"""

# Count and first 20 unmatched keys per league-season and source.
MATCH_REPORT_SQL = f"""
WITH u AS ({UNMATCHED_NAMES_SQL}),
frame AS (SELECT DISTINCT a.league, a.season::INTEGER AS season, s.source
          FROM advanced_stats a, (VALUES ('salaries'), ('minutes')) s(source)),
agg AS (SELECT league, season, source, count(*) AS n,
               list_sort(list(name_key))[1:20] AS sample FROM u GROUP BY ALL)
SELECT f.league, f.season, f.source, coalesce(agg.n, 0)::BIGINT AS unmatched_count,
       coalesce(agg.sample, []::VARCHAR[]) AS sample
FROM frame f LEFT JOIN agg USING (league, season, source)"""

# Distinct salary entries per league-season.
SALARY_PAIRS_SQL = """
SELECT DISTINCT league, season::INTEGER AS season, player, salary FROM salaries
WHERE salary IS NOT NULL"""

# Source, joined, ranked and unranked row counts per league-season.
LEAGUE_POPULATION_SQL = f"""
WITH vm AS ({VALUE_METRICS_SQL}),
j AS (SELECT league, season, count(*) AS joined_rows FROM ({MATCHED_ROWS_SQL}) GROUP BY ALL),
r AS (SELECT league, season, count(*) AS ranked_rows, count(DISTINCT player) AS ranked_names,
             count(*) FILTER (WHERE overall_value_rank IS NULL) AS unranked_rows
      FROM vm GROUP BY ALL),
a AS (SELECT league, season::INTEGER AS season, count(*) AS advanced_rows FROM advanced_stats
      GROUP BY ALL)
SELECT a.league, a.season, a.advanced_rows::BIGINT AS advanced_rows,
       coalesce(j.joined_rows, 0)::BIGINT AS joined_rows,
       coalesce(r.ranked_rows, 0)::BIGINT AS ranked_rows,
       coalesce(r.ranked_names, 0)::BIGINT AS ranked_names,
       coalesce(r.unranked_rows, 0)::BIGINT AS unranked_rows
FROM a LEFT JOIN j USING (league, season) LEFT JOIN r USING (league, season)"""
