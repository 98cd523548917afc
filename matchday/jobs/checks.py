"""Data-quality jobs over the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday import schemas
from matchday.jobs.common import Delivered
from matchday.plans import quality


def _delivered_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    d = Delivered(spark, source_dir)
    return {name: d.raw(name) for name in schemas.BASE_TABLES}


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each of the six delivered tables."""
    return quality.table_row_counts(_delivered_tables(spark, source_dir))


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated primary keys of the six delivered tables."""
    return quality.primary_key_violations(_delivered_tables(spark, source_dir))


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign keys that name no row of their parent table, for all seven keys."""
    return quality.foreign_key_violations(_delivered_tables(spark, source_dir))


def goals_missing_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goals with a NULL match, player or team."""
    return quality.goals_missing_keys(Delivered(spark, source_dir).raw("goals"))


def matches_missing_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches with a NULL stadium, team or tournament."""
    return quality.matches_missing_keys(Delivered(spark, source_dir).raw("matches"))


def self_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches with the same team on both sides."""
    return quality.self_matches(Delivered(spark, source_dir).raw("matches"))


def outcome_score_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches whose outcome is unknown or contradicts the score."""
    return quality.outcome_score_mismatches(Delivered(spark, source_dir).raw("matches"))


def score_goal_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores compared with the goal rows of each match."""
    d = Delivered(spark, source_dir)
    return quality.score_goal_reconciliation(d.raw("matches"), d.raw("goals"))


def winner_not_a_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tournaments whose winner names no team."""
    d = Delivered(spark, source_dir)
    return quality.winner_not_a_team(d.raw("tournaments"), d.raw("teams"))


# Reference statements of the jobs above, in DuckDB SQL over the delivered tables.
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in schemas.BASE_TABLES
)

PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in schemas.KEYS.items()
)

FOREIGN_KEY_VIOLATIONS_SQL = " UNION ".join(
    f"SELECT DISTINCT '{fk.table}' AS table_name, '{fk.column}' AS column_name, "
    f"c.{schemas.KEYS[fk.table]} AS row_id, c.{fk.column} AS missing_key FROM {fk.table} c "
    f"WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})"
    for fk in schemas.FOREIGN_KEYS
)

GOALS_MISSING_KEYS_SQL = """
SELECT DISTINCT * FROM goals WHERE match_id IS NULL OR player_id IS NULL OR team_id IS NULL"""

MATCHES_MISSING_KEYS_SQL = """
SELECT DISTINCT * FROM matches
WHERE stadium_id IS NULL OR home_team_id IS NULL OR away_team_id IS NULL OR tournament_id IS NULL"""

SELF_MATCHES_SQL = """
SELECT DISTINCT match_id, home_team_id AS team_id, tournament_id, outcome
FROM matches WHERE home_team_id = away_team_id"""

OUTCOME_SCORE_MISMATCHES_SQL = """
WITH m AS (SELECT DISTINCT match_id, outcome, home_team_score, away_team_score,
             CASE WHEN home_team_score > away_team_score THEN 'home team win'
                  WHEN home_team_score < away_team_score THEN 'away team win'
                  WHEN home_team_score = away_team_score THEN 'draw' END AS expected
           FROM matches)
SELECT match_id, outcome, home_team_score, away_team_score, expected,
  CASE WHEN outcome IS NULL OR outcome NOT IN ('home team win', 'away team win', 'draw')
       THEN 'unknown_outcome' ELSE 'differs_from_score' END AS kind
FROM m
WHERE outcome IS NULL OR outcome NOT IN ('home team win', 'away team win', 'draw')
   OR (expected IS NOT NULL AND outcome <> expected)"""

SCORE_GOAL_RECONCILIATION_SQL = """
WITH m AS (SELECT DISTINCT match_id, home_team_id, away_team_id, home_team_score, away_team_score
           FROM matches WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL
             AND home_team_id <> away_team_id),
g AS (SELECT DISTINCT goal_id, match_id, team_id FROM goals),
c AS (SELECT m.match_id, m.home_team_score, m.away_team_score,
        CAST(count(g.goal_id) FILTER (WHERE g.team_id = m.home_team_id) AS BIGINT) AS home_goal_rows,
        CAST(count(g.goal_id) FILTER (WHERE g.team_id = m.away_team_id) AS BIGINT) AS away_goal_rows,
        CAST(count(g.goal_id) FILTER (WHERE g.team_id IS NULL OR
             (g.team_id <> m.home_team_id AND g.team_id <> m.away_team_id)) AS BIGINT) AS other_goal_rows
      FROM m LEFT JOIN g ON g.match_id = m.match_id
      GROUP BY m.match_id, m.home_team_score, m.away_team_score)
SELECT *, coalesce(home_team_score = home_goal_rows AND away_team_score = away_goal_rows
                   AND other_goal_rows = 0, false) AS consistent
FROM c"""

WINNER_NOT_A_TEAM_SQL = """
SELECT DISTINCT tournament_id, winner FROM tournaments t
WHERE winner IS NOT NULL AND winner <> ''
  AND NOT EXISTS (SELECT 1 FROM teams WHERE team_name = t.winner)"""
