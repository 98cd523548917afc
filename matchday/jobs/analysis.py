"""Analysis jobs over the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.jobs.common import Delivered
from matchday.plans import analysis, approximate


def team_overall_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's all-time record."""
    d = Delivered(spark, source_dir)
    return analysis.team_overall_record(d.typed("teams"), d.raw("matches"))


def top_scorers_by_tournament(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three leading scorers of every tournament."""
    d = Delivered(spark, source_dir)
    return analysis.top_scorers_by_tournament(d.raw("goals"), d.raw("matches"))


def team_top_scorer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's leading scorer."""
    return analysis.team_top_scorer(Delivered(spark, source_dir).raw("goals"))


def head_to_head_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results between every pair of teams that met."""
    return analysis.head_to_head_records(Delivered(spark, source_dir).raw("matches"))


def stadium_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches, goals and active dates of every stadium."""
    d = Delivered(spark, source_dir)
    return analysis.stadium_usage(d.raw("stadiums"), d.raw("matches"))


def goals_by_minute_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goals per tournament by minute band."""
    d = Delivered(spark, source_dir)
    return analysis.goals_by_minute_band(d.raw("goals"), d.raw("matches"))


def penalty_and_own_goal_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Penalty and own-goal shares per tournament."""
    d = Delivered(spark, source_dir)
    return analysis.penalty_and_own_goal_shares(d.raw("goals"), d.raw("matches"))


def team_recent_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points over each team's last five matches, at every match."""
    d = Delivered(spark, source_dir)
    return analysis.team_recent_form(d.raw("teams"), d.raw("matches"))


def player_career_progression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goals per player and year with the running career total."""
    d = Delivered(spark, source_dir)
    return analysis.player_career_progression(d.raw("goals"), d.raw("matches"))


def stage_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results and goals per tournament stage."""
    return analysis.stage_results(Delivered(spark, source_dir).raw("matches"))


def player_tournament_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's goals and scoring matches in each tournament."""
    d = Delivered(spark, source_dir)
    return analysis.player_tournament_statistics(d.raw("goals"), d.raw("matches"))


def approx_scoring_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched count of each player's scoring matches."""
    d = Delivered(spark, source_dir)
    return approximate.approx_scoring_matches(d.raw("players"), d.raw("goals"))


def approx_distinct_scorers_per_tournament(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched count of each tournament's distinct scorers."""
    d = Delivered(spark, source_dir)
    return approximate.approx_distinct_scorers_per_tournament(d.raw("goals"), d.raw("matches"))


def approx_goal_minute_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of the goal minute."""
    return approximate.approx_goal_minute_quantiles(Delivered(spark, source_dir).raw("goals"))


def approx_top_scorers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players holding at least one percent of all goals."""
    return approximate.approx_top_scorers(Delivered(spark, source_dir).raw("goals"))


# Reference statements of the exact jobs above, in DuckDB SQL over the delivered tables.
_TOURNAMENT_GOALS = """
g AS (SELECT DISTINCT * FROM goals),
m AS (SELECT DISTINCT * FROM matches),
tg AS (SELECT g.*, m.tournament_id FROM g JOIN m ON g.match_id = m.match_id
       WHERE m.tournament_id IS NOT NULL)"""


def team_tournament_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deepest stage each team reached in each tournament."""
    d = Delivered(spark, source_dir)
    return analysis.team_tournament_progress(d.typed("teams"), d.raw("matches"))


def match_score_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """The running score of every match after each goal."""
    d = Delivered(spark, source_dir)
    return analysis.match_score_timeline(d.raw("goals"), d.raw("matches"))


def scoring_trends_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goals per match in each edition year and the change between years."""
    d = Delivered(spark, source_dir)
    return analysis.scoring_trends_by_year(d.typed("tournaments"), d.raw("matches"))


def match_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known of both teams before each match."""
    return analysis.match_features(Delivered(spark, source_dir).raw("matches"))


def tournament_final_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The final table of every tournament."""
    d = Delivered(spark, source_dir)
    return analysis.final_standings(d.typed("teams"), d.raw("matches"))


def possible_duplicate_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players who may be one person under several ids, with their goals."""
    d = Delivered(spark, source_dir)
    return analysis.possible_duplicate_players(d.raw("players"), d.raw("goals"))


def team_unbeaten_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's longest runs without defeat and of wins."""
    d = Delivered(spark, source_dir)
    return analysis.team_unbeaten_runs(d.raw("teams"), d.raw("matches"))


def upcoming_field_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles and all-time record of the teams entered for tournaments to come."""
    d = Delivered(spark, source_dir)
    return analysis.upcoming_field_preview(d.raw("tournaments"), d.raw("entrants"), d.raw("teams"), d.raw("matches"))


def _half_up(num: str, den: str) -> str:
    """``num / den`` rounded half-up to 4 places as DECIMAL(9,4); NULL when ``den`` is 0."""
    return f"CAST(((20000 * ({num}) + ({den})) // nullif(2 * ({den}), 0)) * 0.0001 AS DECIMAL(9,4))"


TOP_SCORERS_BY_TOURNAMENT_SQL = f"""
WITH {_TOURNAMENT_GOALS},
per AS (SELECT tournament_id, player_id, CAST(count(*) AS BIGINT) AS goals FROM tg
        WHERE player_id IS NOT NULL GROUP BY ALL),
r AS (SELECT tournament_id, CAST(row_number() OVER (PARTITION BY tournament_id
        ORDER BY goals DESC, player_id) AS INTEGER) AS rank, player_id, goals FROM per)
SELECT * FROM r WHERE rank <= 3"""

TEAM_TOP_SCORER_SQL = """
WITH g AS (SELECT DISTINCT * FROM goals WHERE team_id IS NOT NULL AND player_id IS NOT NULL),
per AS (SELECT team_id, player_id, CAST(count(*) AS BIGINT) AS goals FROM g GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY goals DESC, player_id) AS rn,
             CAST(sum(goals) OVER (PARTITION BY team_id) AS BIGINT) AS team_goals FROM per)
SELECT team_id, player_id, goals, team_goals FROM r WHERE rn = 1"""

HEAD_TO_HEAD_RECORDS_SQL = """
WITH m AS (SELECT DISTINCT * FROM matches WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL
           AND home_team_id <> away_team_id),
s AS (SELECT least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
             home_team_id < away_team_id AS a_home, * FROM m)
SELECT team_a, team_b, CAST(count(*) AS BIGINT) AS matches,
  CAST(count(*) FILTER (WHERE (a_home AND outcome = 'home team win') OR (NOT a_home AND outcome = 'away team win')) AS BIGINT) AS team_a_wins,
  CAST(count(*) FILTER (WHERE (a_home AND outcome = 'away team win') OR (NOT a_home AND outcome = 'home team win')) AS BIGINT) AS team_b_wins,
  CAST(count(*) FILTER (WHERE outcome = 'draw') AS BIGINT) AS draws,
  CAST(sum(CASE WHEN a_home THEN home_team_score ELSE away_team_score END) AS BIGINT) AS team_a_goals,
  CAST(sum(CASE WHEN a_home THEN away_team_score ELSE home_team_score END) AS BIGINT) AS team_b_goals
FROM s GROUP BY team_a, team_b"""

STADIUM_USAGE_SQL = """
WITH s AS (SELECT DISTINCT stadium_id, stadium_name FROM stadiums), m AS (SELECT DISTINCT * FROM matches)
SELECT s.stadium_id, s.stadium_name, CAST(count(m.match_id) AS BIGINT) AS matches,
  CAST(sum(m.home_team_score + m.away_team_score) AS BIGINT) AS total_goals,
  min(m.match_date) AS first_match, max(m.match_date) AS last_match
FROM s LEFT JOIN m ON m.stadium_id = s.stadium_id GROUP BY s.stadium_id, s.stadium_name"""

GOALS_BY_MINUTE_BAND_SQL = f"""
WITH {_TOURNAMENT_GOALS}
SELECT tournament_id,
  CAST(count(*) FILTER (WHERE minute BETWEEN 1 AND 45) AS BIGINT) AS first_half,
  CAST(count(*) FILTER (WHERE minute BETWEEN 46 AND 90) AS BIGINT) AS second_half,
  CAST(count(*) FILTER (WHERE minute BETWEEN 91 AND 120) AS BIGINT) AS extra_time,
  CAST(count(*) FILTER (WHERE minute IS NULL OR minute < 1 OR minute > 120) AS BIGINT) AS other,
  CAST(count(*) AS BIGINT) AS total
FROM tg GROUP BY tournament_id"""

PENALTY_AND_OWN_GOAL_SHARES_SQL = f"""
WITH {_TOURNAMENT_GOALS},
c AS (SELECT tournament_id, CAST(count(*) AS BIGINT) AS goals,
        CAST(count(*) FILTER (WHERE penalty = 1) AS BIGINT) AS penalties,
        CAST(count(*) FILTER (WHERE own_goal = 1) AS BIGINT) AS own_goals
      FROM tg GROUP BY tournament_id)
SELECT *, {_half_up('100 * penalties', 'goals')} AS penalty_pct,
          {_half_up('100 * own_goals', 'goals')} AS own_goal_pct FROM c"""

TEAM_RECENT_FORM_SQL = """
WITH m AS (SELECT DISTINCT * FROM matches WHERE match_date IS NOT NULL),
t AS (SELECT DISTINCT team_id FROM teams),
s AS (SELECT t.team_id, m.match_id, m.match_date,
        CAST(CASE WHEN (m.home_team_id = t.team_id AND m.outcome = 'home team win')
                    OR (m.away_team_id = t.team_id AND m.outcome = 'away team win') THEN 3
                  WHEN m.outcome = 'draw' THEN 1 ELSE 0 END AS INTEGER) AS points
      FROM t JOIN m ON t.team_id = m.home_team_id OR t.team_id = m.away_team_id)
SELECT team_id, match_id, match_date, points,
  CAST(sum(points) OVER w AS BIGINT) AS form_points,
  CAST(count(*) OVER w AS INTEGER) AS form_matches
FROM s WINDOW w AS (PARTITION BY team_id ORDER BY match_date, match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

PLAYER_CAREER_PROGRESSION_SQL = """
WITH g AS (SELECT DISTINCT * FROM goals WHERE player_id IS NOT NULL),
m AS (SELECT DISTINCT * FROM matches WHERE match_date IS NOT NULL),
per AS (SELECT g.player_id, CAST(year(m.match_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS goals
        FROM g JOIN m ON g.match_id = m.match_id GROUP BY ALL)
SELECT player_id, year, goals,
  CAST(sum(goals) OVER (PARTITION BY player_id ORDER BY year) AS BIGINT) AS career_goals FROM per"""

STAGE_RESULTS_SQL = """
WITH m AS (SELECT DISTINCT match_id, stage, home_team_score, away_team_score, outcome FROM matches)
SELECT lower(trim(stage)) AS stage, CAST(count(*) AS BIGINT) AS matches,
  CAST(count(*) FILTER (WHERE outcome = 'home team win') AS BIGINT) AS home_wins,
  CAST(count(*) FILTER (WHERE outcome = 'away team win') AS BIGINT) AS away_wins,
  CAST(count(*) FILTER (WHERE outcome = 'draw') AS BIGINT) AS draws,
  CAST(count(*) FILTER (WHERE outcome IS NULL OR outcome NOT IN ('home team win', 'away team win', 'draw')) AS BIGINT) AS other_outcomes,
  CAST(sum(home_team_score + away_team_score) AS BIGINT) AS total_goals,
  """ + _half_up(
    "sum(home_team_score + away_team_score)",
    "count(*) FILTER (WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL)",
) + """ AS avg_goals
FROM m GROUP BY lower(trim(stage))"""

PLAYER_TOURNAMENT_STATISTICS_SQL = f"""
WITH {_TOURNAMENT_GOALS},
c AS (SELECT player_id, tournament_id, CAST(count(*) AS BIGINT) AS goals,
             CAST(count(DISTINCT match_id) AS BIGINT) AS scoring_matches
      FROM tg WHERE player_id IS NOT NULL GROUP BY player_id, tournament_id)
SELECT *, {_half_up('goals', 'scoring_matches')} AS goals_per_match FROM c"""


MATCH_SCORE_TIMELINE_SQL = """
WITH g AS (
    SELECT DISTINCT goal_id, g.match_id, g.team_id, minute, g.team_id = home_team_id AS home
    FROM goals g JOIN matches m ON g.match_id = m.match_id
    WHERE home_team_id <> away_team_id AND g.team_id IN (home_team_id, away_team_id)
), r AS (
    SELECT *, count(*) FILTER (home) OVER w AS home_goals, count(*) FILTER (NOT home) OVER w AS away_goals,
           coalesce(sum(CASE WHEN home THEN 1 ELSE -1 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM g WINDOW w AS (PARTITION BY match_id ORDER BY minute NULLS LAST, goal_id)
)
SELECT goal_id, match_id, team_id, minute, home_goals, away_goals,
       CASE WHEN before = 0 THEN 'lead' WHEN home_goals = away_goals THEN 'equaliser' ELSE 'other' END AS effect
FROM r
"""

SCORING_TRENDS_BY_YEAR_SQL = """
WITH t AS (
    SELECT DISTINCT tournament_id, try_cast(trim(year) AS INTEGER) AS year FROM tournaments WHERE regexp_full_match(trim(year), '[+-]?[0-9]+')
), m AS (
    SELECT DISTINCT match_id, tournament_id, home_team_score + away_team_score AS n FROM matches
    WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL
), y AS (
    SELECT year, count(DISTINCT t.tournament_id) AS tournaments, count(m.match_id) AS matches, coalesce(sum(n), 0)::BIGINT AS goals
    FROM t LEFT JOIN m ON t.tournament_id = m.tournament_id WHERE year IS NOT NULL GROUP BY year
), p AS (
    SELECT *, CASE WHEN matches > 0 THEN ((20000 * goals + matches) // (2 * matches) / 10000.0)::DECIMAL(9, 4) END AS goals_per_match FROM y
)
SELECT *, (goals_per_match - (SELECT arg_max(q.goals_per_match, q.year) FROM p q WHERE q.year < p.year AND q.goals_per_match IS NOT NULL))::DECIMAL(9, 4) AS change
FROM p
"""
