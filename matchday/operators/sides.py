"""The team's view of a match.

A team's matches are those where it is the home **or** the away side. Joining
teams to matches on that OR condition forces a nested-loop join, so instead
each match is exploded into its *distinct* team ids (one row for a match with
the same team on both sides) and every later step is an equi-join or a
group-by on ``team_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.schemas import AWAY_WIN, DRAW, HOME_WIN


def team_sides(matches: DataFrame, *extra: str) -> DataFrame:
    """One row per match and distinct non-NULL team id playing in it.

    Columns: ``team_id``, ``match_id``, the ``extra`` match columns, and the
    team's view: ``is_home``, ``is_away`` (both true for a self-match), ``win``,
    ``loss``, ``draw`` (0/1 ints from the exact outcome strings), ``scored``,
    ``conceded`` (home view when the team is home) and ``difference`` (NULL
    unless both scores are present).
    """
    home, away = F.col("home_team_id"), F.col("away_team_id")
    sides = matches.select(
        "match_id",
        "home_team_id",
        "away_team_id",
        "home_team_score",
        "away_team_score",
        "outcome",
        *extra,
        F.explode(F.array_distinct(F.array(home, away))).alias("team_id"),
    ).where(F.col("team_id").isNotNull())
    is_home = F.coalesce(F.col("team_id") == home, F.lit(False))
    is_away = F.coalesce(F.col("team_id") == away, F.lit(False))
    outcome = F.col("outcome")
    hs, as_ = F.col("home_team_score"), F.col("away_team_score")

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False)).cast("int")

    return sides.select(
        "team_id",
        "match_id",
        *extra,
        is_home.alias("is_home"),
        is_away.alias("is_away"),
        flag((is_home & (outcome == HOME_WIN)) | (is_away & (outcome == AWAY_WIN))).alias("win"),
        flag((is_home & (outcome == AWAY_WIN)) | (is_away & (outcome == HOME_WIN))).alias("loss"),
        flag(outcome == DRAW).alias("draw"),
        F.when(is_home, hs).otherwise(as_).alias("scored"),
        F.when(is_home, as_).otherwise(hs).alias("conceded"),
        F.when(is_home, hs - as_).otherwise(as_ - hs).alias("difference"),
    )


def result_sums() -> list[Column]:
    """Aggregates of a team's results and goals over its side rows."""
    return [
        F.sum("win").cast("long").alias("wins"),
        F.sum("loss").cast("long").alias("losses"),
        F.sum("draw").cast("long").alias("draws"),
        F.sum("scored").cast("long").alias("goals_scored"),
        F.sum("conceded").cast("long").alias("goals_conceded"),
        F.sum("difference").cast("long").alias("goal_difference"),
    ]
