"""The three stored aggregates (marts) of the warehouse.

* ``player_statistics``: one row per player (goals, scoring matches, position,
  goals per scoring match);
* ``team_performance``: one row per team and tournament it played in (results
  and goals), or one empty row for a team without matches;
* ``tournament_summary``: one row per tournament (attributes, stage flags,
  match and goal totals).

Each mart aggregates the fact table first and joins the dimension afterwards,
so the join moves one row per key instead of one per goal or match, and the
aggregation runs partial (map-side) before its shuffle, which keeps a hot key
(a prolific scorer, a team on a tenth of all matches) from landing in one task.

Inputs are the base tables in their stored types. With ``dedupe`` (the
default) exact repeated rows count once; stored tables, whose keys the load
jobs keep unique, can skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.names import display_name, raw_name
from matchday.functions.numbers import position_label, safe_ratio
from matchday.operators.rows import bounded_broadcast, distinct_by_key, distinct_clustered
from matchday.operators.sides import result_sums, team_sides
from matchday.schemas import STAGE_FLAGS

NAME_STYLES = {"display": display_name, "raw": raw_name}


def player_goal_counts(goals: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per scorer: ``total_goals`` (goal rows) and ``appearances`` (distinct non-NULL matches).

    Counting first per (player, match) keeps the distinct match count exact
    while both shuffles stay partial-aggregated.
    """
    g = goals.select("goal_id", "player_id", "match_id").where(F.col("player_id").isNotNull())
    if dedupe:
        g = distinct_clustered(g, "player_id", "match_id")
    per_match = g.groupBy("player_id", "match_id").agg(F.count(F.lit(1)).alias("n"))
    return per_match.groupBy("player_id").agg(
        F.sum("n").cast("long").alias("total_goals"),
        F.count("match_id").cast("long").alias("appearances"),
    )


def player_statistics(
    players: DataFrame, goals: DataFrame, name_style: str = "display", dedupe: bool = True
) -> DataFrame:
    """The per-player mart.

    ``name_style`` ``display`` drops the placeholder given name and gives NULL
    for a NULL given name (first build); ``raw`` keeps both, always with the
    space (refresh). Own goals and penalties count as the player's goals, and
    ``appearances`` counts matches in which the player scored.
    """
    counts = player_goal_counts(goals, dedupe)
    return _player_rows(distinct_by_key(players, "player_id", *_PLAYER_COLUMNS) if dedupe else players, counts, name_style)


_PLAYER_COLUMNS = ("player_id", "given_name", "family_name", "goal_keeper", "defender", "midfielder", "forward")


def _player_rows(players: DataFrame, totals: DataFrame, name_style: str) -> DataFrame:
    joined = players.select(*_PLAYER_COLUMNS).join(totals, "player_id", "left")
    name = NAME_STYLES[name_style](F.col("given_name"), F.col("family_name"))
    position = position_label(F.col("goal_keeper"), F.col("defender"), F.col("midfielder"), F.col("forward"))
    return _scoring_rows(joined.withColumns({"player_name": name, "position": position}))


def _scoring_rows(joined: DataFrame) -> DataFrame:
    """Mart rows from players and their totals; players without goals have zeros."""
    total = F.coalesce(F.col("total_goals"), F.lit(0).cast("long"))
    appearances = F.coalesce(F.col("appearances"), F.lit(0).cast("long"))
    return joined.select(
        "player_id",
        "player_name",
        total.alias("total_goals"),
        appearances.alias("appearances"),
        "position",
        safe_ratio(total, appearances).alias("avg_goals_per_match"),
    )


def _totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("player_id").agg(F.sum("goals").alias("total_goals"), F.count("match_id").alias("appearances"))


def counted_statistics(players: DataFrame, counts: DataFrame, name_style: str) -> DataFrame:
    """The per-player mart from ``counts`` of goals per player and match."""
    return _player_rows(players, _totals(counts), name_style)


def recounted_statistics(mart: DataFrame, counts: DataFrame) -> DataFrame:
    """The rows of a per-player mart with totals from other ``counts``."""
    return _scoring_rows(mart.select("player_id", "player_name", "position").join(_totals(counts), "player_id", "left"))


def team_results(matches: DataFrame, dedupe: bool = True) -> DataFrame:
    """Results and goals per team id and tournament, from the team's side of each match."""
    m = matches.select(
        "match_id", "home_team_id", "away_team_id", "tournament_id",
        "home_team_score", "away_team_score", "outcome",
    )
    if dedupe:
        m = m.distinct()
    return team_sides(m, "tournament_id").groupBy("team_id", "tournament_id").agg(*result_sums())


#: Sums of goals in the per-team mart, with the column that counts the matches in each.
GOAL_SUMS = {"goals_scored": "matches_scored", "goals_conceded": "matches_conceded", "goal_difference": "matches_compared"}


def countable_results(matches: DataFrame) -> DataFrame:
    """Results per team and tournament that more can be added to, from matches with ``n`` (1, or -1 to take one back)."""
    values = {"wins": "win", "losses": "loss", "draws": "draw", "goals_scored": "scored", "goals_conceded": "conceded", "goal_difference": "difference"}
    sides = team_sides(matches.withColumn("n", F.col("n").cast("long")), "tournament_id", "n")
    return sides.select(
        "team_id", "tournament_id", F.col("n").alias("matches"),
        *[(F.coalesce(value, F.lit(0)) * F.col("n")).alias(name) for name, value in values.items()],
        *[F.when(F.col(values[name]).isNotNull(), F.col("n")).otherwise(0).alias(known) for name, known in GOAL_SUMS.items()],
    ).transform(added_results)


def added_results(results: DataFrame) -> DataFrame:
    """Countable results added up."""
    sums = [F.sum(name).alias(name) for name in results.columns if name not in ("team_id", "tournament_id")]
    return results.groupBy("team_id", "tournament_id").agg(*sums)


def counted_performance(teams: DataFrame, results: DataFrame) -> DataFrame:
    """The per-team mart from countable results."""
    known = {name: F.when(F.col(matches) > 0, F.col(name)) for name, matches in GOAL_SUMS.items()}
    return team_rows(teams, results.withColumns(known))


def team_performance(teams: DataFrame, matches: DataFrame, dedupe: bool = True) -> DataFrame:
    """The per-team, per-tournament mart.

    A team without matches keeps one row: NULL tournament, zero results and
    NULL goal columns. Team ids in matches that name no team drop out.
    """
    t = teams.select("team_id", "team_name", "confederation")
    if dedupe:
        t = t.distinct()
    return team_rows(t, team_results(matches, dedupe))


def team_rows(teams: DataFrame, results: DataFrame) -> DataFrame:
    """Mart rows from teams and their results per tournament.

    Results are nearly as many as matches, so they stay in their tasks and the teams are broadcast.
    """
    named = teams.select("team_id", "team_name", "confederation")
    idle = named.join(results.select("team_id").distinct(), "team_id", "left_anti")
    joined = results.join(bounded_broadcast(named), "team_id").unionByName(idle, allowMissingColumns=True)
    zero = F.lit(0).cast("long")
    return joined.select(
        "team_id",
        "team_name",
        "tournament_id",
        F.coalesce("wins", zero).alias("wins"),
        F.coalesce("losses", zero).alias("losses"),
        F.coalesce("draws", zero).alias("draws"),
        "goals_scored",
        "goals_conceded",
        "goal_difference",
        "confederation",
    )


def tournament_totals(matches: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per tournament id: ``total_matches`` and ``total_goals`` (matches with both scores)."""
    m = matches.select("match_id", "tournament_id", "home_team_score", "away_team_score").where(
        F.col("tournament_id").isNotNull()
    )
    if dedupe:
        m = m.distinct()
    return m.groupBy("tournament_id").agg(
        F.count(F.lit(1)).cast("long").alias("total_matches"),
        F.sum(F.col("home_team_score") + F.col("away_team_score")).cast("long").alias("total_goals"),
    )


def tournament_summary(tournaments: DataFrame, matches: DataFrame, dedupe: bool = True) -> DataFrame:
    """The per-tournament mart."""
    if dedupe:
        tournaments = distinct_by_key(tournaments.select(*_TOURNAMENT_COLUMNS), "tournament_id")
    return summary_rows(tournaments, tournament_totals(matches, dedupe))


_TOURNAMENT_COLUMNS = ("tournament_id", "year", "host_country", "winner", "number_of_teams", *STAGE_FLAGS)


def summary_rows(tournaments: DataFrame, totals: DataFrame) -> DataFrame:
    """Mart rows from tournaments and the totals of their matches.

    Each stage flag is summed over the tournament's joined match rows, which
    makes it the flag times the greater of ``total_matches`` and 1; a NULL flag
    stays NULL.
    """
    joined = tournaments.select(*_TOURNAMENT_COLUMNS).join(totals, "tournament_id", "left")
    total_matches = F.coalesce(F.col("total_matches"), F.lit(0).cast("long"))
    rows = F.greatest(total_matches, F.lit(1).cast("long"))
    return joined.select(
        "tournament_id",
        "year",
        "host_country",
        "winner",
        "number_of_teams",
        *[(F.col(flag).cast("long") * rows).alias(flag) for flag in STAGE_FLAGS],
        total_matches.alias("total_matches"),
        "total_goals",
    )
