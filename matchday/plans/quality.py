"""Data-quality checks over the delivered or stored base tables.

Key rules that a database would enforce on insert are stated here as queries:
primary keys that are NULL or repeated, foreign keys that point nowhere, and
rows whose references are missing. Further checks list rows the marts take on
trust: self-matches, outcomes that contradict the score, scores that the goal
rows do not add up to, and winners that name no team.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday import schemas
from matchday.schemas import AWAY_WIN, DRAW, HOME_WIN
from matchday.operators.rows import distinct_clustered


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table as given, repeats and NULLs included."""
    return _union([
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ])


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values (first column) that are NULL or held by two or more rows."""
    frames = []
    for name, df in tables.items():
        key = df.columns[0]
        counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        frames.append(
            counts.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(
                F.lit(name).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                "row_count",
            )
        )
    return _union(frames)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL foreign key equals no parent key, for all seven keys.

    Each key is one anti-join of two narrow columns with the parent keys as
    they are read: a small parent is broadcast, and a hot key can be split.
    """

    def violations(fk: schemas.ForeignKey) -> DataFrame:
        child, parent = tables[fk.table], tables[fk.parent]
        references = child.select(F.col(child.columns[0]).alias("row_id"), F.col(fk.column).alias("missing_key"))
        known = parent.select(F.col(schemas.KEYS[fk.parent]).alias("missing_key"))
        return references.where(F.col("missing_key").isNotNull()).join(known, "missing_key", "left_anti").select(
            F.lit(fk.table).alias("table_name"), F.lit(fk.column).alias("column_name"), "row_id", "missing_key"
        )

    return _union([violations(fk) for fk in schemas.FOREIGN_KEYS]).distinct()


def rows_missing_references(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows of ``df`` with a NULL in any of ``columns`` (pushed to the scan)."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.where(cond).distinct()


def goals_missing_keys(goals: DataFrame) -> DataFrame:
    """Goals with a NULL match, player or team reference."""
    return rows_missing_references(goals, ["match_id", "player_id", "team_id"])


def matches_missing_keys(matches: DataFrame) -> DataFrame:
    """Matches with a NULL stadium, home team, away team or tournament reference."""
    return rows_missing_references(
        matches, ["stadium_id", "home_team_id", "away_team_id", "tournament_id"]
    )


def self_matches(matches: DataFrame) -> DataFrame:
    """Matches whose home and away team are the same id."""
    return (
        matches.where(F.col("home_team_id") == F.col("away_team_id"))
        .select("match_id", F.col("home_team_id").alias("team_id"), "tournament_id", "outcome")
        .distinct()
    )


def expected_outcome(home_score, away_score):
    """The outcome the score implies; NULL when a score is missing."""
    return (
        F.when(home_score > away_score, F.lit(HOME_WIN))
        .when(home_score < away_score, F.lit(AWAY_WIN))
        .when(home_score == away_score, F.lit(DRAW))
    )


def outcome_score_mismatches(matches: DataFrame) -> DataFrame:
    """Matches whose outcome is unknown or disagrees with the score."""
    m = matches.select("match_id", "outcome", "home_team_score", "away_team_score").distinct()
    expected = expected_outcome(F.col("home_team_score"), F.col("away_team_score"))
    unknown = F.col("outcome").isNull() | ~F.col("outcome").isin(HOME_WIN, AWAY_WIN, DRAW)
    differs = expected.isNotNull() & (F.col("outcome") != expected)
    return m.where(unknown | differs).select(
        "match_id",
        "outcome",
        "home_team_score",
        "away_team_score",
        expected.alias("expected"),
        F.when(unknown, F.lit("unknown_outcome")).otherwise(F.lit("differs_from_score")).alias("kind"),
    )


def score_goal_reconciliation(matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Each match's score beside the goal rows credited to its two teams.

    Goals are counted per (match, team) first; the join to matches and the
    per-match sums then share one partitioning on ``match_id``.
    """
    m = distinct_clustered(
        matches.select("match_id", "home_team_id", "away_team_id", "home_team_score", "away_team_score").where(
            F.col("home_team_id").isNotNull()
            & F.col("away_team_id").isNotNull()
            & (F.col("home_team_id") != F.col("away_team_id"))
        ),
        "match_id",
    )
    per_team = (
        distinct_clustered(goals.select("goal_id", "match_id", "team_id").where(F.col("match_id").isNotNull()), "match_id")
        .groupBy("match_id", "team_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = m.join(per_team, "match_id", "left")
    team = F.col("team_id")
    home_rows = F.sum(F.when(team == F.col("home_team_id"), F.col("n")).otherwise(0)).cast("long")
    away_rows = F.sum(F.when(team == F.col("away_team_id"), F.col("n")).otherwise(0)).cast("long")
    other_rows = F.sum(
        F.when(
            F.col("n").isNotNull()
            & (team.isNull() | ((team != F.col("home_team_id")) & (team != F.col("away_team_id")))),
            F.col("n"),
        ).otherwise(0)
    ).cast("long")
    agg = joined.groupBy("match_id", "home_team_score", "away_team_score").agg(
        home_rows.alias("home_goal_rows"),
        away_rows.alias("away_goal_rows"),
        other_rows.alias("other_goal_rows"),
    )
    consistent = F.coalesce(
        (F.col("home_team_score") == F.col("home_goal_rows"))
        & (F.col("away_team_score") == F.col("away_goal_rows"))
        & (F.col("other_goal_rows") == 0),
        F.lit(False),
    )
    return agg.select(
        "match_id",
        "home_team_score",
        "away_team_score",
        "home_goal_rows",
        "away_goal_rows",
        "other_goal_rows",
        consistent.alias("consistent"),
    )


def winner_not_a_team(tournaments: DataFrame, teams: DataFrame) -> DataFrame:
    """Tournaments whose non-empty winner text equals no team name exactly."""
    t = tournaments.select("tournament_id", "winner").where(
        F.col("winner").isNotNull() & (F.col("winner") != "")
    )
    names = teams.select(F.col("team_name").alias("winner")).where(F.col("winner").isNotNull())
    return t.join(names, "winner", "left_anti").select("tournament_id", "winner").distinct()


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, empty texts and different values of every column of each table.

    Equal values of a column are counted together first, so a frequent value
    costs one row per task.
    """

    def profile(name: str, df: DataFrame) -> DataFrame:
        cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])).alias("cell"))
        values = cells.groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
        # a row for each column, also where the table is empty
        columns = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], "column_name string, value string, n long")
        return columns.unionByName(values).groupBy("column_name").agg(
            F.sum("n").alias("stored_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("empties"),
            F.count("value").alias("distinct_values"),
        ).select(F.lit(name).alias("table_name"), "*")

    return _union([profile(name, df) for name, df in tables.items()])
