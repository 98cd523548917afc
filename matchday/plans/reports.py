"""Reports over the marts.

The four questions the warehouse answers (top scorers, team win rate,
tournament overview, confederation performance) plus the smaller lookups
built on the same marts. Reports read marts only, never base tables, so a
report is as fresh as the mart under it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.names import (
    NAME_RULES,
    display_name,
    first_last_name,
    raw_name,
    strip_placeholder,
    strip_placeholder_loose,
)
from matchday.functions.numbers import missing_label, percentage_half_up, ratio_half_up
from matchday.operators.rows import distinct_by_key

SCORER_COLUMNS = ("player_name", "total_goals", "position", "avg_goals_per_match")


def leading_scorers(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` players with most goals; ties go to the smaller player id.

    Planned as a per-partition top-k and one merge of at most ``k`` rows per
    partition (``TakeOrderedAndProject``), not as a global sort or window.
    """
    return stats.orderBy(F.col("total_goals").desc(), F.col("player_id").asc()).limit(k)


def top_scorers(stats: DataFrame, k: int = 10, name_rule: str = "strip_placeholder") -> DataFrame:
    """Top ``k`` scorers with a cleaned name, goals, position and average."""
    clean = NAME_RULES[name_rule]
    return leading_scorers(stats, k).select(
        clean(F.col("player_name")).alias("player_name"),
        "total_goals",
        "position",
        "avg_goals_per_match",
    )


def top_players(stats: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` scorers with id and stored name, ordered by goals then id."""
    return leading_scorers(stats, k).select(
        "player_id", "player_name", "total_goals", "position", "avg_goals_per_match"
    )


def player_lookup(stats: DataFrame, player_id: str) -> DataFrame:
    """The statistics row of one player (exact id match).

    Over an unmaterialised mart the filter is pushed below the join and the
    aggregation into both Parquet scans. A stored mart keeps a Bloom filter of
    its player ids, by which row groups without the player are passed over.
    """
    return stats.filter(F.col("player_id") == F.lit(player_id))


def team_win_rate(perf: DataFrame) -> DataFrame:
    """Win percentage per team and tournament with at least one result.

    Ordered by tournament ascending (NULL first), then percentage descending.
    """
    total = F.col("wins") + F.col("losses") + F.col("draws")
    kept = perf.filter(
        F.col("wins").isNotNull() & F.col("losses").isNotNull() & F.col("draws").isNotNull() & (total > 0)
    )
    return kept.select(
        "team_name",
        "tournament_id",
        "wins",
        "losses",
        "draws",
        percentage_half_up(F.col("wins"), total).alias("win_percentage"),
    ).orderBy(F.col("tournament_id").asc_nulls_first(), F.col("win_percentage").desc())


def tournament_overview(summary: DataFrame) -> DataFrame:
    """Tournament attributes with both totals as text; a missing total reads ``Data Missing``."""
    return summary.select(
        "tournament_id",
        "year",
        "host_country",
        "winner",
        "number_of_teams",
        missing_label(F.col("total_matches")).alias("total_matches"),
        missing_label(F.col("total_goals")).alias("total_goals"),
    ).orderBy(F.col("year").asc_nulls_first())


def _confederation_sums() -> list:
    return [
        F.sum("wins").cast("long").alias("total_wins"),
        F.sum("losses").cast("long").alias("total_losses"),
        F.sum("draws").cast("long").alias("total_draws"),
        F.sum("goals_scored").cast("long").alias("total_goals_scored"),
        F.sum("goals_conceded").cast("long").alias("total_goals_conceded"),
    ]


def confederation_performance(perf: DataFrame) -> DataFrame:
    """Totals per exact confederation label (NULL is a group), by wins descending."""
    return perf.groupBy("confederation").agg(*_confederation_sums()).orderBy(F.col("total_wins").desc())


def confederation_performance_by_tournament(perf: DataFrame) -> DataFrame:
    """Confederation totals within each tournament; rows without a tournament are left out."""
    return (
        perf.where(F.col("tournament_id").isNotNull())
        .groupBy("confederation", "tournament_id")
        .agg(F.count(F.lit(1)).cast("long").alias("teams"), *_confederation_sums())
    )


def position_summary(stats: DataFrame) -> DataFrame:
    """Players, scorers and goals per position label."""
    agg = stats.groupBy("position").agg(
        F.count(F.lit(1)).cast("long").alias("players"),
        F.sum(F.when(F.col("total_goals") > 0, 1).otherwise(0)).cast("long").alias("scorers"),
        F.sum("total_goals").cast("long").alias("total_goals"),
    )
    return agg.select(
        "position",
        "players",
        "scorers",
        "total_goals",
        ratio_half_up(F.col("total_goals"), F.col("players")).alias("avg_goals_per_player"),
    )


def player_display_names(players: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every name form the warehouse uses, per player."""
    p = players.select("player_id", "given_name", "family_name")
    if dedupe:
        p = distinct_by_key(p, "player_id")
    given, family = F.col("given_name"), F.col("family_name")
    raw = raw_name(given, family)
    return p.select(
        "player_id",
        display_name(given, family).alias("display_name"),
        raw.alias("raw_name"),
        strip_placeholder(raw).alias("stripped_name"),
        first_last_name(raw).alias("first_last_name"),
        strip_placeholder_loose(raw).alias("loose_name"),
    )
