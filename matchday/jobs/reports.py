"""Report jobs: build the mart a report needs, store it, and serve the report.

The four reports are registered as named views over the *stored* mart, so
they reflect whatever the mart holds when queried, as views over stored
aggregates should.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.jobs.common import Delivered, fresh_warehouse
from matchday.plans import marts, reports
from matchday.plans.refresh import register_report_view


def _stored_player_statistics(spark: SparkSession, source_dir: str, name_style: str):
    d = Delivered(spark, source_dir)
    wh = fresh_warehouse(spark)
    stats = marts.player_statistics(d.typed("players"), d.typed("goals"), name_style)
    wh.materialize("player_statistics", stats, sort_key="player_id")
    return wh


def _stored_team_performance(spark: SparkSession, source_dir: str):
    d = Delivered(spark, source_dir)
    wh = fresh_warehouse(spark)
    wh.materialize("team_performance", marts.team_performance(d.typed("teams"), d.typed("matches")))
    return wh


def top_scorers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten leading scorers with cleaned raw names, as the view ``top_scorers``."""
    wh = _stored_player_statistics(spark, source_dir, "raw")
    return register_report_view(wh, "top_scorers")


def team_win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Win percentage per team and tournament, as the view ``team_win_rate``."""
    wh = _stored_team_performance(spark, source_dir)
    return register_report_view(wh, "team_win_rate")


def tournament_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tournament attributes and totals as text, as the view ``tournament_overview``."""
    d = Delivered(spark, source_dir)
    wh = fresh_warehouse(spark)
    wh.materialize(
        "tournament_summary", marts.tournament_summary(d.typed("tournaments"), d.typed("matches"))
    )
    return register_report_view(wh, "tournament_overview")


def confederation_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per confederation, as the view ``confederation_performance``."""
    wh = _stored_team_performance(spark, source_dir)
    return register_report_view(wh, "confederation_performance")


def top_players(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` leading scorers of the first-built mart, with id and display name."""
    d = Delivered(spark, source_dir)
    stats = marts.player_statistics(d.typed("players"), d.typed("goals"), "display")
    return reports.top_players(stats, k)


def player_lookup(spark: SparkSession, source_dir: str, player_id: str = "P00000007") -> DataFrame:
    """One player's statistics row (raw names); the id filter reaches both scans."""
    d = Delivered(spark, source_dir)
    stats = marts.player_statistics(d.typed("players"), d.typed("goals"), "raw")
    return reports.player_lookup(stats, player_id)


def position_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players, scorers and goals per position label."""
    d = Delivered(spark, source_dir)
    stats = marts.player_statistics(d.typed("players"), d.typed("goals"), "raw")
    return reports.position_summary(stats)


def player_display_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every name form of every player."""
    return reports.player_display_names(Delivered(spark, source_dir).typed("players"))


def confederation_performance_by_tournament(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confederation totals within each tournament."""
    d = Delivered(spark, source_dir)
    perf = marts.team_performance(d.typed("teams"), d.typed("matches"))
    return reports.confederation_performance_by_tournament(perf)
