"""Mart build, refresh and snapshot jobs over the delivered tables.

Each job stores its result in a fresh warehouse and returns the stored rows.
The delivered rows are used as they come, exact repeats counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.jobs.common import Delivered, fresh_warehouse
from matchday.plans import analysis, refresh
from matchday.sources.warehouse import Warehouse


def build_player_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """First build of the per-player mart (display names); fails if it exists."""
    d = Delivered(spark, source_dir)
    wh = fresh_warehouse(spark)
    return refresh.build_player_statistics(wh, d.typed("players"), d.typed("goals"), dedupe=True)


def refresh_player_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute the per-player mart with raw names and swap it in."""
    d = Delivered(spark, source_dir)
    wh = fresh_warehouse(spark)
    return refresh.refresh_player_statistics(wh, d.typed("players"), d.typed("goals"), dedupe=True)


def build_team_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """First build of the per-team, per-tournament mart; fails if it exists."""
    d = Delivered(spark, source_dir)
    wh = fresh_warehouse(spark)
    return refresh.build_team_performance(wh, d.typed("teams"), d.typed("matches"), dedupe=True)


def refresh_team_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute the per-team, per-tournament mart and swap it in."""
    d = Delivered(spark, source_dir)
    wh = fresh_warehouse(spark)
    return refresh.refresh_team_performance(wh, d.typed("teams"), d.typed("matches"), dedupe=True)


def build_tournament_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """First build of the per-tournament mart; fails if it exists."""
    d = Delivered(spark, source_dir)
    wh = fresh_warehouse(spark)
    return refresh.build_tournament_summary(wh, d.typed("tournaments"), d.typed("matches"), dedupe=True)


def refresh_tournament_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute the per-tournament mart and swap it in."""
    d = Delivered(spark, source_dir)
    wh = fresh_warehouse(spark)
    return refresh.refresh_tournament_summary(wh, d.typed("tournaments"), d.typed("matches"), dedupe=True)


def build_match_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every match with the names of its tournament, stadium and teams."""
    d = Delivered(spark, source_dir)
    details = analysis.match_details(d.raw("matches"), d.typed("tournaments"), d.typed("teams"), d.typed("stadiums"))
    return fresh_warehouse(spark).materialize("match_details", details)


def _with_refreshed_mart(spark: SparkSession, source_dir: str) -> Warehouse:
    d = Delivered(spark, source_dir)
    wh = fresh_warehouse(spark)
    refresh.refresh_player_statistics(wh, d.typed("players"), d.typed("goals"), dedupe=True)
    return wh


def top_scorers_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the ten leading scorers, placeholder names stripped, as the snapshot."""
    return refresh.store_snapshot(_with_refreshed_mart(spark, source_dir), "strip_placeholder", create=True)


def top_scorers_snapshot_short(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the ten leading scorers with first-and-last-word names as the snapshot."""
    return refresh.store_snapshot(_with_refreshed_mart(spark, source_dir), "first_last_name", create=True)


def refresh_top_scorers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily snapshot job: the ten leading rows of the stored mart, names unchanged."""
    return refresh.refresh_top_scorers(_with_refreshed_mart(spark, source_dir))


def rebuild_top_scorers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The on-demand snapshot rebuild with loose placeholder stripping."""
    return refresh.rebuild_top_scorers(_with_refreshed_mart(spark, source_dir))


def delete_goals_and_refresh(spark: SparkSession, source_dir: str, condition: str = "minute > 120") -> DataFrame:
    """Delete stored goals matching ``condition``, then refresh the per-player mart."""
    d = Delivered(spark, source_dir)
    wh = fresh_warehouse(spark)
    wh.materialize("players", d.typed("players"))
    wh.materialize("goals", d.typed("goals"))
    return refresh.delete_goals_and_refresh(wh, F.expr(condition))
