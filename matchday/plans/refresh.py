"""Building and refreshing the stored marts and the top-ten snapshot.

The first build of a mart fails if the mart exists; a refresh recomputes it
from the current base tables and swaps it in as one commit, so readers see
the old or the new mart and a failed refresh leaves the old one readable.

The per-player mart is built with display names and refreshed with raw names,
as the warehouse always has. The snapshot copies the ten leading rows of the
*stored* mart under one of four name rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from matchday.plans import marts, reports
from matchday.sources.warehouse import Warehouse

SNAPSHOT = "top_scorers_snapshot"

#: The report views: the mart under each, and the order of its rows.
REPORT_VIEWS = {
    "top_scorers": ("player_statistics", reports.top_scorers, None),
    "team_win_rate": ("team_performance", reports.team_win_rate, "tournament_id NULLS FIRST, win_percentage DESC"),
    "tournament_overview": ("tournament_summary", reports.tournament_overview, "year NULLS FIRST"),
    "confederation_performance": ("team_performance", reports.confederation_performance, "total_wins DESC"),
}


def register_report_view(wh: Warehouse, name: str) -> DataFrame:
    """Create one of the report views over its stored mart."""
    return wh.register_view(name, *REPORT_VIEWS[name])


def _base(wh: Warehouse, name: str, given: DataFrame | None) -> DataFrame:
    return given if given is not None else wh.scan(name)


def build_player_statistics(wh: Warehouse, players=None, goals=None, dedupe: bool = False) -> DataFrame:
    stats = marts.player_statistics(_base(wh, "players", players), _base(wh, "goals", goals), "display", dedupe)
    return wh.materialize("player_statistics", stats, sort_key="player_id")


def refresh_player_statistics(wh: Warehouse, players=None, goals=None, dedupe: bool = False) -> DataFrame:
    stats = marts.player_statistics(_base(wh, "players", players), _base(wh, "goals", goals), "raw", dedupe)
    return wh.replace("player_statistics", stats, sort_key="player_id")


def build_team_performance(wh: Warehouse, teams=None, matches=None, dedupe: bool = False) -> DataFrame:
    perf = marts.team_performance(_base(wh, "teams", teams), _base(wh, "matches", matches), dedupe)
    return wh.materialize("team_performance", perf, sort_key="team_id")


def refresh_team_performance(wh: Warehouse, teams=None, matches=None, dedupe: bool = False) -> DataFrame:
    perf = marts.team_performance(_base(wh, "teams", teams), _base(wh, "matches", matches), dedupe)
    return wh.replace("team_performance", perf, sort_key="team_id")


def build_tournament_summary(wh: Warehouse, tournaments=None, matches=None, dedupe: bool = False) -> DataFrame:
    summary = marts.tournament_summary(
        _base(wh, "tournaments", tournaments), _base(wh, "matches", matches), dedupe
    )
    return wh.materialize("tournament_summary", summary, sort_key="tournament_id")


def refresh_tournament_summary(wh: Warehouse, tournaments=None, matches=None, dedupe: bool = False) -> DataFrame:
    summary = marts.tournament_summary(
        _base(wh, "tournaments", tournaments), _base(wh, "matches", matches), dedupe
    )
    return wh.replace("tournament_summary", summary, sort_key="tournament_id")


def store_snapshot(wh: Warehouse, name_rule: str, create: bool = False) -> DataFrame:
    """Store the ten leading rows of the stored per-player mart as the snapshot."""
    rows = reports.top_scorers(wh.scan("player_statistics"), 10, name_rule)
    if create:
        return wh.materialize(SNAPSHOT, rows)
    return wh.replace(SNAPSHOT, rows)


def refresh_top_scorers(wh: Warehouse) -> DataFrame:
    """Daily job: replace the snapshot from the stored mart, names unchanged."""
    return store_snapshot(wh, "unchanged")


def rebuild_top_scorers(wh: Warehouse) -> DataFrame:
    """On-demand rebuild: names whose first word is the bare ``not`` keep only their last word."""
    return store_snapshot(wh, "strip_placeholder_loose")


def delete_goals_and_refresh(wh: Warehouse, condition: Column) -> DataFrame:
    """Delete stored goals where ``condition`` is true, then refresh the per-player mart.

    Stored goals may hold repeated rows (they stay, unless deleted), so the
    refresh counts exact repeats once.
    """
    wh.delete_where("goals", condition)
    return refresh_player_statistics(wh, dedupe=True)
