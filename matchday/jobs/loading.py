"""Load jobs: conform deliveries, quarantine rejects, store the accepted rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday import schemas
from matchday.jobs.common import Delivered, fresh_warehouse
from matchday.plans import loading, quality, refresh
from matchday.plans.maintenance import MART_TABLES
from matchday.sources.delimited import read_delivery
from matchday.sources.warehouse import Warehouse



def _load(spark: SparkSession, source_dir: str, upto: str) -> Warehouse:
    d = Delivered(spark, source_dir)
    wh = fresh_warehouse(spark)
    tables = loading.LOAD_ORDER[: loading.LOAD_ORDER.index(upto) + 1]
    loading.load_all(wh, {t: d.raw(t) for t in tables}, upto=upto)
    return wh


def ingest_tournament_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform and store the delivered tournament rows."""
    return _load(spark, source_dir, "tournaments").scan("tournaments")


def ingest_team_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform and store the delivered team rows."""
    d = Delivered(spark, source_dir)
    wh = fresh_warehouse(spark)
    return loading.load_table(wh, "teams", d.raw("teams"))


def ingest_stadium_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform and store the delivered stadium rows."""
    d = Delivered(spark, source_dir)
    wh = fresh_warehouse(spark)
    return loading.load_table(wh, "stadiums", d.raw("stadiums"))


def load_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and store the player inserts."""
    d = Delivered(spark, source_dir)
    wh = fresh_warehouse(spark)
    return loading.load_table(wh, "players", d.raw("players"))


def load_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and store the match inserts against the stored stadiums, teams and tournaments."""
    return _load(spark, source_dir, "matches").scan("matches")


def load_goals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate and store the goal inserts against the stored matches, players and teams."""
    return _load(spark, source_dir, "goals").scan("goals")


def conform_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered row the load jobs reject, with table and reason."""
    return loading.quarantined(_load(spark, source_dir, "goals"))


def load_warehouse(wh: Warehouse, deliveries: dict[str, DataFrame]) -> DataFrame:
    """Load all six deliveries, build the three marts, register the report views.

    Returns the row count of every stored table.
    """
    loading.load_all(wh, deliveries)
    refresh.build_player_statistics(wh)
    refresh.build_team_performance(wh)
    refresh.build_tournament_summary(wh)
    for view in refresh.REPORT_VIEWS:
        refresh.register_report_view(wh, view)
    return loading.stored_row_counts(wh, schemas.BASE_TABLES + MART_TABLES)


def full_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a fresh warehouse from the delivered tables and report its row counts."""
    d = Delivered(spark, source_dir)
    wh = fresh_warehouse(spark)
    return load_warehouse(wh, {t: d.raw(t) for t in schemas.BASE_TABLES})


def insert_match_goals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert each match's goals as one unit, after loading what they refer to."""
    return loading.insert_match_goals(_load(spark, source_dir, "matches"), Delivered(spark, source_dir).raw("goals"))


def load_delivered_files(spark: SparkSession, paths: dict[str, str], quoted: bool = False) -> DataFrame:
    """Load delimited files into a fresh warehouse and profile every stored column.

    ``paths`` names the file, folder or pattern of each table's delivery.
    """
    wh = fresh_warehouse(spark)
    return quality.column_profile({table: loading.load_table(wh, table, read_delivery(spark, path, table, quoted)) for table, path in paths.items()})


def import_edited_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Import hand-edited files into a fresh warehouse and list the rejected lines.

    ``paths`` names the file, folder or pattern of each table. Returns
    table_name, line (its whole text) and reason.
    """
    wh = fresh_warehouse(spark)
    for table, path in paths.items():
        loading.load_table(wh, table, read_delivery(spark, path, table, with_lines=True))
    return reduce(DataFrame.union, [wh.scan_rejected(table).select(F.lit(table).alias("table_name"), "line", "reason") for table in paths])


#: The figure that sums up each report view.
VIEW_TOTALS = {"top_scorers": "total_goals", "team_win_rate": "wins", "tournament_overview": "total_matches", "confederation_performance": "total_wins"}


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly refresh: marts, snapshot and report views after another writer added matches and goals."""
    d = Delivered(spark, source_dir)
    wh = fresh_warehouse(spark)
    facts = ("matches", "goals")
    load_warehouse(wh, {t: d.raw(t).limit(0) if t in facts else d.raw(t) for t in schemas.BASE_TABLES})
    writer = Warehouse(spark, wh.root)
    for table in facts:
        loading.load_table(writer, table, d.raw(table))
    refresh.refresh_player_statistics(writer)
    refresh.refresh_team_performance(writer)
    refresh.refresh_tournament_summary(writer)
    refresh.refresh_top_scorers(writer)
    frames = [
        spark.table(view).agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(F.col(column).try_cast("long")), F.lit(0).cast("long")).alias("total"))
        .select(F.lit(view).alias("view_name"), "row_count", "total")
        for view, column in VIEW_TOTALS.items()
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2]).unionByName(frames[3])
