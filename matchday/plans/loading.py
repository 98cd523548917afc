"""Loading deliveries into the warehouse, parents before children.

Each table's delivery is conformed (see :mod:`matchday.sources.conform`):
accepted rows are appended to the stored table and rejected rows, with their
original text and reason, to the ``rejects`` quarantine. Foreign keys are
checked against the *stored* parent keys, so a child of a rejected parent is
itself rejected. Before anything is written, the accepted keys are checked
against the stored ones: a delivery that would repeat a stored key raises and
writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday import schemas
from matchday.operators.rows import bounded_broadcast
from matchday.sources.conform import Conformed, conform, rejects_view
from matchday.sources.warehouse import KeyViolation, Warehouse

# Parents first: every foreign key points at a table earlier in this order.
LOAD_ORDER = ("tournaments", "teams", "stadiums", "players", "matches", "goals")


def stored_parents(wh: Warehouse, table: str) -> dict[str, DataFrame]:
    """For each foreign key of ``table``, the stored parent keys."""
    return {
        fk.column: wh.scan(fk.parent).select(fk.parent_column)
        for fk in schemas.FOREIGN_KEYS
        if fk.table == table
    }


def conform_for(wh: Warehouse, table: str, delivered: DataFrame) -> Conformed:
    """Conform one delivery against the parents already stored in ``wh``."""
    return conform(delivered, table, stored_parents(wh, table))


def check_not_stored(wh: Warehouse, table: str, accepted: DataFrame) -> None:
    """Raise :class:`KeyViolation` if an accepted key is already stored in ``table``."""
    if not wh.exists(table):
        return
    key = schemas.KEYS[table]
    stored = wh.scan(table).select(key)
    if stored.isEmpty():
        return
    if not accepted.select(key).join(stored, key, "left_semi").isEmpty():
        raise KeyViolation(f"{table}: the delivery repeats stored keys; nothing was written")


def load_table(wh: Warehouse, table: str, delivered: DataFrame, segment: str | None = None) -> DataFrame:
    """Conform ``delivered``, store accepted and quarantined rows, return the table.

    Both parts are written by one pass over the delivery. An accepted key that
    is already stored raises :class:`KeyViolation` before anything is written;
    rejected rows don't count.
    """
    conformed = conform_for(wh, table, delivered)
    check_not_stored(wh, table, conformed.accepted)
    wh.append(table, conformed.with_status, segment=segment, split=True)
    return wh.scan(table)


def load_all(wh: Warehouse, deliveries: dict[str, DataFrame], upto: str | None = None, name: str = "delivery") -> None:
    """Load the deliveries in parent-first order, stopping after ``upto``.

    Each table's part is stored under the ``name`` of the load. A load that
    stopped halfway is finished by running it again: tables that it has stored
    are skipped. A load that is complete raises :class:`KeyViolation`.
    """
    tables = LOAD_ORDER if upto is None else LOAD_ORDER[: LOAD_ORDER.index(upto) + 1]
    left = [table for table in tables if not wh.has_segment(table, name)]
    if not left:
        raise KeyViolation(f"the load {name!r} is stored already")
    for table in left:
        load_table(wh, table, deliveries[table], segment=name)


def insert_match_goals(wh: Warehouse, delivered: DataFrame) -> DataFrame:
    """Store the goals of each match as one unit: all of them, or none if any is faulty.

    A goal is faulty if it has no id or a checked load would reject it. Goals
    without a match are left out. Returns the outcome of every match. Outcomes and
    goals are stored in one step, so a job that stops leaves neither behind.
    """
    goals = conform_for(wh, "goals", delivered).flagged.where(F.col("match_id").isNotNull())
    faulty = F.col("reason").isNotNull() | F.col("goal_id").isNull()
    outcomes = goals.groupBy("match_id").agg(F.count(F.lit(1)).alias("goals"), F.count_if(faulty).alias("faulty_goals"))
    with wh.change() as change:
        # goals follow the outcomes as written, so that both rest on one decision
        outcomes = change.replace("match_goal_inserts", outcomes.withColumn("stored", F.col("faulty_goals") == 0))
        whole = goals.join(bounded_broadcast(outcomes.where(~F.col("stored")).select("match_id")), "match_id", "left_anti")
        check_not_stored(wh, "goals", whole)
        change.append("goals", whole.select(*schemas.STORED_SCHEMAS["goals"].fieldNames()))
    return outcomes


def quarantined(wh: Warehouse) -> DataFrame:
    """Rejected rows of every load: table, key and reason."""
    frames = [rejects_view(t, wh.scan_rejected(t)) for t in LOAD_ORDER]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", "row_key", "reason")


def stored_row_counts(wh: Warehouse, tables: tuple[str, ...]) -> DataFrame:
    """Rows of each stored table."""
    frames = [
        wh.scan(t).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
