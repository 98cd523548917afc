"""Conforming delivered rows to the stored tables, with a quarantine.

A delivered row is bound to its table by header name, its number text is
parsed, and it is checked against the table's rules. Each rejected row keeps
its original text (as JSON) and the first rule it breaks, in this order:

0. ``too_few_fields``, ``too_many_fields``: a file line with more or fewer
   fields than its header; its values are not looked at;
1. ``bad_number``: non-blank number text that does not spell an integer of the
   column's type (``1998?``, ``yes``, ``52,000``);
2. ``too_long``: text longer than the column allows;
3. ``conflicting_key``: the key is held by another, different row;
4. ``missing_parent``: a non-NULL foreign key that names no accepted parent.

Exact repeated rows count once. Nothing is repaired: text passes unchanged.

At scale the checks shuffle a hash of each key, and whole rows only if their key
comes more than once (the de-duplication and the key-conflict count share that
shuffle). Per foreign key there is a join against the set of *missing* parent
values, which is computed from the distinct child values and is normally tiny.
Both the repeated keys and the missing values are stored and broadcast, so all
other rows stay in the task that reads them, in their order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from matchday import schemas
from matchday.functions.numbers import is_bad_number, spelled_int
from matchday.operators.rows import MAX_BROADCAST_KEYS, ROWS_PER_TASK, bounded_broadcast, row_hash, spread
from matchday.schemas import BAD_NUMBER, CONFLICTING_KEY, MISSING_PARENT, ROW_HASH, TOO_LONG
from matchday.sources.delimited import FAULT, LINE
from matchday.workspace import shared_dir


@dataclass
class Conformed:
    """Rows of one delivery, split into accepted and quarantined."""

    table: str
    flagged: DataFrame  # stored columns + row_hash, row_json, reject_column, reason, line

    @property
    def accepted(self) -> DataFrame:
        cols = schemas.STORED_SCHEMAS[self.table].fieldNames()
        return self.flagged.filter(F.col("reason").isNull()).select(*cols)

    @property
    def rejected(self) -> DataFrame:
        return rejects_view(self.table, self.flagged.filter(F.col("reason").isNotNull()))

    @property
    def with_status(self) -> DataFrame:
        """All rows with ``status`` ``accepted`` or ``rejected``, to write in one pass."""
        status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
        return self.flagged.withColumn("status", status)


def rejects_view(table: str, rejected: DataFrame) -> DataFrame:
    """Rejected rows of ``table`` as quarantine records."""
    key = schemas.KEYS[table]
    return rejected.select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("row_key"),
        F.col("reject_column").alias("column_name"),
        F.col("reason").alias("reason"),
        F.col("row_json").alias("row_json"),
    )


def _number_columns(table: str) -> dict[str, T.DataType]:
    stored = schemas.STORED_SCHEMAS[table]
    return {
        f.name: f.dataType
        for f in stored.fields
        if isinstance(f.dataType, (T.IntegerType, T.ByteType))
    }


def typed(delivered: DataFrame, table: str) -> DataFrame:
    """The delivered table bound by header name, in its stored types.

    Number columns are read from trimmed text; text that spells no integer of
    the column's type becomes NULL (how the marts read delivered rows).
    """
    mapping = schemas.FILE_COLUMNS.get(table)
    stored = schemas.STORED_SCHEMAS[table]
    numbers = _number_columns(table)
    out = []
    for field in stored.fields:
        source = F.col(mapping[field.name]) if mapping else F.col(field.name)
        if mapping and field.name in numbers:
            out.append(spelled_int(source, field.dataType).alias(field.name))
        else:
            out.append(source.cast(field.dataType).alias(field.name))
    return delivered.select(*out)


def _first_failing(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first column whose check is true, else NULL."""
    expr = None
    for name, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast(T.StringType())


def missing_values(children: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """The distinct non-NULL values of a one-column table that name no parent, marked for broadcast if they are few."""
    column = children.columns[0]
    shared_dir(children.sparkSession)  # where checkpoints go
    missing = children.dropna().distinct().join(parent_keys.toDF(column), column, "left_anti").checkpoint()
    return bounded_broadcast(missing)


def split_by_key(rows: DataFrame, key: str) -> tuple[DataFrame | None, DataFrame | None]:
    """Rows whose ``key`` comes once, and all others clustered by it; None for a side that isn't needed.

    Keys are told apart by a hash, so a row may count among the others without
    need. If too many keys are repeated to be broadcast, all rows do.
    """
    hashed = F.xxhash64(key).alias("_key_hash")
    shared_dir(rows.sparkSession)  # where checkpoints go
    repeated = spread(rows.select(hashed), "_key_hash").groupBy("_key_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").checkpoint()
    keys, copies = repeated.agg(F.count(F.lit(1)), F.coalesce(F.sum("_rows"), F.lit(0))).first()
    if not keys:
        return rows, None
    if keys > MAX_BROADCAST_KEYS:
        return None, spread(rows, key)
    hashes = F.broadcast(repeated.select("_key_hash"))
    with_hash = rows.withColumn("_key_hash", hashed)
    once, others = (with_hash.join(hashes, "_key_hash", how).drop("_key_hash") for how in ("left_anti", "left_semi"))
    return once, others.repartition(ceil(copies / ROWS_PER_TASK), key)


def conform(
    delivered: DataFrame,
    table: str,
    parents: dict[str, DataFrame] | None = None,
    taken: DataFrame | None = None,
) -> Conformed:
    """Check one delivery of ``table`` and flag the rows to quarantine.

    ``parents`` maps each foreign-key column to a one-column DataFrame of the
    accepted parent keys.
    ``taken`` holds keys, each once, that other rows than these have had before.

    Rows read with their lines (:func:`~matchday.sources.delimited.read_delivery`)
    keep the line if they are rejected.
    """
    key = schemas.KEYS[table]
    original = [c for c in delivered.columns if c not in (LINE, FAULT, ROW_HASH)]
    malformed = None
    if FAULT in delivered.columns:
        malformed = delivered.where(F.col(FAULT).isNotNull()).select(FAULT, LINE).distinct()
        delivered = delivered.where(F.col(FAULT).isNull())
    lines = [LINE] if LINE in delivered.columns else []
    once, others = split_by_key(delivered.select(*original, *lines), key)
    parts = [once.withColumn("_conflict", F.lit(False))] if once is not None else []
    if others is not None:
        # Files may order their columns differently, so one row can have several lines.
        others = others.groupBy(*original).agg(F.min(LINE).alias(LINE)) if lines else others.distinct()
        # Rows are already clustered by key, so this count needs no further shuffle.
        parts.append(others.withColumn("_conflict", F.count(F.lit(1)).over(Window.partitionBy(key)) > 1))
    rows = reduce(DataFrame.unionByName, parts)
    mapping = schemas.FILE_COLUMNS.get(table)
    numbers = _number_columns(table) if mapping else {}
    stored = schemas.STORED_SCHEMAS[table]
    select_cols = []
    for field in stored.fields:
        source = F.col(mapping[field.name]) if mapping else F.col(field.name)
        if field.name in numbers:
            select_cols.append(spelled_int(source, field.dataType).alias(field.name))
            select_cols.append(is_bad_number(source, field.dataType).alias(f"_bad_{field.name}"))
        else:
            select_cols.append(source.cast(field.dataType).alias(field.name))
    # The delivered text of a file table is kept for the quarantine; a typed
    # feed's delivered row is its stored columns.
    raw = [c for c in original if mapping and c not in stored.fieldNames()] + (
        [mapping[c] for c in numbers] if mapping else []
    )
    raw = list(dict.fromkeys(raw))
    line = F.col(LINE) if LINE in rows.columns else F.lit(None).cast(T.StringType())
    flagged = rows.select(*select_cols, "_conflict", row_hash(original).alias(ROW_HASH), line.alias("_line"), *[F.col(c).alias(f"_raw_{c}") for c in raw])

    def delivered_column(name: str):
        return F.col(f"_raw_{name}") if name in raw else F.col(name)

    original_row = F.struct(*[delivered_column(c).alias(c) for c in original])
    bad_number = _first_failing([(c, F.col(f"_bad_{c}")) for c in numbers])
    limits = schemas.LENGTH_LIMITS.get(table, {})
    too_long = _first_failing([(c, F.length(F.col(c)) > n) for c, n in limits.items()])
    if taken is not None:
        flagged = flagged.join(taken.select(key, F.lit(True).alias("_taken")), key, "left")
        flagged = flagged.withColumn("_conflict", F.col("_conflict") | F.col("_taken").isNotNull())

    fk_checks = []
    for fk_column, parent_keys in (parents or {}).items():
        flag = f"_missing_{fk_column}"
        source = F.col(mapping[fk_column]) if mapping else F.col(fk_column)
        missing = missing_values(delivered.select(source.cast(stored[fk_column].dataType).alias(fk_column)), parent_keys)
        flagged = flagged.join(missing.withColumn(flag, F.lit(True)), fk_column, "left")
        fk_checks.append((fk_column, F.col(flag)))
    missing_parent = _first_failing(fk_checks)

    reason = (
        F.when(bad_number.isNotNull(), F.lit(BAD_NUMBER))
        .when(too_long.isNotNull(), F.lit(TOO_LONG))
        .when(F.col("_conflict"), F.lit(CONFLICTING_KEY))
        .when(missing_parent.isNotNull(), F.lit(MISSING_PARENT))
    )
    column = F.coalesce(bad_number, too_long, F.when(F.col("_conflict"), F.lit(key)), missing_parent)
    # Only rejected rows are serialised, when the reason is known.
    result = flagged.select(
        *stored.fieldNames(),
        ROW_HASH,
        F.when(reason.isNotNull(), F.to_json(original_row)).alias("row_json"),
        column.alias("reject_column"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("_line")).alias("line"),
    )
    if malformed is not None:
        result = result.unionByName(malformed.select(F.col(FAULT).alias("reason"), F.col(LINE).alias("line")), allowMissingColumns=True)
    return Conformed(table, result)
