"""Row-level helpers: hashes of rows, and de-duplication that shares its shuffle with the next step."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one task de-duplicates, so that its memory doesn't grow with the table.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, *keys: str, least: int = 1) -> DataFrame:
    """``df`` hash-partitioned on ``keys``, in as many partitions as its rows need and at least ``least``."""
    return df.repartition(max(least, ceil(df.count() / ROWS_PER_TASK)), *keys)


def distinct_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Exact distinct rows of ``df`` (after projecting ``columns``), clustered by ``key``.

    Repartitioning on the key first lets the distinct, and any later join or
    window on the same key, run without another shuffle. The key is unique up to
    exact copies, so the partitions stay balanced.
    """
    projected = df.select(*columns) if columns else df
    return projected.repartition(key).distinct()


def distinct_clustered(df: DataFrame, *keys: str) -> DataFrame:
    """Exact distinct rows of ``df``, hash-partitioned on ``keys``.

    The distinct needs rows clustered on all its columns, which a partitioning
    on a subset of them already provides, so one shuffle on ``keys`` serves the
    de-duplication *and* the next join or aggregation keyed on ``keys``
    (Spark adds no second exchange). Choose keys that spread a hot value, e.g.
    (player, match) rather than player alone.

    Tables have the session's number of shuffle partitions, so that they can be
    joined as they are, and more only if their rows need them.
    """
    return spread(df, *keys, least=int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))).distinct()


#: Most rows that are broadcast to filter or flag a large table.
MAX_BROADCAST_KEYS = 5_000_000


def bounded_broadcast(df: DataFrame, limit: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows, else unchanged."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def row_hash(columns: list[str]) -> Column:
    """A hash of the named columns in which NULL counts as a value of its own."""
    return F.xxhash64(*[c for name in sorted(columns) for c in (F.col(name), F.col(name).isNull())])
