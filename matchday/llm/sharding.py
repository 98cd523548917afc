"""Rows dealt to weighted shards by rendezvous hashing.

Every shard draws a number for a record's key, and the highest draw wins. A
shard's chance is its share of all weights. Draws depend on the key and the
shard alone, so a new shard takes rows only into itself, and those of a removed
shard are the only ones that move.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchday.workspace import shared_dir


def shard_of(key: Column, weights: Mapping[int, float] | Sequence[float]) -> Column:
    """The shard of a record; ``weights`` gives each shard's number and weight, or the weights of shards 0, 1 and so on.

    The key must be stable. Records whose key is NULL all meet in one shard.
    """
    shards = dict(weights) if isinstance(weights, Mapping) else dict(enumerate(weights))
    if not shards or min(shards.values()) <= 0:
        raise ValueError("there must be shards, and their weights must be positive")
    table = F.array(*[F.struct(F.lit(int(n)).alias("shard"), F.lit(float(w)).alias("weight")) for n, w in sorted(shards.items())])

    def draw(own: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, own["shard"]), 11) + 0.5) / float(1 << 53)
        return F.struct((own["weight"] / -F.ln(even)).alias("draw"), own["shard"].alias("shard"))

    return F.array_max(F.transform(table, draw))["shard"]


def with_slots(rows: DataFrame, shard: str = "shard") -> DataFrame:
    """Adds ``slot``, which numbers the rows of each shard from 0 without gaps.

    The rows are stored in the session's shared folder first, so their order
    stays as it is. Each stored part numbers its own rows, and the counts of
    the parts before it are added, so no task holds a whole shard.
    """
    shared_dir(rows.sparkSession)
    stored = rows.withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    sizes = stored.groupBy(shard, "_part").count()
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(shard).alias("_shard"), F.col("_part").alias("_of"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(shard, "_part").orderBy("_at")) - 1
    numbered = stored.withColumn("_within", within)
    joined = numbered.join(starts, F.col(shard).eqNullSafe(F.col("_shard")) & (F.col("_part") == F.col("_of")))
    return joined.select(*[F.col(f"`{name}`") for name in rows.columns], (F.col("_start") + F.col("_within")).alias("slot"))
