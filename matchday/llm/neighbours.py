"""Comparing each document with the next one."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compared_with_next(docs: DataFrame, compare: Callable[[str, str], tuple], columns: str, ranges: int) -> DataFrame:
    """``compare`` each text (``doc_id``, ``text``) with that of the next document by descending id; behind the last comes the first.

    Returns doc_id and the ``columns`` that ``compare`` gives. Two texts are at
    hand at a time, and neither leaves its task. Ids are cut into ranges, and
    the first document of each range is copied to the end of the one before, so
    ranges are compared on their own. Equal and missing ids are ordered by text.
    """
    schema = f"doc_id bigint, {columns}"
    types = pa.schema([(name, {"string": pa.string(), "bigint": pa.int64()}[kind]) for name, kind in (c.split() for c in schema.split(", "))])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for place, doc_id, text in zip(batch["place"], batch["doc_id"], batch["text"]):
                own = place.as_py(), doc_id.as_py(), text.as_py()
                if before and before[0] == own[0]:
                    rows.append((before[1], *compare(before[2], own[2])))
                before = own
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(types)], schema=types)

    cuts = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.001)), reverse=True)
    place = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut > F.col("doc_id"))) if cuts else F.lit(0)
    order = [F.desc_nulls_last("doc_id"), F.xxhash64("text"), F.col("text")]
    placed = docs.withColumn("place", F.when(F.col("doc_id").isNull(), len(cuts)).otherwise(place)).withColumn("last", F.lit(False))
    best = F.struct(F.coalesce(-F.col("doc_id"), F.lit(2**62)).alias("rank"), F.xxhash64("text").alias("tie"), "doc_id", "text")
    firsts = placed.groupBy("place").agg(F.min(best).alias("first")).select("place", "first.doc_id", "first.text")
    used = sorted(row.place for row in firsts.select("place").collect())
    before = F.create_map(*[F.lit(x) for pair in zip(used, [used[-1:][0], *used[:-1]]) for x in pair]) if used else F.lit(None)
    ends = firsts.select("doc_id", "text", (before[F.col("place")] if used else F.lit(0)).alias("place"), F.lit(True).alias("last"))
    return (
        placed.unionByName(ends)
        .repartition("place")
        .sortWithinPartitions("place", "last", *order)
        .select("place", "doc_id", "text")
        .mapInArrow(pairs, schema)
    )
