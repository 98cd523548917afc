"""Bounded training samples of labelled documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm.common import documents, pick


def labelled_texts(
    spark: SparkSession, source_dir: str, label: str, training: Column, per_class: int, longest: int
) -> tuple[list[str], list[int], float]:
    """Texts and 0/1 labels of at most ``per_class`` documents a class, and the share of label 1.

    Rows are chosen by a hash of ``doc_id`` among those that ``training``
    admits, so the same table always gives the same sample. Documents of more
    than ``longest`` bytes are left out of the sample, which bounds what
    reaches the driver to ``2 * per_class * longest`` bytes. The share of
    label 1 is counted over all admitted labels.
    """
    labels = pick(spark.read.parquet(f"{source_dir}/labels.parquet"), doc_id="doc_id", label=label)
    labels = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & training)
    chosen = [
        labels.where(F.col("label") == value).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        for value in (0, 1)
    ]
    rows = (
        documents(spark, source_dir)
        .where(F.octet_length("text") <= longest)
        .join(F.broadcast(reduce(DataFrame.union, chosen)), "doc_id")
        .select("text", "label")
        .distinct()
        .orderBy(F.xxhash64("text"))
        .limit(2 * per_class)
        .collect()
    )
    share = labels.agg(F.avg("label")).first()[0]
    return [row.text for row in rows], [row.label for row in rows], 0.5 if share is None else share
