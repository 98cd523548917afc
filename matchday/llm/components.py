"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.workspace import shared_dir


def components(links: DataFrame) -> DataFrame:
    """For each node of the links (``a``, ``b``), the smallest node that it reaches.

    Each step hangs every node's larger neighbours, then its smaller ones, on
    the smallest node next to it, until all components are stars. The number of
    steps grows with the logarithm of the graph's size, not with its diameter.
    Every step is a checkpoint in the session's shared folder, so a lost
    executor costs no more than the step at hand. Returns ``node`` and ``root``;
    a root appears with itself.
    """
    shared_dir(links.sparkSession)
    stars = _parents(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    state = _state(stars)
    while state[0]:
        stars = _parents(_hang(_hang(stars, larger=True), larger=False))
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())


def _parents(edges: DataFrame) -> DataFrame:
    return edges.checkpoint()


def _state(edges: DataFrame) -> tuple[int, int | None, int | None]:
    """Number of edges and two sums over them; equal only if the edges are."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 40)), F.sum(F.hash("root", "node"))).first())


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    if larger:
        sides = edges.union(edges.select("root", "node")).toDF("node", "next")
    else:
        sides = edges.toDF("node", "next")
    least = sides.groupBy("node").agg(F.min("next").alias("least")).withColumn("least", F.least("node", "least"))
    joined = sides.join(least, "node")
    if larger:
        moved = joined.where(F.col("next") > F.col("node")).select(F.col("next").alias("node"), F.col("least").alias("root"))
    else:
        moved = joined.select(F.col("next").alias("node"), F.col("least").alias("root")).union(least.select("node", "least"))
    return moved.where("node <> root").distinct()
