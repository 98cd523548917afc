"""Benchmark passages in training texts, found by spaced seeds.

A seed hashes a few words of a short window and ignores the words between them,
so it still matches where one of those was replaced. Seeds of all benchmark
items are joined with the seeds of all texts. Around each hit, text and item
are then laid side by side and compared word by word. Everything runs as
DataFrame expressions, and a text stays where it was read: only the seeds of
the benchmark travel, in slices of bounded size.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.common import whole

#: The words of a window that each mask looks at.
MASKS = ((0, 1, 3, 4), (0, 2, 3, 5))
SPAN = 1 + max(map(max, MASKS))
#: Words compared on either side of a hit, and the fewest that count as a passage.
REACH = 8
SHORTEST = 13
#: Most benchmark words in one broadcast slice (about 100 MB); a larger benchmark takes more passes.
SLICE_WORDS = 1_000_000


def words(text: str | Column) -> Column:
    """Hashes of the lower-case words of a text; punctuation and spacing don't matter."""
    parts = F.split(F.lower(whole(text)), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(parts, lambda word: word != ""), lambda word: F.xxhash64(word))


def _seeds(hashes: str) -> Column:
    """One hash for each mask at position ``at``."""
    return F.array(*[F.xxhash64(F.lit(n), *[F.get(hashes, F.col("at") + step) for step in mask]) for n, mask in enumerate(MASKS)])


def _placed(df: DataFrame, hashes: str) -> DataFrame:
    """A row for each window; texts shorter than a window have none."""
    places = F.when(F.size(hashes) >= SPAN, F.sequence(F.lit(0), F.size(hashes) - SPAN))
    return df.withColumn("at", F.explode(places))


def _best_stretch(same: Column, n: Column, shortest: Column) -> Column:
    """Share of equal words and length of the best run of at least ``shortest`` out of ``n`` words; bit k of ``same`` tells whether word k agrees."""

    def run(start: Column, size: Column) -> Column:
        mask = F.call_function("shiftleft", F.lit(1), size) - 1
        equal = F.bit_count(F.call_function("shiftright", same, start).bitwiseAND(mask))
        return F.struct((equal / size).alias("similarity"), size.alias("n_words"))

    runs = F.transform(F.sequence(shortest, n), lambda size: F.transform(F.sequence(F.lit(0), n - size), lambda start: run(start, size)))
    return F.array_max(F.flatten(runs))


def leaked_passages(texts: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Places where a text (``id``, ``text``) repeats part of a benchmark item (``item_id``, ``text``).

    Up to eight words to both sides of a hit are compared, within text and item.
    The best stretch among them that has 13 words or more, or all those of a
    shorter item, counts if at least ``similarity`` of its words agree. Items of fewer than six words are
    too short to tell and never match; missing and empty texts match nothing.
    Returns ``id``, ``item_id``, ``n_words`` and ``similarity`` of the best
    passage of each pair, once even if rows repeat.
    """
    items = benchmark.select("item_id", words("text").alias("item")).where(F.size("item") >= SPAN)
    slices = max(1, ceil((items.agg(F.sum(F.size("item"))).first()[0] or 0) / SLICE_WORDS))
    windows = _placed(texts.select("id", words("text").alias("own")), "own").withColumn("seed", F.explode(_seeds("own")))
    found = []
    for n in range(slices):
        some = _placed(items.where(F.pmod(F.xxhash64("item"), F.lit(slices)) == n), "item")
        seeds = some.select("item_id", "item", F.col("at").alias("item_at"), F.explode(_seeds("item")).alias("seed")).distinct()
        found.append(windows.join(F.broadcast(seeds), "seed"))
    shift = F.col("at") - F.col("item_at")
    first = F.greatest(F.lit(0), F.col("item_at") - REACH, -shift)
    last = F.least(F.size("item"), F.col("item_at") + SPAN + REACH, F.size("own") - shift) - 1
    # Words are compared as rows of their own, not in a lambda, so that seeding, join and comparison compile into one loop.
    return (
        reduce(DataFrame.union, found)
        .select("id", "item_id", "own", "item", shift.alias("shift"), first.alias("first"), last.alias("last"))
        .withColumn("n", F.col("last") - F.col("first") + 1)
        .withColumn("shortest", F.least(F.lit(SHORTEST), F.size("item")))
        .where("n >= shortest")
        .withColumn("k", F.explode(F.sequence("first", "last")))
        .withColumn("same", F.get("item", F.col("k")) == F.get("own", F.col("k") + F.col("shift")))
        .groupBy("id", "item_id", F.xxhash64("own").alias("text"), F.xxhash64("item").alias("passage"), "shift", "first", "n", "shortest")
        .agg(F.bit_or(F.call_function("shiftleft", F.col("same").cast("int"), F.col("k") - F.col("first"))).alias("same"))
        .where(F.bit_count("same") >= F.col("shortest") * similarity)
        .withColumn("stretch", _best_stretch(F.col("same"), F.col("n"), F.col("shortest")))
        .where(F.col("stretch.similarity") >= similarity)
        .groupBy("id", "item_id")
        .agg(F.max("stretch").alias("best"))
        .select("id", "item_id", "best.n_words", "best.similarity")
    )
