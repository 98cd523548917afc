"""Approximate summaries for fast answers at scale.

Distinct counts over few, large groups (scorers per tournament) use
HyperLogLog++ sketches (``approx_count_distinct``), which merge map-side, so
no per-value shuffle is needed; quantiles use Spark's mergeable percentile
sketch. Exact counts asked beside them stay exact.

A sketch is not always the fast path: one HyperLogLog buffer holds thousands
of registers whatever the count, so for many small groups (scoring matches
per player, a few dozen each) the map-side buffers would outweigh the data.
There the distinct count is computed exactly by counting (player, match)
pairs, two partial-aggregated shuffles, and returned as the estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators.rows import distinct_by_key
from matchday.plans.analysis import goals_in_tournaments
from matchday.plans.marts import player_goal_counts

# Relative standard deviation of the distinct-count sketches; at 0.02 the
# estimate is within 5% (2.5 deviations) for about 99% of keys.
SKETCH_RSD = 0.02
QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_scoring_matches(players: DataFrame, goals: DataFrame) -> DataFrame:
    """Per player: goal rows and the number of distinct scoring matches.

    Groups are many and small, so the count is exact (see the module notes).
    """
    p = distinct_by_key(players.select("player_id"), "player_id")
    per = player_goal_counts(goals)
    return p.join(per, "player_id", "left").select(
        "player_id",
        F.coalesce("total_goals", F.lit(0).cast("long")).alias("total_goals"),
        F.coalesce("appearances", F.lit(0)).cast("double").alias("approx_appearances"),
    )


def approx_distinct_scorers_per_tournament(
    goals: DataFrame, matches: DataFrame, rsd: float = SKETCH_RSD
) -> DataFrame:
    """Per tournament: exact goals and a sketched count of distinct scorers."""
    g = goals_in_tournaments(goals.where(F.col("player_id").isNotNull()), matches, "player_id")
    return g.groupBy("tournament_id").agg(
        F.count(F.lit(1)).cast("long").alias("goals"),
        F.approx_count_distinct("player_id", rsd).cast("double").alias("approx_scorers"),
    )


def approx_goal_minute_quantiles(goals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of the goal minute (1 to 120).

    The sketch's rank error is at most ``1 / accuracy`` of the rows.
    """
    g = goals.select("goal_id", "minute").where(F.col("minute").between(1, 120)).distinct()
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = g.agg(F.percentile_approx("minute", qs, accuracy).alias("_m"))
    return agg.select(
        F.posexplode("_m").alias("_i", "minute")
    ).select(
        F.element_at(qs, F.col("_i") + 1).cast("double").alias("q"),
        F.col("minute").cast("int").alias("minute"),
    )


def approx_top_scorers(goals: DataFrame, share: float = 0.01) -> DataFrame:
    """Heavy hitters: every player holding at least ``share`` of all goals.

    Per-player counts are partial-aggregated before their shuffle and the
    total is a scalar subquery over those counts, so no row reaches the driver.
    """
    g = goals.select("goal_id", "player_id").where(F.col("player_id").isNotNull()).distinct()
    per = g.groupBy("player_id").agg(F.count(F.lit(1)).alias("_n"))
    total = per.agg(F.sum("_n")).scalar()
    return per.where(F.col("_n") >= total * F.lit(share)).select(
        "player_id", F.col("_n").cast("double").alias("approx_goals")
    )
