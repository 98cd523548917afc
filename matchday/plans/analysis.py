"""Analyses over the base tables beyond the four reports.

All of them aggregate the fact tables (goals, matches) before any join or
window, so hot keys (one team on a tenth of all goals, one prolific scorer)
are reduced map-side. Windows partition only on aggregated rows, except the
recent-form window, which runs over a team's raw match sequence and is
therefore split into month chunks with a small halo (see
:func:`team_recent_form`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchday.functions.numbers import percentage_half_up, ratio_half_up
from matchday.operators.rows import distinct_clustered
from matchday.operators.running import prior_totals
from matchday.operators.sides import result_sums, team_sides
from matchday.plans.marts import player_goal_counts
from matchday.schemas import AWAY_WIN, DRAW, HOME_WIN, NAME_PLACEHOLDER


def distinct_matches(matches: DataFrame, *columns: str) -> DataFrame:
    """Distinct matches projected on ``columns``, clustered by ``match_id`` for the joins that follow."""
    return distinct_clustered(matches.select("match_id", *columns), "match_id")


def distinct_goals(goals: DataFrame, *columns: str) -> DataFrame:
    """Distinct goals of a match (non-NULL ``match_id``), clustered by ``match_id``."""
    g = goals.select("goal_id", "match_id", *columns).where(F.col("match_id").isNotNull())
    return distinct_clustered(g, "match_id")


def goals_in_tournaments(goals: DataFrame, matches: DataFrame, *goal_columns: str) -> DataFrame:
    """Distinct goals of known matches that belong to a tournament, with ``tournament_id``.

    Both sides are de-duplicated on a partitioning by ``match_id``, which the
    join then reuses: one shuffle per side in all.
    """
    g = distinct_goals(goals, *goal_columns)
    m = distinct_matches(matches.where(F.col("tournament_id").isNotNull()), "tournament_id")
    return g.join(m, "match_id")


def team_overall_record(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Each team's all-time results, goals and win percentage over every match it played."""
    t = teams.select("team_id", "team_name").distinct()
    m = matches.select(
        "match_id", "home_team_id", "away_team_id", "home_team_score", "away_team_score", "outcome"
    ).distinct()
    agg = team_sides(m).groupBy("team_id").agg(
        F.count(F.lit(1)).cast("long").alias("played"), *result_sums()
    )
    zero = F.lit(0).cast("long")
    joined = t.join(agg, "team_id", "left")
    wins, losses, draws = (F.coalesce(F.col(c), zero) for c in ("wins", "losses", "draws"))
    return joined.select(
        "team_id",
        "team_name",
        F.coalesce("played", zero).alias("played"),
        wins.alias("wins"),
        losses.alias("losses"),
        draws.alias("draws"),
        "goals_scored",
        "goals_conceded",
        percentage_half_up(wins, wins + losses + draws).alias("win_percentage"),
    )


def top_scorers_by_tournament(goals: DataFrame, matches: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` leading scorers of every tournament, ties to the smaller player id.

    The rank filter lets Spark keep only the top ``k`` per tournament in each
    partition before the window's shuffle (a partial window group limit).
    """
    g = goals_in_tournaments(goals.where(F.col("player_id").isNotNull()), matches, "player_id")
    per = g.groupBy("tournament_id", "player_id").agg(F.count(F.lit(1)).cast("long").alias("goals"))
    w = Window.partitionBy("tournament_id").orderBy(F.col("goals").desc(), F.col("player_id").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("tournament_id", F.col("rank").cast("int").alias("rank"), "player_id", "goals")
    )


def team_top_scorer(goals: DataFrame) -> DataFrame:
    """For each team, the player with most goals credited to it, and the team's goals."""
    # De-duplicated on all three columns, so a hot (team, player) pair is
    # spread by goal_id and then counted map-side before its own shuffle.
    g = (
        goals.select("goal_id", "team_id", "player_id")
        .where(F.col("team_id").isNotNull() & F.col("player_id").isNotNull())
        .distinct()
    )
    per = g.groupBy("team_id", "player_id").agg(F.count(F.lit(1)).cast("long").alias("goals"))
    w = Window.partitionBy("team_id").orderBy(F.col("goals").desc(), F.col("player_id").asc())
    best = per.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    totals = per.groupBy("team_id").agg(F.sum("goals").cast("long").alias("team_goals"))
    return best.join(totals, "team_id").select("team_id", "player_id", "goals", "team_goals")


def head_to_head_records(matches: DataFrame) -> DataFrame:
    """Results and goals between every pair of distinct teams that met."""
    m = (
        matches.select(
            "match_id", "home_team_id", "away_team_id", "home_team_score", "away_team_score", "outcome"
        )
        .where(
            F.col("home_team_id").isNotNull()
            & F.col("away_team_id").isNotNull()
            & (F.col("home_team_id") != F.col("away_team_id"))
        )
        .distinct()
    )
    a_home = F.col("home_team_id") < F.col("away_team_id")
    outcome = F.col("outcome")
    a_wins = (a_home & (outcome == HOME_WIN)) | (~a_home & (outcome == AWAY_WIN))
    b_wins = (a_home & (outcome == AWAY_WIN)) | (~a_home & (outcome == HOME_WIN))
    hs, as_ = F.col("home_team_score"), F.col("away_team_score")
    return (
        m.select(
            F.least("home_team_id", "away_team_id").alias("team_a"),
            F.greatest("home_team_id", "away_team_id").alias("team_b"),
            a_wins.cast("int").alias("_a_win"),
            b_wins.cast("int").alias("_b_win"),
            (outcome == DRAW).cast("int").alias("_draw"),
            F.when(a_home, hs).otherwise(as_).alias("_a_goals"),
            F.when(a_home, as_).otherwise(hs).alias("_b_goals"),
        )
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).cast("long").alias("matches"),
            F.coalesce(F.sum("_a_win"), F.lit(0)).cast("long").alias("team_a_wins"),
            F.coalesce(F.sum("_b_win"), F.lit(0)).cast("long").alias("team_b_wins"),
            F.coalesce(F.sum("_draw"), F.lit(0)).cast("long").alias("draws"),
            F.sum("_a_goals").cast("long").alias("team_a_goals"),
            F.sum("_b_goals").cast("long").alias("team_b_goals"),
        )
    )


def stadium_usage(stadiums: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches, goals and first and last match date of every stadium."""
    s = stadiums.select("stadium_id", "stadium_name").distinct()
    # De-duplicate on match_id, never on stadium_id: a few stadiums host most
    # matches, and the per-stadium sums then aggregate map-side first.
    m = distinct_matches(
        matches.where(F.col("stadium_id").isNotNull()),
        "stadium_id", "match_date", "home_team_score", "away_team_score",
    )
    agg = m.groupBy("stadium_id").agg(
        F.count(F.lit(1)).cast("long").alias("matches"),
        F.sum(F.col("home_team_score") + F.col("away_team_score")).cast("long").alias("total_goals"),
        F.min("match_date").alias("first_match"),
        F.max("match_date").alias("last_match"),
    )
    return s.join(agg, "stadium_id", "left").select(
        "stadium_id",
        "stadium_name",
        F.coalesce("matches", F.lit(0).cast("long")).alias("matches"),
        "total_goals",
        "first_match",
        "last_match",
    )


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def goals_by_minute_band(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Goals per tournament in the first half, second half, extra time and otherwise."""
    g = goals_in_tournaments(goals, matches, "minute")
    minute = F.col("minute")
    first = minute.between(1, 45)
    second = minute.between(46, 90)
    extra = minute.between(91, 120)
    return g.groupBy("tournament_id").agg(
        _count_if(first).alias("first_half"),
        _count_if(second).alias("second_half"),
        _count_if(extra).alias("extra_time"),
        _count_if(~F.coalesce(first | second | extra, F.lit(False))).alias("other"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )


def penalty_and_own_goal_shares(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Penalties and own goals among each tournament's goals, as counts and percentages."""
    g = goals_in_tournaments(goals, matches, "penalty", "own_goal")
    agg = g.groupBy("tournament_id").agg(
        F.count(F.lit(1)).cast("long").alias("goals"),
        _count_if(F.col("penalty") == 1).alias("penalties"),
        _count_if(F.col("own_goal") == 1).alias("own_goals"),
    )
    return agg.select(
        "tournament_id",
        "goals",
        "penalties",
        "own_goals",
        percentage_half_up(F.col("penalties"), F.col("goals")).alias("penalty_pct"),
        percentage_half_up(F.col("own_goals"), F.col("goals")).alias("own_goal_pct"),
    )


def player_career_progression(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Goals per player and calendar year, with the running career total.

    The running sum is a window over one row per player and year, so even the
    most prolific scorer's partition holds at most one row per year.
    """
    g = distinct_goals(goals.where(F.col("player_id").isNotNull()), "player_id")
    m = distinct_matches(matches.where(F.col("match_date").isNotNull()), "match_date")
    per = (
        g.join(m, "match_id")
        .groupBy("player_id", F.year("match_date").alias("year"))
        .agg(F.count(F.lit(1)).cast("long").alias("goals"))
    )
    w = Window.partitionBy("player_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        "player_id",
        F.col("year").cast("int").alias("year"),
        "goals",
        F.sum("goals").over(w).cast("long").alias("career_goals"),
    )


def _month_chunk(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def team_recent_form(teams: DataFrame, matches: DataFrame, span: int = 5) -> DataFrame:
    """Points a team took over its last ``span`` matches up to and including each one.

    A team's match sequence can be a large share of all matches, so the sliding
    window does not partition by team alone. The sequence is cut into
    (team, month) chunks; each chunk is prefixed with a halo of the ``span - 1``
    matches just before it, found from the tails of the previous chunks on a
    one-row-per-chunk window; the sliding sum then runs per chunk and the halo
    rows are dropped.
    """
    m = (
        matches.select(
            "match_id", "match_date", "home_team_id", "away_team_id",
            "home_team_score", "away_team_score", "outcome",
        )
        .where(F.col("match_date").isNotNull())
        .distinct()
    )
    known = teams.select("team_id").distinct()
    sides = team_sides(m, "match_date").join(known, "team_id", "left_semi")
    points = F.when(F.col("win") == 1, 3).when(F.col("draw") == 1, 1).otherwise(0).cast("int")
    rows = sides.select(
        "team_id", "match_id", "match_date", points.alias("points"),
        _month_chunk(F.col("match_date")).alias("_chunk"),
    )
    before = span - 1
    tail_order = Window.partitionBy("team_id", "_chunk").orderBy(
        F.col("match_date").desc(), F.col("match_id").desc()
    )
    tails = (
        rows.withColumn("_rn", F.row_number().over(tail_order))
        .where(F.col("_rn") <= before)
        .groupBy("team_id", "_chunk")
        .agg(F.collect_list(F.struct("match_date", "match_id", "points")).alias("_tail"))
    )
    previous = Window.partitionBy("team_id").orderBy("_chunk").rowsBetween(-before, -1)
    prior = F.array_sort(F.flatten(F.collect_list("_tail").over(previous)))
    halo = tails.select("team_id", "_chunk", prior.alias("_prior")).select(
        "team_id",
        "_chunk",
        F.explode(F.slice("_prior", F.greatest(F.size("_prior") - before + 1, F.lit(1)), before)).alias("_h"),
    )
    halo_rows = halo.select(
        "team_id",
        F.col("_h.match_id").alias("match_id"),
        F.col("_h.match_date").alias("match_date"),
        F.col("_h.points").alias("points"),
        "_chunk",
        F.lit(True).alias("_halo"),
    )
    all_rows = rows.withColumn("_halo", F.lit(False)).unionByName(halo_rows)
    sliding = (
        Window.partitionBy("team_id", "_chunk").orderBy("match_date", "match_id").rowsBetween(-before, 0)
    )
    return all_rows.select(
        "team_id",
        "match_id",
        "match_date",
        "points",
        F.sum("points").over(sliding).cast("long").alias("form_points"),
        F.count(F.lit(1)).over(sliding).cast("int").alias("form_matches"),
        "_halo",
    ).where(~F.col("_halo")).drop("_halo")


def stage_results(matches: DataFrame) -> DataFrame:
    """Results and goals per tournament stage.

    Stage text arrives with varying case and stray spaces, so stages are
    grouped by their trimmed lower-case text; a missing stage is its own group.
    ``avg_goals`` is goals per match over the matches with both scores, half-up
    to 4 places.
    """
    m = distinct_matches(matches, "stage", "home_team_score", "away_team_score", "outcome")
    both = F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull()
    agg = m.groupBy(F.lower(F.trim("stage")).alias("stage")).agg(
        F.count(F.lit(1)).cast("long").alias("matches"),
        _count_if(F.col("outcome") == HOME_WIN).alias("home_wins"),
        _count_if(F.col("outcome") == AWAY_WIN).alias("away_wins"),
        _count_if(F.col("outcome") == DRAW).alias("draws"),
        _count_if(~F.coalesce(F.col("outcome").isin(HOME_WIN, AWAY_WIN, DRAW), F.lit(False))).alias("other_outcomes"),
        F.sum(F.col("home_team_score") + F.col("away_team_score")).cast("long").alias("total_goals"),
        _count_if(both).alias("_scored"),
    )
    return agg.select(
        "stage", "matches", "home_wins", "away_wins", "draws", "other_outcomes", "total_goals",
        ratio_half_up(F.col("total_goals"), F.col("_scored")).alias("avg_goals"),
    )


def player_tournament_statistics(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Goals, scoring matches and goals per scoring match of each player in each tournament.

    Counted first per (player, tournament, match), so a prolific scorer's rows
    are reduced map-side before each shuffle.
    """
    g = goals_in_tournaments(goals.where(F.col("player_id").isNotNull()), matches, "player_id")
    per_match = g.groupBy("player_id", "tournament_id", "match_id").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_match.groupBy("player_id", "tournament_id").agg(
        F.sum("_n").cast("long").alias("goals"),
        F.count(F.lit(1)).cast("long").alias("scoring_matches"),
    )
    return agg.select(
        "player_id", "tournament_id", "goals", "scoring_matches",
        ratio_half_up(F.col("goals"), F.col("scoring_matches")).alias("goals_per_match"),
    )


#: From the first stage to the last.
STAGES = ("group stage", "round of 16", "quarter-finals", "semi-finals", "third place play-off", "final")


def team_tournament_progress(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """The deepest stage that each team reached in each tournament it played in.

    Stages are told by their trimmed lower-case text; any other text names
    none. Matches shrink to one row per team and tournament before the join
    with the teams, and a repeated match changes no maximum.
    """
    stage = F.lower(F.trim("stage"))
    depth = F.coalesce(*[F.when(stage == name, F.lit(n)) for n, name in enumerate(STAGES)])
    reached = (
        matches.where(F.col("tournament_id").isNotNull())
        .select("tournament_id", depth.alias("depth"), F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
        .groupBy("team_id", "tournament_id")
        .agg(F.max("depth").alias("depth"))
    )
    names = teams.select("team_id", "team_name").distinct()
    return reached.join(names, "team_id").select(
        "team_id", "tournament_id", "team_name", F.get(F.array(*map(F.lit, STAGES)), "depth").alias("deepest_stage")
    )


def match_details(matches: DataFrame, tournaments: DataFrame, teams: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Every match with the names of its tournament, stadium and teams.

    A match with a missing or unknown id stays, without those names. The
    parents are small beside the matches, so Spark can broadcast them.
    """
    m = distinct_matches(
        matches, "match_date", "stage", "tournament_id", "stadium_id", "home_team_id", "away_team_id",
        "home_team_score", "away_team_score", "outcome",
    )
    editions = tournaments.select("tournament_id", "year", "host_country").distinct()
    grounds = stadiums.select("stadium_id", "stadium_name", "city_name").distinct()
    sides = teams.select("team_id", "team_name", "confederation").distinct()
    home, away = (sides.toDF(f"{side}_team_id", f"{side}_team_name", f"{side}_confederation") for side in ("home", "away"))
    named = (
        m.join(editions, "tournament_id", "left")
        .join(grounds, "stadium_id", "left")
        .join(home, "home_team_id", "left")
        .join(away, "away_team_id", "left")
    )
    return named.select(
        "match_id", "match_date", "stage", "tournament_id", "year", "host_country", "stadium_name", "city_name",
        "home_team_id", "home_team_name", "home_confederation", "away_team_id", "away_team_name", "away_confederation",
        "home_team_score", "away_team_score", "outcome",
    )


def match_score_timeline(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """The running score after each goal, and whether the goal took the lead or equalised.

    Goals are ordered by minute (unknown last), then id. Only goals credited to
    one of the match's two teams count. A window holds the goals of one match.
    """
    g = distinct_goals(goals, "team_id", "minute")
    m = distinct_matches(matches.where(F.col("home_team_id") != F.col("away_team_id")), "home_team_id", "away_team_id")
    at_home = F.col("team_id") == F.col("home_team_id")
    scored = g.join(m, "match_id").where(at_home | (F.col("team_id") == F.col("away_team_id")))
    so_far = (
        Window.partitionBy("match_id").orderBy(F.col("minute").asc_nulls_last(), "goal_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = scored.select(
        "goal_id", "match_id", "team_id", "minute",
        F.count(F.when(at_home, 1)).over(so_far).alias("home_goals"),
        F.count(F.when(~at_home, 1)).over(so_far).alias("away_goals"),
        F.when(at_home, 1).otherwise(-1).alias("_step"),
    )
    margin = F.col("home_goals") - F.col("away_goals")
    return running.withColumn(
        "effect", F.when(margin == F.col("_step"), "lead").when(margin == 0, "equaliser").otherwise("other")
    ).drop("_step")


def scoring_trends_by_year(tournaments: DataFrame, matches: DataFrame) -> DataFrame:
    """Goals per match of each edition year, and the change from the last year that has a figure.

    Matches shrink to one row per tournament and then per year before the one
    window over all years, which therefore holds a row per year.
    """
    editions = tournaments.select("tournament_id", "year").where(F.col("year").isNotNull()).distinct()
    played = (
        distinct_matches(matches, "tournament_id", "home_team_score", "away_team_score")
        .where(F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull())
        .groupBy("tournament_id")
        .agg(F.count(F.lit(1)).alias("matches"), F.sum(F.col("home_team_score").cast("long") + F.col("away_team_score")).alias("goals"))
    )
    zero = F.lit(0).cast("long")
    years = editions.join(played, "tournament_id", "left").groupBy("year").agg(
        F.count(F.lit(1)).alias("tournaments"),
        F.coalesce(F.sum("matches"), zero).alias("matches"),
        F.coalesce(F.sum("goals"), zero).alias("goals"),
    ).withColumn("goals_per_match", ratio_half_up(F.col("goals"), F.col("matches")))
    earlier = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("goals_per_match") - F.last("goals_per_match", ignorenulls=True).over(earlier)
    return years.withColumn("change", change.cast("decimal(9,4)"))


def team_unbeaten_runs(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Each team's longest runs without defeat and of wins, the earliest of equally long ones.

    Matches between two defeats share the number of defeats before them, so a
    run is a group of that number. The numbers are running totals that cut a
    busy team's matches into months (see :func:`prior_totals`).
    """
    m = (
        matches.select("match_id", "match_date", "home_team_id", "away_team_id", "home_team_score", "away_team_score", "outcome")
        .where(F.col("match_date").isNotNull() & (F.col("home_team_id") != F.col("away_team_id")) & F.col("outcome").isin(HOME_WIN, AWAY_WIN, DRAW))
        .distinct()
    )
    known = teams.select("team_id").distinct()
    rows = team_sides(m, "match_date").join(known, "team_id", "left_semi").select(
        "team_id", "match_id", "match_date", "win", "loss", (1 - F.col("win")).alias("no_win"), _month_chunk(F.col("match_date")).alias("_chunk")
    )
    numbered = prior_totals(rows, "team_id", "_chunk", ["match_date", "match_id"], ["loss", "no_win"])

    def longest(kept: Column, run: str) -> DataFrame:
        runs = numbered.where(kept).groupBy("team_id", run).agg(
            F.count(F.lit(1)).alias("n"), F.min("match_date").alias("first"), F.max("match_date").alias("last")
        )
        return runs.groupBy("team_id").agg(F.max(F.struct("n", (-F.col(run)).alias("earliest"), "first", "last")).alias("best"))

    unbeaten = longest(F.col("loss") == 0, "prior_loss").select("team_id", F.col("best").alias("unbeaten"))
    winning = longest(F.col("win") == 1, "prior_no_win").select("team_id", F.col("best").alias("winning"))
    zero = F.lit(0).cast("long")
    return known.join(unbeaten, "team_id", "left").join(winning, "team_id", "left").select(
        "team_id",
        F.coalesce("unbeaten.n", zero).alias("unbeaten_run"),
        F.col("unbeaten.first").alias("unbeaten_from"),
        F.col("unbeaten.last").alias("unbeaten_to"),
        F.coalesce("winning.n", zero).alias("winning_run"),
    )


def upcoming_field_preview(tournaments: DataFrame, entrants: DataFrame, teams: DataFrame, matches: DataFrame) -> DataFrame:
    """The known entrants of every tournament without a match, ranked by their all-time win percentage."""
    played = matches.select("tournament_id").where(F.col("tournament_id").isNotNull()).distinct()
    upcoming = tournaments.select("tournament_id").distinct().join(played, "tournament_id", "left_anti")
    field = entrants.select("tournament_id", "team_id").distinct().join(upcoming, "tournament_id", "left_semi")
    titles = (
        tournaments.select("tournament_id", F.col("winner").alias("team_name")).distinct()
        .groupBy("team_name").agg(F.count(F.lit(1)).alias("titles"))
    )
    record = team_overall_record(teams, matches).select("team_id", "team_name", "played", "win_percentage")
    best_first = Window.partitionBy("tournament_id").orderBy(F.col("win_percentage").desc_nulls_last())
    return field.join(record.join(titles, "team_name", "left"), "team_id").select(
        "tournament_id", "team_id", "team_name", F.coalesce("titles", F.lit(0).cast("long")).alias("titles"),
        "played", "win_percentage", F.rank().over(best_first).alias("field_rank"),
    )


def match_features(matches: DataFrame) -> DataFrame:
    """For every match between two teams, what was known of both before its day.

    Teams and pairs of teams are summed up by day first, so the running totals
    run over days, of which even the busiest team has only so many. The sums
    have nearly as many rows as the matches, but well-compressed files make
    them look small: merge joins keep Spark from broadcasting them.
    """
    m = (
        matches.where(F.col("match_date").isNotNull() & (F.col("home_team_id") != F.col("away_team_id")))
        .select("match_id", "match_date", "home_team_id", "away_team_id", "home_team_score", "away_team_score", "outcome").distinct()
    )
    sides = team_sides(m, "match_date", "home_team_id", "away_team_id")
    zero = F.lit(0).cast("long")

    def before(days: DataFrame, keys: list[str], **sums: str) -> DataFrame:
        earlier = Window.partitionBy(*keys).orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
        return days.select(
            *keys, "match_date", F.date_diff("match_date", F.max("match_date").over(earlier)).alias("rest_days"),
            *[F.coalesce(F.sum(column).over(earlier), zero).alias(name) for name, column in sums.items()],
        )

    days = sides.groupBy("team_id", "match_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("win").alias("win"), F.sum("draw").alias("draw"), F.sum("difference").alias("difference")
    )
    form = before(days, ["team_id"], played="n", wins="win", draws="draw", goal_difference="difference")
    rival = F.when(F.col("team_id") == F.col("home_team_id"), F.col("away_team_id")).otherwise(F.col("home_team_id"))
    met = sides.groupBy("team_id", rival.alias("rival_id"), "match_date").agg(F.count(F.lit(1)).alias("n"), F.sum("win").alias("win"))
    meetings = before(met, ["team_id", "rival_id"], meetings="n", home_meeting_wins="win").drop("rest_days")
    meetings = meetings.withColumnsRenamed({"team_id": "home_team_id", "rival_id": "away_team_id"})
    columns = ["played", "wins", "draws", "goal_difference", "rest_days"]
    for side in ("home", "away"):
        own = form.select(F.col("team_id").alias(f"{side}_team_id"), "match_date", *[F.col(c).alias(f"{side}_{c}") for c in columns])
        m = m.join(own.hint("merge"), [f"{side}_team_id", "match_date"])
    return m.join(meetings.hint("merge"), ["home_team_id", "away_team_id", "match_date"]).select(
        "match_id", "match_date", "home_team_id", "away_team_id", *[f"home_{c}" for c in columns], *[f"away_{c}" for c in columns],
        "meetings", "home_meeting_wins", "outcome",
    )


def final_standings(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """All teams of every tournament in order of how far they got, then of their results.

    Finalists and semi-finalists who played for third place are told apart by
    the matches they won at that stage. Teams that are equal in everything
    share a place.
    """
    m = matches.where(F.col("tournament_id").isNotNull()).select(
        "match_id", "tournament_id", "stage", "home_team_id", "away_team_id", "home_team_score", "away_team_score", "outcome"
    ).distinct()
    sides = team_sides(m, "tournament_id", "stage")
    stage = F.lower(F.trim("stage"))
    results = sides.groupBy("team_id", "tournament_id").agg(
        *result_sums(), *[F.sum(F.when(stage == name, F.col("win"))).alias(name) for name in STAGES[-2:]]
    )
    decided = F.coalesce(*[F.when(F.col("deepest_stage") == name, F.coalesce(F.col(f"`{name}`"), F.lit(0))) for name in STAGES[-2:]], F.lit(0))
    points = 3 * F.col("wins") + F.col("draws")
    order = [F.desc_nulls_last("_depth"), F.desc("_decided"), F.desc("points"), F.desc_nulls_last("goal_difference"), F.desc_nulls_last("goals_scored")]
    return (
        team_tournament_progress(teams, m).join(results, ["team_id", "tournament_id"])
        .withColumns({"points": points, "_decided": decided, "_depth": F.nullif(F.array_position(F.array(*map(F.lit, STAGES)), F.col("deepest_stage")), F.lit(0))})
        .withColumn("standing", F.rank().over(Window.partitionBy("tournament_id").orderBy(*order)))
        .select("tournament_id", "team_id", "standing", "team_name", "deepest_stage", "points", "goal_difference", "goals_scored")
    )


def possible_duplicate_players(players: DataFrame, goals: DataFrame) -> DataFrame:
    """Players whose names agree in their plain letters, with the goals of each and of all together.

    Delivered names have often lost spaces, punctuation and accented letters,
    so only the letters A to Z are compared, in any case.
    """
    given = F.when(F.lower("given_name") == NAME_PLACEHOLDER, "").otherwise(F.coalesce("given_name", F.lit("")))
    letters = F.lower(F.regexp_replace(F.concat(given, F.coalesce("family_name", F.lit(""))), "[^A-Za-z]", ""))
    named = players.select("player_id", letters.alias("name_key")).distinct().where("name_key <> ''")
    totals = player_goal_counts(goals).select("player_id", F.col("total_goals").alias("own"))
    scored = named.join(totals, "player_id", "left").withColumn("total_goals", F.coalesce("own", F.lit(0).cast("long")))
    shared = scored.groupBy("name_key").agg(F.count(F.lit(1)).alias("players"), F.sum("total_goals").alias("shared_goals")).where("players > 1")
    return scored.join(shared, "name_key").select("player_id", "name_key", "players", "total_goals", "shared_goals")
