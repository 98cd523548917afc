import pytest

from matchday.jobs import analysis as jobs
from tests.oracle import assert_same, duck, duck_rows

CASES = [
    (jobs.top_scorers_by_tournament, jobs.TOP_SCORERS_BY_TOURNAMENT_SQL),
    (jobs.team_top_scorer, jobs.TEAM_TOP_SCORER_SQL),
    (jobs.head_to_head_records, jobs.HEAD_TO_HEAD_RECORDS_SQL),
    (jobs.stadium_usage, jobs.STADIUM_USAGE_SQL),
    (jobs.goals_by_minute_band, jobs.GOALS_BY_MINUTE_BAND_SQL),
    (jobs.penalty_and_own_goal_shares, jobs.PENALTY_AND_OWN_GOAL_SHARES_SQL),
    (jobs.team_recent_form, jobs.TEAM_RECENT_FORM_SQL),
    (jobs.player_career_progression, jobs.PLAYER_CAREER_PROGRESSION_SQL),
    (jobs.stage_results, jobs.STAGE_RESULTS_SQL),
    (jobs.player_tournament_statistics, jobs.PLAYER_TOURNAMENT_STATISTICS_SQL),
    (jobs.match_score_timeline, jobs.MATCH_SCORE_TIMELINE_SQL),
    (jobs.scoring_trends_by_year, jobs.SCORING_TRENDS_BY_YEAR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_analysis_matches_reference(spark, data_dir, scale, job, sql):
    source = f"{data_dir}/{scale}"
    assert_same(job(spark, source), duck(source), sql)


def test_approx_scoring_matches_within_tolerance(spark, data_dir):
    source = f"{data_dir}/odd"
    got = {r.player_id: (r.total_goals, r.approx_appearances) for r in jobs.approx_scoring_matches(spark, source).collect()}
    _, exact = duck_rows(duck(source), """
        WITH p AS (SELECT DISTINCT player_id FROM players), g AS (SELECT DISTINCT * FROM goals)
        SELECT p.player_id, count(g.goal_id), count(DISTINCT g.match_id)
        FROM p LEFT JOIN g ON g.player_id = p.player_id GROUP BY p.player_id""")
    assert len(got) == len(exact)
    close = 0
    for pid, goals, apps in exact:
        total, approx = got[pid]
        assert total == goals
        assert approx >= 0
        if apps == 0:
            assert approx == 0
        close += abs(approx - apps) <= 0.05 * apps
    assert close >= 0.95 * len(exact)


def test_approx_scorers_per_tournament_within_tolerance(spark, data_dir):
    source = f"{data_dir}/odd"
    got = {r.tournament_id: (r.goals, r.approx_scorers) for r in jobs.approx_distinct_scorers_per_tournament(spark, source).collect()}
    _, exact = duck_rows(duck(source), """
        WITH g AS (SELECT DISTINCT * FROM goals WHERE player_id IS NOT NULL), m AS (SELECT DISTINCT * FROM matches)
        SELECT m.tournament_id, count(*), count(DISTINCT g.player_id) FROM g JOIN m ON g.match_id = m.match_id
        WHERE m.tournament_id IS NOT NULL GROUP BY 1""")
    assert len(got) == len(exact)
    close = sum(abs(got[t][1] - n) <= 0.05 * n for t, _, n in exact)
    assert all(got[t][0] == goals for t, goals, _ in exact)
    assert close >= 0.95 * len(exact)


def test_minute_quantiles_within_rank_tolerance(spark, data_dir):
    source = f"{data_dir}/odd"
    _, minutes = duck_rows(duck(source), "SELECT minute FROM (SELECT DISTINCT * FROM goals) WHERE minute BETWEEN 1 AND 120 ORDER BY minute")
    values = [m for (m,) in minutes]
    n = len(values)
    rows = jobs.approx_goal_minute_quantiles(spark, source).collect()
    assert sorted(r.q for r in rows) == [0.25, 0.5, 0.75, 0.9]
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(values) if v == r.minute]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n


def test_heavy_hitters(spark, data_dir):
    source = f"{data_dir}/odd"
    _, counts = duck_rows(duck(source), "SELECT player_id, count(*) FROM (SELECT DISTINCT * FROM goals) WHERE player_id IS NOT NULL GROUP BY 1")
    n = sum(c for _, c in counts)
    got = {r.player_id: r.approx_goals for r in jobs.approx_top_scorers(spark, source).collect()}
    for pid, c in counts:
        if c >= 0.01 * n:
            assert pid in got and abs(got[pid] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert pid not in got


def test_team_tournament_progress(spark):
    from matchday.plans import analysis

    teams = spark.createDataFrame([("a", "Kelland"), ("b", "Quillon"), ("b", "Quillon")], "team_id string, team_name string")
    matches = spark.createDataFrame(
        [("x", "a", "b", " Group Stage"), ("x", "b", "a", "SEMI-FINALS "), ("x", "a", None, "final"), ("y", "b", "c", "friendly"), (None, "a", "b", "final")],
        "tournament_id string, home_team_id string, away_team_id string, stage string",
    )
    assert sorted(map(tuple, analysis.team_tournament_progress(teams, matches).collect())) == [
        ("a", "x", "Kelland", "final"), ("b", "x", "Quillon", "semi-finals"), ("b", "y", "Quillon", None)]


def test_team_unbeaten_runs_match_a_plain_replay(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    con = duck(source)
    games = con.execute("""SELECT DISTINCT match_date, match_id, home_team_id, away_team_id, outcome FROM matches
        WHERE match_date IS NOT NULL AND home_team_id <> away_team_id AND outcome IN ('home team win', 'away team win', 'draw')
        ORDER BY match_date, match_id""").fetchall()
    expected = {}
    for (team,) in con.execute("SELECT DISTINCT team_id FROM teams").fetchall():
        best, run, wins, most = (0, None, None), [], 0, 0
        for date, _, home, away, outcome in games:
            if team in (home, away):
                won = outcome == ("home team win" if team == home else "away team win")
                run = run + [date] if won or outcome == "draw" else []
                wins = wins + 1 if won else 0
                most = max(most, wins)
                if len(run) > best[0]:
                    best = (len(run), run[0], date)
        expected[team] = (*best, most)
    assert {r[0]: tuple(r)[1:] for r in jobs.team_unbeaten_runs(spark, source).collect()} == expected


def test_upcoming_field_preview(spark):
    from matchday.plans import analysis

    tournaments = spark.createDataFrame([("old", "Kelland"), ("old", "Kelland"), ("new", None), ("bare", "")], "tournament_id string, winner string")
    teams = spark.createDataFrame([("a", "Kelland"), ("b", "Quillon"), ("c", None), ("d", "Tesse")], "team_id string, team_name string")
    matches = spark.createDataFrame(
        [("m", "old", "a", "b", 2, 1, "home team win"), ("n", None, "b", "d", 0, 0, "draw")],
        "match_id string, tournament_id string, home_team_id string, away_team_id string, home_team_score int, away_team_score int, outcome string")
    entrants = spark.createDataFrame(
        [("new", "a"), ("new", "a"), ("new", "b"), ("new", "c"), ("new", "d"), ("new", None), ("new", "A"), ("old", "a")], "tournament_id string, team_id string")
    got = analysis.upcoming_field_preview(tournaments, entrants, teams, matches).collect()
    assert sorted((r.team_id, r.team_name, r.titles, r.played, r.field_rank) for r in got) == [
        ("a", "Kelland", 1, 1, 1), ("b", "Quillon", 0, 2, 2), ("c", None, 0, 0, 4), ("d", "Tesse", 0, 1, 2)]


def test_match_details_keep_matches_with_unknown_ids(spark):
    from matchday.plans import analysis

    matches = spark.createDataFrame(
        [("m", "t", "s", "a", "b"), ("m", "t", "s", "a", "b"), ("n", None, "S", "A", None)],
        "match_id string, tournament_id string, stadium_id string, home_team_id string, away_team_id string",
    ).selectExpr("*", "date'2031-05-01' match_date", "'final' stage", "1 home_team_score", "0 away_team_score", "'home team win' outcome")
    rows = analysis.match_details(
        matches,
        spark.createDataFrame([("t", 2031, "Norvalia")], "tournament_id string, year int, host_country string"),
        spark.createDataFrame([("a", "Kelland ", "North"), ("b", "Quillon", None), ("b", "Quillon", None)], "team_id string, team_name string, confederation string"),
        spark.createDataFrame([("s", "Millpond Arena", "Tesse")], "stadium_id string, stadium_name string, city_name string"),
    ).drop("match_date", "stage", "home_team_score", "away_team_score", "outcome").collect()
    assert sorted(map(tuple, rows)) == [
        ("m", "t", 2031, "Norvalia", "Millpond Arena", "Tesse", "a", "Kelland ", "North", "b", "Quillon", None),
        ("n", None, None, None, None, None, "A", None, None, None, None, None)]
