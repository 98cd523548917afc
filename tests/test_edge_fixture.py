"""Small invented tables with every edge the marts must handle, and hand-worked results."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from matchday import schemas
from matchday.functions.names import first_last_name, strip_placeholder, strip_placeholder_loose
from matchday.plans import marts, quality, reports


def _df(spark, table, rows):
    schema = schemas.STORED_SCHEMAS[table]
    names = schema.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def edge(spark):
    # Invented rows for the test only.
    tournaments = _df(spark, "tournaments", [
        dict(tournament_id="E1", year=2001, group_stage=1, round_of_16=0, quarter_finals=0, semi_finals=1, final=1),
        dict(tournament_id="E2", year=2005, group_stage=1, round_of_16=1, quarter_finals=0, semi_finals=1, final=0),
    ])
    teams = _df(spark, "teams", [
        dict(team_id="RED", team_name="Reds", confederation="East"),
        dict(team_id="BLU", team_name="Blues", confederation="East"),
        dict(team_id="GRN", team_name="Greens", confederation="West"),
        dict(team_id="IDL", team_name="Idle", confederation="North"),
    ])
    def m(mid, s, h, a, hs, as_, o):
        return dict(match_id=mid, stadium_id=s, home_team_id=h, away_team_id=a,
                    tournament_id="E1", home_team_score=hs, away_team_score=as_, outcome=o)

    matches = _df(spark, "matches", [
        m("m1", "s1", "RED", "BLU", 3, 1, "home team win"),
        m("m2", "s1", "BLU", "GRN", 1, 1, "draw"),
        m("m3", None, "GRN", "RED", 2, 2, "away team win"),
        m("m4", "s1", "GRN", "GRN", 1, 0, "home team win"),
        m("m5", "s1", "RED", None, 2, None, None),
    ])
    def p(pid, given, family, gk, d, mf, fw):
        return dict(player_id=pid, given_name=given, family_name=family,
                    goal_keeper=gk, defender=d, midfielder=mf, forward=fw)

    players = _df(spark, "players", [
        p("p1", "Ana Maria", "Silva", 0, 0, 1, 1),
        p("p2", "not applicable", "Rio Branco", 0, 0, 0, 1),
        p("p3", None, "Kade", 1, 0, 0, 0),
        p("p4", "not applicable", "Zed", 0, 0, 0, 0),
        p("p5", "not", "Known", 0, 1, 0, 0),
    ])
    def g(gid, mid, pid, tid, own):
        return dict(goal_id=gid, match_id=mid, player_id=pid, team_id=tid, own_goal=own)

    goals = _df(spark, "goals", [
        g("g1", "m1", "p1", "RED", 0), g("g2", "m1", "p1", "RED", 0), g("g3", "m3", "p1", "RED", 0),
        g("g4", "m5", "p1", "RED", 0), g("g5", "m2", "p2", "GRN", 1), g("g6", None, "p3", "BLU", 0),
        g("g7", "m1", None, "BLU", 0),
    ])
    return dict(tournaments=tournaments, teams=teams, matches=matches, players=players, goals=goals)


def test_team_performance(edge):
    rows = {r.team_id: (r.tournament_id, r.wins, r.losses, r.draws, r.goals_scored, r.goals_conceded, r.goal_difference)
            for r in marts.team_performance(edge["teams"], edge["matches"]).collect()}
    assert rows == {
        "RED": ("E1", 2, 0, 0, 7, 3, 2),
        "BLU": ("E1", 0, 1, 1, 2, 4, -2),
        "GRN": ("E1", 1, 2, 1, 4, 3, 1),
        "IDL": (None, 0, 0, 0, None, None, None),
    }


def test_tournament_summary(edge):
    rows = {r.tournament_id: (r.group_stage, r.round_of_16, r.quarter_finals, r.semi_finals, r.final, r.total_matches, r.total_goals)
            for r in marts.tournament_summary(edge["tournaments"], edge["matches"]).collect()}
    assert rows == {"E1": (5, 0, 0, 5, 5, 5, 11), "E2": (1, 1, 0, 1, 0, 0, None)}


def test_player_statistics_and_names(edge):
    display = {r.player_id: r for r in marts.player_statistics(edge["players"], edge["goals"], "display").collect()}
    raw = {r.player_id: r for r in marts.player_statistics(edge["players"], edge["goals"], "raw").collect()}
    assert {k: (v.total_goals, v.appearances, v.position, v.avg_goals_per_match) for k, v in display.items()} == {
        "p1": (4, 3, "Midfielder", Decimal("1.3333")),
        "p2": (1, 1, "Forward", Decimal("1.0000")),
        "p3": (1, 0, "GoalKeeper", Decimal("0.0000")),
        "p4": (0, 0, "Unknown", Decimal("0.0000")),
        "p5": (0, 0, "Defender", Decimal("0.0000")),
    }
    assert {k: v.player_name for k, v in display.items()} == {
        "p1": "Ana Maria Silva", "p2": "Rio Branco", "p3": None, "p4": "Zed", "p5": "not Known"}
    assert {k: v.player_name for k, v in raw.items()} == {
        "p1": "Ana Maria Silva", "p2": "not applicable Rio Branco", "p3": " Kade",
        "p4": "not applicable Zed", "p5": "not Known"}
    spark = edge["players"].sparkSession
    names = spark.createDataFrame([(k, display[k].player_name, raw[k].player_name) for k in sorted(raw)],
                                  "player_id string, f1 string, f2 string")
    got = {r.player_id: tuple(r)[1:] for r in names.select(
        "player_id", strip_placeholder(F.col("f2")), first_last_name(F.col("f1")),
        first_last_name(F.col("f2")), strip_placeholder_loose(F.col("f2"))).collect()}
    assert got == {
        "p1": ("Ana Maria Silva", "Ana Silva", "Ana Silva", "Ana Maria Silva"),
        "p2": ("Branco", "Rio Branco", "not Branco", "Branco"),
        "p3": (" Kade", None, " Kade", " Kade"),
        "p4": ("Zed", "Zed Zed", "not Zed", "Zed"),
        "p5": ("not Known", "not Known", "not Known", "Known"),
    }


def test_reports(edge):
    perf = marts.team_performance(edge["teams"], edge["matches"])
    rate = [(r.team_name, r.win_percentage) for r in reports.team_win_rate(perf).collect()]
    assert rate == [("Reds", Decimal("100.0000")), ("Greens", Decimal("25.0000")), ("Blues", Decimal("0.0000"))]
    conf = [tuple(r) for r in reports.confederation_performance(perf).collect()]
    assert conf == [("East", 2, 1, 1, 9, 7), ("West", 1, 2, 1, 4, 3), ("North", 0, 0, 0, None, None)]
    summary = marts.tournament_summary(edge["tournaments"], edge["matches"])
    overview = {r.tournament_id: (r.total_matches, r.total_goals) for r in reports.tournament_overview(summary).collect()}
    assert overview == {"E1": ("5", "11"), "E2": ("0", "Data Missing")}
    stats = marts.player_statistics(edge["players"], edge["goals"], "raw")
    assert [r.total_goals for r in reports.top_scorers(stats).collect()] == [4, 1, 1, 0, 0]
    assert [r.player_id for r in reports.top_players(stats).collect()] == ["p1", "p2", "p3", "p4", "p5"]


def test_audits(edge):
    assert sorted(r.goal_id for r in quality.goals_missing_keys(edge["goals"]).collect()) == ["g6", "g7"]
    assert sorted(r.match_id for r in quality.matches_missing_keys(edge["matches"]).collect()) == ["m3", "m5"]
    stadiums = edge["teams"].sparkSession.createDataFrame([("s1", "Park")], "stadium_id string, stadium_name string")
    tables = dict(edge, stadiums=stadiums)
    assert quality.primary_key_violations(tables).count() == 0
    # m3 has a NULL stadium and m5 a NULL away team: neither is an orphan.
    assert quality.foreign_key_violations(tables).count() == 0
