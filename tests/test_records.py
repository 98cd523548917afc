"""Analyses compared with plain loops over matches and players made up for the test."""

import random
from collections import Counter
from datetime import date, timedelta

from matchday import schemas
from matchday.plans import analysis, marts
from matchday.sources.warehouse import Warehouse

HOME, AWAY, DRAW = "home team win", "away team win", "draw"


def _matches(n: int = 120) -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for i in range(n):
        home, away = rng.choice("abcde"), rng.choice("abcdef")
        scores = [rng.choice([0, 1, 2, 3, None]) for _ in range(2)]
        day = date(2001, 1, 1) + timedelta(days=rng.randrange(60)) if i % 15 else None
        stage = rng.choice(["Group stage", " FINAL", "third place play-off", "semi-finals", "odd text", None])
        rows.append((f"M-{i}", day, None, home if i % 17 else None, away, rng.choice(["E-1", "E-2", "E-3", None]), stage, *scores, rng.choice([HOME, AWAY, DRAW, "abandoned", None])))
    return rows + rows[:5]


def _side(row, team):
    """The match as the team saw it: win, draw, own and other score; a match against itself counts from home."""
    own = row[7:9] if team == row[3] else row[8:6:-1]
    won = {row[9]} & ({HOME} if team == row[3] else set()) | {row[9]} & ({AWAY} if team == row[4] else set())
    return bool(won), row[9] == DRAW, *own


def test_features_broadcast_no_sums(spark, capsys):
    rows = spark.createDataFrame([], schemas.MATCHES)
    analysis.match_features(rows).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_features_know_only_earlier_days(spark):
    rows = _matches()
    counted = {r for r in rows if r[1] and r[3] and r[4] and r[3] != r[4]}

    def form(team, day):
        before = [(r, *_side(r, team)) for r in counted if team in r[3:5] and r[1] < day]
        goals = sum(own - other for _, _, _, own, other in before if None not in (own, other))
        return len(before), sum(b[1] for b in before), sum(b[2] for b in before), goals, min(((day - b[0][1]).days for b in before), default=None)

    wanted = set()
    for r in counted:
        met = [e for e in counted if set(e[3:5]) == set(r[3:5]) and e[1] < r[1]]
        wanted.add((r[0], r[1], r[3], r[4], *form(r[3], r[1]), *form(r[4], r[1]), len(met), sum(_side(e, r[3])[0] for e in met), r[9]))
    got = analysis.match_features(spark.createDataFrame(rows, schemas.MATCHES)).collect()
    assert len(got) == len(wanted) > 60 and set(map(tuple, got)) == wanted


def _teams(spark):
    rows = [(t, f"Team {t}", t, "North") for t in "abcdeg"]
    return spark.createDataFrame(rows + rows[:1], schemas.TEAMS)


def test_overall_records_and_final_standings(spark):
    rows = _matches()
    matches = spark.createDataFrame(rows, schemas.MATCHES)
    records = {r.team_id: r for r in analysis.team_overall_record(_teams(spark), matches).collect()}
    for team in "abcdeg":
        own = [_side(r, team) for r in set(rows) if team in r[3:5]]
        assert (records[team].played, records[team].wins, records[team].draws) == (len(own), sum(s[0] for s in own), sum(s[1] for s in own))
        assert records[team].goals_scored == (sum(s[2] or 0 for s in own) if own else None)

    places = Counter()
    standings = analysis.final_standings(_teams(spark), matches).collect()
    for row in standings:
        played = [r for r in set(rows) if r[5] == row.tournament_id]

        def worth(team):
            own = [(r, *_side(r, team)) for r in played if team in r[3:5]]
            stages = [(r[6] or "").strip().lower() for r, *_ in own]
            depth = max((analysis.STAGES.index(s) for s in stages if s in analysis.STAGES), default=-1)
            at_end = sum(w for (_, w, *_), s in zip(own, stages) if depth >= 4 and s == analysis.STAGES[depth])
            both = [(a, b) for *_, a, b in own if None not in (a, b)]
            scored = [a for *_, a, _ in own if a is not None]
            low = float("-inf")
            points = sum(r[9] in (HOME, AWAY) and w for r, w, *_ in own) * 3 + sum(d for _, _, d, *_ in own)
            return depth, at_end, points, sum(a - b for a, b in both) if both else low, sum(scored) if scored else low

        teams = {t for r in played for t in r[3:5] if t and t in "abcdeg"}
        assert row.standing == 1 + sum(worth(other) > worth(row.team_id) for other in teams)
        places[row.tournament_id] += 1
    assert set(places) == {"E-1", "E-2", "E-3"}


def test_players_alike_in_their_plain_letters(spark):
    players = [("p1", "Núñez", "José"), ("p2", "ez", "JOS N"), ("p3", "Kade", "Not Applicable"), ("p4", "K'ade", None), ("p5", "漢", None), ("p6", None, "漢"), ("p7", "Solo", "Ann"), ("p1", "Núñez", "José")]
    goals = [(f"g{n}", None, p) for n, p in enumerate(["p1", "p1", "p2", "p3", "p7"])]
    full = spark.createDataFrame([(i, f, g, 0, 0, 0, 0, 1) for i, f, g in players], schemas.PLAYERS)
    got = analysis.possible_duplicate_players(full, spark.createDataFrame([(*g, None, 1, None, 0, 0) for g in goals], schemas.GOALS))
    assert sorted(map(tuple, got.collect())) == [("p1", "josnez", 2, 2, 3), ("p2", "josnez", 2, 1, 3), ("p3", "kade", 2, 1, 1), ("p4", "kade", 2, 0, 1)]


def _scanned_rows(df) -> int:
    """Rows that the Parquet scans of a collected query gave."""
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_a_lookup_passes_over_row_groups_without_the_player(spark, tmp_path):
    from matchday.plans import reports

    wh = Warehouse(spark, str(tmp_path / "wh"))
    mart = spark.range(0, 4000, 2).selectExpr("format_string('P%05d', id) player_id", "'Ada' player_name", "id total_goals", "1L appearances", "'Forward' position", "cast(1 as decimal(9,4)) avg_goals_per_match")
    wh.materialize("player_statistics", mart.coalesce(1), sort_key="player_id")
    found, missing = (reports.player_lookup(wh.scan("player_statistics"), player) for player in ("P01234", "P01235"))
    assert [(r.player_id, r.total_goals) for r in found.collect()] == [("P01234", 1234)] and missing.collect() == []
    assert _scanned_rows(found) == 2000 and _scanned_rows(missing) == 0


def test_team_results_stay_in_their_tasks_when_teams_are_joined(spark, capsys):
    teams = spark.createDataFrame([("a", "A", "X"), ("b", "B", "X")], "team_id string, team_name string, confederation string")
    results = spark.createDataFrame([("a", "E-1", 1), ("c", "E-1", 2)], "team_id string, tournament_id string, wins long")
    results = results.selectExpr("*", "0L AS losses", "0L AS draws", "3L AS goals_scored", "1L AS goals_conceded", "2L AS goal_difference")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # results too large to broadcast
    try:
        rows = marts.team_rows(teams, results)
        rows.where("tournament_id IS NOT NULL").explain()
        found = sorted(map(tuple, rows.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin [team_id" in capsys.readouterr().out
    assert found == [("a", "A", "E-1", 1, 0, 0, 3, 1, 2, "X"), ("b", "B", None, 0, 0, 0, None, None, None, "X")]
