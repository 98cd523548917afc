"""Delimited files, the warehouse's commits, and plan shapes."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from matchday.operators import rows
from matchday.plans import marts
from matchday.sources.conform import conform, typed
from matchday.sources.delimited import read_delivery
from matchday.sources.warehouse import KeyViolation, TableExists, Warehouse, part_of

# Made-up rows imitating the delivered files: CRLF ends, no final newline,
# final_round in 7th place, an unquoted comma, an apostrophe, a bad year.
TOURNAMENT_FILE = (
    "tournament_id;year;host_country;winner;count_teams;group_stage;final_round;round_of_16;quarter_finals;semi_finals\r\n"
    "E-1;2031;Norvalia;Tessmark;10;1;1;0;0;1\r\n"
    "E-2;2035;Ostrava Isles, Kelland;;20;1;0;1;1;1\r\n"
    "E-3;2039?;Quillon;Quillon;28;1;0;1;1;1"
)
STADIUM_FILE = (
    "stadium_id;stadium_name;city_name;country_name;stadium_capacity\n"
    "S-1;Dock's End Ground;Harrowmouth;Kelland;18,250\n"
    "S-2;Millpond Arena;Tesse;Norvalia; 41000 "
)


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="delivery-")
    path = os.path.join(folder, "file.csv")
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_tournament_file_binds_by_header(spark):
    df = read_delivery(spark, _write(TOURNAMENT_FILE), "tournaments")
    rows = {r.tournament_id: r for r in typed(df, "tournaments").collect()}
    assert rows["E-1"].final == 1 and rows["E-1"].round_of_16 == 0
    assert rows["E-1"].semi_finals == 1
    assert rows["E-2"].host_country == "Ostrava Isles, Kelland"
    assert rows["E-2"].winner == ""
    assert rows["E-3"].year is None
    flagged = {r.tournament_id: (r.reason, r.row_json) for r in conform(df, "tournaments").flagged.collect()}
    assert {k: v[0] for k, v in flagged.items()} == {"E-1": None, "E-2": None, "E-3": "bad_number"}
    assert '"year":"2039?"' in flagged["E-3"][1] and '"final_round":"0"' in flagged["E-3"][1]


def test_stadium_file_keeps_text_and_rejects_thousands_commas(spark):
    df = read_delivery(spark, _write(STADIUM_FILE), "stadiums")
    flagged = {r.stadium_id: r for r in conform(df, "stadiums").flagged.collect()}
    assert flagged["S-1"].reason == "bad_number" and flagged["S-1"].stadium_name == "Dock's End Ground"
    assert '"stadium_capacity":"18,250"' in flagged["S-1"].row_json
    assert flagged["S-2"].row_json is None
    assert flagged["S-2"].reason is None and flagged["S-2"].stadium_capacity == 41000


def test_warehouse_commits(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_tables()
    assert wh.scan("goals").count() == 0
    with pytest.raises(TableExists):
        wh.materialize("goals", wh.scan("goals"))
    rows = spark.createDataFrame([("t1", "A", "AAA", "X"), ("t2", "B", "BBB", "Y")], "team_id string, team_name string, team_code string, confederation string")
    wh.append("teams", rows, key="team_id")
    with pytest.raises(KeyViolation):
        wh.append("teams", rows.limit(1), key="team_id")
    assert wh.scan("teams").count() == 2
    wh.delete_where("teams", F.col("team_code") == "AAA")
    assert [r.team_id for r in wh.scan("teams").collect()] == ["t2"]


def test_failed_refresh_leaves_the_old_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    good = spark.createDataFrame([("t1", "A", "AAA", "X")], "team_id string, team_name string, team_code string, confederation string")
    wh.materialize("teams", good)
    broken = good.withColumn("team_name", F.raise_error(F.lit("made-up failure for the test")))
    with pytest.raises(Exception):
        wh.replace("teams", broken)
    assert [tuple(r) for r in wh.scan("teams").collect()] == [("t1", "A", "AAA", "X")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_plan_without_nested_loops_or_python(spark, data_dir):
    from matchday.jobs.common import Delivered

    d = Delivered(spark, f"{data_dir}/sf0.001")
    for df in (
        marts.player_statistics(d.typed("players"), d.typed("goals")),
        marts.team_performance(d.typed("teams"), d.typed("matches")),
        marts.tournament_summary(d.typed("tournaments"), d.typed("matches")),
    ):
        plan = _plan(df)
        for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from matchday.jobs.common import Delivered

    d = Delivered(spark, f"{data_dir}/odd")
    outputs = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        perf = marts.team_performance(d.typed("teams"), d.typed("matches"))
        outputs.append(sorted(map(tuple, perf.collect()), key=repr))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert outputs[0] == outputs[1]


def test_clean_data_balances(spark, data_dir):
    from matchday.jobs.common import Delivered

    d = Delivered(spark, f"{data_dir}/sf0.001")
    clean = d.typed("matches").where(
        F.col("outcome").isin("home team win", "away team win", "draw")
        & (F.col("home_team_id") != F.col("away_team_id"))
        & F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull()
    )
    teams = clean.select(F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")).distinct().withColumn(
        "team_name", F.lit("x")).withColumn("confederation", F.lit("y"))
    totals = marts.team_performance(teams, clean).agg(
        F.sum("wins"), F.sum("losses"), F.sum("goals_scored"), F.sum("goals_conceded"), F.sum("goal_difference")
    ).first()
    assert totals[0] == totals[1] and totals[2] == totals[3] and totals[4] == 0


def test_retried_segment_and_retyped_column(spark, tmp_path):
    from pyspark.sql import types as T

    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = spark.createDataFrame([("t1", "A", "AAA", "X")], "team_id string, team_name string, team_code string, confederation string")
    wh.materialize("teams", rows.limit(0))
    # A half-written folder left by an earlier attempt is ignored, not deleted.
    leftover = tmp_path / "wh" / "teams" / "5f0c"
    leftover.mkdir(parents=True)
    (leftover / "part-0.parquet").write_bytes(b"not parquet, made up for the test")
    assert not wh.has_segment("teams", "batch-000000003")
    assert wh.append("teams", rows, segment="batch-000000003")
    assert wh.has_segment("teams", "batch-000000003")
    assert not wh.append("teams", rows, segment="batch-000000003")
    assert (leftover / "part-0.parquet").exists()
    assert wh.scan("teams").count() == 1
    wh.replace("capacities", spark.createDataFrame([("70",), ("8",)], "seats string"))
    retyped = wh.retype_column("capacities", "seats", T.IntegerType())
    assert retyped.schema["seats"].dataType == T.IntegerType()
    assert sorted(r.seats for r in retyped.collect()) == [8, 70]


def test_commits_follow_their_numbers(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.replace("numbers", spark.range(1))
    (tmp_path / "wh" / "_commits" / "000000001.json").rename(tmp_path / "wh" / "_commits" / "999999999.json")
    for size in (2, 3):
        assert wh.replace("numbers", spark.range(size)).count() == size
        assert wh.scan("numbers").count() == size


def test_files_are_bound_by_their_own_headers(spark, tmp_path):
    folder = tmp_path / "two orders"
    folder.mkdir()
    (folder / "a.csv").write_text("team_id;team_name;team_code;confederation_name\nT-1;Kelland;KEL;\n")
    (folder / "b.csv").write_text("team_name;team_code;confederation_name;team_id\r\nQuillon;QUI;North;T-2\r\n")
    assert sorted(map(tuple, read_delivery(spark, str(folder), "teams").collect())) == [("T-1", "Kelland", "KEL", ""), ("T-2", "Quillon", "QUI", "North")]
    (folder / "c.csv").write_text("team_id;team_name\nT-3;Tesse\n")
    with pytest.raises(ValueError, match="header"):
        read_delivery(spark, str(folder), "teams")


def test_appends_refuse_missing_keys_and_parents(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.create_tables()
    goal = "goal_id string, match_id string, player_id string, team_id string, minute int, match_period string, own_goal tinyint, penalty tinyint"
    for row in ((None, None, None, None), ("G-1", "M-unknown", None, None)):
        with pytest.raises(KeyViolation):
            wh.append("goals", spark.createDataFrame([(*row, 1, None, 0, 0)], goal), key="goal_id")
    wh.append("goals", spark.createDataFrame([("G-1", None, None, None, 1, None, 0, 0)], goal), key="goal_id")
    assert wh.scan("goals").count() == 1


def doubled(numbers):
    """The report of the next test."""
    return numbers.select((F.col("id") * 2).alias("twice"))


def test_views_follow_every_writer_in_every_session(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.materialize("numbers", spark.range(1))
    assert wh.register_view("numbers_view", "numbers", doubled, "twice DESC").count() == 1
    other = spark.newSession()
    assert other.table("numbers_view").count() == 1
    Warehouse(other, str(tmp_path / "wh")).replace("numbers", other.range(3))
    for session in (spark, other):
        assert [r.twice for r in session.table("numbers_view").collect()] == [4, 2, 0]
    with pytest.raises(ValueError):
        wh.register_view("numbers_view", "numbers", lambda numbers: numbers)
    # an application with a catalog of its own points its views at the newest rows itself
    spark.sql("DROP VIEW numbers_view")
    Warehouse(spark, str(tmp_path / "wh")).refresh_views()
    assert spark.table("numbers_view").count() == 3


def test_tables_of_one_change_turn_up_together(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.materialize("numbers", spark.range(1))
    with pytest.raises(RuntimeError), wh.change() as change:
        change.replace("numbers", spark.range(5))
        change.replace("others", spark.range(5))
        assert wh.scan("numbers").count() == 1
        raise RuntimeError("made-up failure for the test")
    assert wh.scan("numbers").count() == 1 and not wh.exists("others")
    with wh.change() as change:
        change.replace("numbers", spark.range(2))
        change.replace("others", spark.range(2))
        Warehouse(spark, wh.root).replace("more", spark.range(7))  # another writer takes the next number
    assert [df.count() for df in wh.scan_together("numbers", "others", "more")] == [2, 2, 7]


def test_only_touched_parts_are_rewritten(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with wh.change() as change:
        change.replace("numbers", spark.range(500), "id", part_key="id")
    before = set(wh.scan("numbers").inputFiles())
    part = spark.range(1).select(part_of("id")).first()[0]
    with wh.change() as change:
        change.replace("numbers", wh.scan("numbers", [part]).where("id <> 0"), "id", part_key="id", parts=[part])
    after = set(wh.scan("numbers").inputFiles())
    assert sorted(r.id for r in wh.scan("numbers").collect()) == list(range(1, 500))
    assert len(before - after) == len(after - before) == 1 and len(before & after) == len(before) - 1


def test_outdated_copies_go_and_small_files_merge(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for n in range(6):
        wh.append("numbers", spark.range(n, n + 1).coalesce(1))
    reader = wh.scan("numbers")
    assert wh.merge_files("numbers") and not wh.merge_files("numbers")
    assert wh.remove_outdated(3600) == 0 and reader.count() == 6
    assert len(wh.data_files("numbers")) == 7
    assert wh.remove_outdated(0) == 6 and wh.remove_outdated(0) == 0
    assert len(wh.data_files("numbers")) == 1 and sorted(r.id for r in wh.scan("numbers").collect()) == list(range(6))
    # folders that another process wrote are left alone
    from matchday.sources import warehouse

    wh.replace("numbers", spark.range(1).coalesce(1))
    warehouse._WRITTEN.clear()
    assert wh.remove_outdated(0) == 0 and len(wh.data_files("numbers")) == 2


def test_lines_with_missing_or_surplus_fields_are_set_aside(spark, tmp_path):
    from matchday.plans import loading

    folder = tmp_path / "edited"
    folder.mkdir()
    # made-up lines as a person might leave them
    (folder / "a.csv").write_text('team_id;team_name;team_code;confederation_name\nT-1;Kelland;KEL;\nT-2;Kel;land;KEL;North\n\nT-3;Tesse\nT-3;Tesse\nT-4;"Quo;QUO;North\nT-5;Odd;ELEVEN-LONG;North\n')
    (folder / "b.csv").write_text("team_name;team_code;confederation_name;team_id\r\nKelland;KEL;;T-1\r\nQuillon;QUI;North;T-6; \r\n")
    with pytest.raises(Exception, match="too_many_fields|too_few_fields"):
        read_delivery(spark, str(folder), "teams").collect()
    wh = Warehouse(spark, str(tmp_path / "wh"))
    stored = loading.load_table(wh, "teams", read_delivery(spark, str(folder), "teams", with_lines=True))
    assert sorted(map(tuple, stored.collect())) == [("T-1", "Kelland", "KEL", ""), ("T-4", '"Quo', "QUO", "North")]
    assert sorted((r.line, r.reason) for r in wh.scan_rejected("teams").collect()) == [
        ("Quillon;QUI;North;T-6; ", "too_many_fields"), ("T-2;Kel;land;KEL;North", "too_many_fields"), ("T-3;Tesse", "too_few_fields"), ("T-5;Odd;ELEVEN-LONG;North", "too_long")]
    quoted = _write('team_id;team_name;team_code;confederation_name\nT-7;"Kel;land ""K""";KEL;\nT-8;"a;b";c\n')
    rows = read_delivery(spark, quoted, "teams", quoted=True, with_lines=True).collect()
    assert [tuple(r) for r in rows] == [("T-7", 'Kel;land "K"', "KEL", None, 'T-7;"Kel;land ""K""";KEL;', None), (None, None, None, None, 'T-8;"a;b";c', "too_few_fields")]


def test_delimited_files_load_into_the_warehouse(spark, tmp_path):
    from matchday.plans import loading
    from matchday.sources.delimited import read_delivery

    wh = Warehouse(spark, str(tmp_path / "wh"))
    stored = loading.load_table(wh, "tournaments", read_delivery(spark, _write(TOURNAMENT_FILE), "tournaments"))
    assert sorted(r.tournament_id for r in stored.collect()) == ["E-1", "E-2"]
    stored = loading.load_table(wh, "stadiums", read_delivery(spark, _write(STADIUM_FILE), "stadiums"))
    assert [r.stadium_id for r in stored.collect()] == ["S-2"]
    assert sorted((r.table_name, r.row_key, r.reason) for r in loading.quarantined(wh).collect()) == [
        ("stadiums", "S-1", "bad_number"), ("tournaments", "E-3", "bad_number")]
    # Loading the same file again would repeat stored keys: it fails and writes nothing.
    with pytest.raises(KeyViolation):
        loading.load_table(wh, "stadiums", read_delivery(spark, _write(STADIUM_FILE), "stadiums"))
    assert wh.scan("stadiums").count() == 1


def test_a_cluster_needs_a_shared_folder():
    from types import SimpleNamespace

    from matchday.workspace import shared_dir

    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)


def test_foreign_keys_are_checked_without_moving_whole_rows(spark, capsys, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 1)
    goals = spark.createDataFrame([("G1", "M1", "P1"), ("G2", "M2", None), ("G3", None, "P2")], "goal_id string, match_id string, player_id string")
    goals = goals.selectExpr("*", "'T' AS team_id", "1 AS minute", "'' AS match_period", "0 AS own_goal", "0 AS penalty")
    parents = {"match_id": spark.createDataFrame([("M1",)], "match_id string"), "player_id": spark.createDataFrame([("P1",)], "player_id string")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # parents too large to broadcast
    try:
        flagged = conform(goals, "goals", parents).flagged
        flagged.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 0
    assert {r.goal_id: r.reject_column for r in flagged.collect()} == {"G1": None, "G2": "match_id", "G3": "player_id"}


def test_large_tables_get_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 10)
    assert rows.distinct_clustered(spark.range(95), "id").rdd.getNumPartitions() == 10
    assert rows.distinct_clustered(spark.range(5), "id").rdd.getNumPartitions() == 8
