"""Checked loads over a few rows made up for the test."""

import pytest

from matchday.plans import loading
from matchday.sources.warehouse import KeyViolation, Warehouse

STADIUM = "stadium_id string, stadium_name string, city_name string, country_name string, stadium_capacity string"


def test_only_accepted_rows_are_compared_with_stored_keys(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loading.load_table(wh, "stadiums", spark.createDataFrame([("S-1", "Dock's End", "Tesse", "Kelland", "900")], STADIUM))
    # the stored key comes again on a row that is rejected, beside a good new row
    later = [("S-1", "Dock's End", "Tesse", "Kelland", "many"), ("S-2", "Millpond", "Tesse", "Kelland", "800")]
    stored = loading.load_table(wh, "stadiums", spark.createDataFrame(later, STADIUM))
    assert sorted((r.stadium_id, r.stadium_capacity) for r in stored.collect()) == [("S-1", 900), ("S-2", 800)]
    assert [(r.row_key, r.reason) for r in wh_rejects(wh)] == [("S-1", "bad_number")]
    with pytest.raises(KeyViolation):
        loading.load_table(wh, "stadiums", spark.createDataFrame([("S-2", "Other", "Tesse", "Kelland", "1")], STADIUM))


def wh_rejects(wh):
    from matchday.sources.conform import rejects_view

    return rejects_view("stadiums", wh.scan_rejected("stadiums")).collect()


GOAL = "goal_id string, match_id string, player_id string, team_id string, minute int, match_period string, own_goal tinyint, penalty tinyint"


def _deliveries(spark):
    """One match between two teams, and a few goals."""
    def rows(values, names):
        return spark.createDataFrame(values, ", ".join(f"{n} string" for n in names.split()))

    return {
        "tournaments": rows([("E-1", "2031", "Norvalia", "", "2", "1", "1", "0", "0", "0")], "tournament_id year host_country winner count_teams group_stage final_round round_of_16 quarter_finals semi_finals"),
        "teams": rows([("a", "Kelland", "KEL", "North"), ("b", "Quillon", "QUI", "North")], "team_id team_name team_code confederation_name"),
        "stadiums": spark.createDataFrame([("S-1", "Dock's End", "Tesse", "Kelland", "900")], STADIUM),
        "players": rows([("P-1", "Arn", "Io")], "player_id family_name given_name").selectExpr("*", *[f"0Y {c}" for c in ("goal_keeper", "defender", "midfielder", "forward")], "1 count_tournaments"),
        "matches": rows([(f"M-{n}", "S-1", "a", "b", "E-1", "final", "draw") for n in (1, 2, 3)], "match_id stadium_id home_team_id away_team_id tournament_id stage outcome").selectExpr("*", "date'2031-05-01' match_date", "1 home_team_score", "1 away_team_score"),
        "goals": spark.createDataFrame([
            ("G-1", "M-1", "P-1", "a", 5, None, 0, 0), ("G-1", "M-1", "P-1", "a", 5, None, 0, 0), ("G-2", "M-1", None, None, 9, None, 0, 0),
            ("G-3", "M-2", "P-1", "b", 5, None, 0, 0), ("G-4", "M-2", "P-9", "b", 7, None, 0, 0),
            ("G-5", "M-9", "P-1", "a", 5, None, 0, 0), ("G-6", None, "P-1", "a", 5, None, 0, 0),
            (None, "M-3", "P-1", "a", 5, None, 0, 0)], GOAL),
    }


def test_goals_of_a_match_are_stored_together_or_not_at_all(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    deliveries = _deliveries(spark)
    loading.load_all(wh, deliveries, upto="matches")
    got = sorted(map(tuple, loading.insert_match_goals(wh, deliveries["goals"]).collect()))
    assert got == [("M-1", 2, 0, True), ("M-2", 2, 1, False), ("M-3", 1, 1, False), ("M-9", 1, 1, False)]
    assert sorted(r.goal_id for r in wh.scan("goals").collect()) == ["G-1", "G-2"]
    # a later insert that repeats a stored key changes neither goals nor outcomes
    with pytest.raises(KeyViolation):
        loading.insert_match_goals(wh, deliveries["goals"].where("match_id = 'M-1'"))
    assert sorted(map(tuple, wh.scan("match_goal_inserts").collect())) == got and wh.scan("goals").count() == 2


def test_a_load_that_stopped_can_be_finished(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    deliveries = _deliveries(spark)
    loading.load_all(wh, deliveries, upto="stadiums")
    loading.load_all(wh, deliveries)
    assert wh.scan("matches").count() == 3 and wh.scan("teams").count() == 2
    with pytest.raises(KeyViolation):
        loading.load_all(wh, deliveries)
    with pytest.raises(KeyViolation):
        loading.load_all(wh, deliveries, name="again")
    assert wh.scan("teams").count() == 2


def _flagged(spark, rows):
    from matchday.sources.conform import conform

    return conform(rows, "goals").flagged


def test_rows_with_a_key_of_their_own_stay_in_their_task(spark):
    from pyspark.sql import functions as F

    # goals made up for the test, in four partitions; one of them comes twice and one key has two rows
    number = F.col("id").cast("string")
    goals = spark.range(0, 400, 1, 4).selectExpr("id", "spark_partition_id() AS minute").select(
        F.when(F.col("id").isin(7, 307), "G-7").when(F.col("id") == 399, "G-5").otherwise(F.concat(F.lit("G-"), number)).alias("goal_id"),
        F.lit("M-1").alias("match_id"), F.lit("P-1").alias("player_id"), F.lit("a").alias("team_id"), "minute",
        F.lit(None).cast("string").alias("match_period"), F.lit(0).cast("byte").alias("own_goal"), F.lit(0).cast("byte").alias("penalty"),
    )
    goals = goals.unionByName(goals.where("goal_id = 'G-9'"))
    found = _flagged(spark, goals).select("goal_id", "minute", "reason", F.spark_partition_id().alias("task")).collect()
    assert len(found) == 400
    assert sorted((r.goal_id, r.minute) for r in found if r.reason == "conflicting_key") == [("G-5", 0), ("G-5", 3), ("G-7", 0), ("G-7", 3)]
    alone = [r for r in found if r.goal_id not in ("G-5", "G-7", "G-9")]
    assert len(alone) == 395 and all(r.task == r.minute for r in alone)


def test_many_repeated_keys_give_the_same_outcome(spark, monkeypatch):
    from matchday.sources import conform

    goals = _deliveries(spark)["goals"]
    expected = sorted(map(tuple, _flagged(spark, goals).collect()), key=repr)
    monkeypatch.setattr(conform, "MAX_BROADCAST_KEYS", 0)
    assert sorted(map(tuple, _flagged(spark, goals).collect()), key=repr) == expected and len(expected) == 7


def test_split_writes_leave_the_session_as_it_was(spark, tmp_path):
    from matchday.sources import warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    before = spark.conf.get(warehouse._OPEN_FILES, None)
    rows = spark.range(0, 1000, 1, 1).selectExpr("999 - id AS id", "IF(id % 2 = 0, 'accepted', 'rejected') AS status")
    with wh.change() as change:
        folders = change.append("numbers", rows, split=True)
    assert [len(folders[part]) for part in ("accepted", "rejected", "withdrawn")] == [1, 1, 0]
    assert wh.scan("numbers").count() == 500 and spark.conf.get(warehouse._OPEN_FILES, None) == before
