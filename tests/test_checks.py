import pytest

from matchday.jobs import checks as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.table_row_counts, jobs.TABLE_ROW_COUNTS_SQL),
    (jobs.primary_key_violations, jobs.PRIMARY_KEY_VIOLATIONS_SQL),
    (jobs.foreign_key_violations, jobs.FOREIGN_KEY_VIOLATIONS_SQL),
    (jobs.goals_missing_keys, jobs.GOALS_MISSING_KEYS_SQL),
    (jobs.matches_missing_keys, jobs.MATCHES_MISSING_KEYS_SQL),
    (jobs.self_matches, jobs.SELF_MATCHES_SQL),
    (jobs.outcome_score_mismatches, jobs.OUTCOME_SCORE_MISMATCHES_SQL),
    (jobs.score_goal_reconciliation, jobs.SCORE_GOAL_RECONCILIATION_SQL),
    (jobs.winner_not_a_team, jobs.WINNER_NOT_A_TEAM_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_reference(spark, data_dir, scale, job, sql):
    source = f"{data_dir}/{scale}"
    assert_same(job(spark, source), duck(source), sql)


def test_planted_faults_are_found(spark, data_dir):
    """Repeated and orphan keys appear once the tables are made to hold them."""
    from pyspark.sql import functions as F

    from matchday.plans import quality
    from matchday.sources.tables import read_table

    source = f"{data_dir}/sf0.001"
    tables = {n: read_table(spark, source, n) for n in ("tournaments", "teams", "stadiums", "players", "matches", "goals")}
    tables["teams"] = tables["teams"].where(F.col("team_id") != "T-042")
    fk = quality.foreign_key_violations(tables)
    assert fk.where((F.col("missing_key") == "T-042") & (F.col("column_name") == "team_id")).count() > 0
    pk = quality.primary_key_violations(tables)
    assert pk.where(F.col("table_name") == "goals").count() > 0
