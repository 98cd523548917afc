from matchday.jobs import reports as jobs

def test_win_rate_order(spark, data_dir):
    rows = jobs.team_win_rate(spark, f"{data_dir}/odd").collect()
    keys = [((r.tournament_id is not None), r.tournament_id or "", -float(r.win_percentage)) for r in rows]
    assert keys == sorted(keys)


def test_overview_order_and_labels(spark, data_dir):
    rows = jobs.tournament_overview(spark, f"{data_dir}/odd").collect()
    years = [(r.year is not None, r.year or 0) for r in rows]
    assert years == sorted(years)
    assert all(r.total_matches != "Data Missing" for r in rows)
    assert any(r.total_goals == "Data Missing" for r in rows)


def test_reports_are_views(spark, data_dir):
    jobs.top_scorers(spark, f"{data_dir}/sf0.001")
    assert spark.table("top_scorers").count() == 10
