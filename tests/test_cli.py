"""The command-line runner lists and runs jobs."""

from plantel.__main__ import jobs, main


def test_catalogue_has_every_job_family():
    names = set(jobs())
    for name in ("enrich_player_metrics", "roster_player_rows", "fact_upsert", "value_players_forest",
                 "stream_salary_updates", "club_output_totals"):
        assert name in names


def test_run_writes_output(spark, sf0001, tmp_path):
    out = str(tmp_path / "o")
    assert main(["run", "squad_size_by_club_season", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_job", sf0001]) == 2
