"""The command line: list the jobs, run one to Parquet, refuse an unknown one."""

import pytest

from temblor.__main__ import job_table, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert set(job_table()) >= {"hourly_chart", "window_plan", "dashboard_refresh"}
    for name in job_table():
        assert name in out


def test_runs_a_job_to_parquet(spark, sf001, scratch):
    assert main(["run", "hourly_chart", sf001, "--out", f"{scratch}/chart"]) == 0
    rows = spark.read.parquet(f"{scratch}/chart").collect()
    assert sorted(r.hour for r in rows) == list(range(24))


def test_refuses_an_unknown_job(sf001):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", sf001])


def test_shows_a_job_without_an_output(sf001, capsys):
    assert main(["run", "table_freshness", sf001, "--show", "1"]) == 0
    out = capsys.readouterr().out
    assert "latest_generated" in out and "has_rows" in out
