"""The command-line entry."""

from __future__ import annotations

from tests.conftest import data_dir
from vitalake.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "blood_pressure_report" in listed and listed == job_names()


def test_runs_a_job_into_a_folder(spark, scratch_dir):
    out = f"{scratch_dir}/patients"
    assert main(["silver_patients", str(data_dir() / "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs_rows(spark)


def jobs_rows(spark):
    from vitalake.plans import jobs

    return jobs.silver_patients_job(spark, str(data_dir() / "sf0.001")).count()
