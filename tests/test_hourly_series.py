"""Hourly vital signs against SQL, and the warnings against a plain solver."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import difference, duck, spark_rows, sql_rows
from tests.conftest import data_dir
from tests.test_risk_model import plain_risks
from vitalake.operators.hourly_series import stay_hours
from vitalake.operators.stay_features import VITAL_NAMES
from vitalake.plans import jobs
from vitalake.plans.oracles import STAY_HOURS_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_series_matches_sql(spark, folder):
    source = data_dir() / folder
    tables = [spark.read.parquet(f"{source}/{name}.parquet") for name in ("icustays", "chartevents")]
    got, want = spark_rows(stay_hours(*tables)), sql_rows(duck(source), STAY_HOURS_SQL)
    assert got == want, difference(got, want)


def test_warnings_agree_with_a_plain_solver(spark, scratch_dir):
    source = str(data_dir() / "sf0.001")
    spark.conf.set("vitalake.lake.root", scratch_dir)
    try:
        rows = jobs.low_pressure_warning_job(spark, source).orderBy("stay_id", "hour").collect()
    finally:
        spark.conf.unset("vitalake.lake.root")
    assert all(r.in_training == (r.low_next is not None and r.subject_id % 5 != 0) for r in rows)
    x = np.array([[np.nan if r[name] is None else r[name] for name in VITAL_NAMES] for r in rows], float)
    y, train = np.array([r.low_next or 0 for r in rows], float), np.array([r.in_training for r in rows])
    assert np.allclose([r.risk for r in rows], plain_risks(x, y, train), atol=1e-6)
    again = jobs.stored_low_pressure_warning_job(spark, source, scratch_dir).orderBy("stay_id", "hour").collect()
    assert np.allclose([r.risk for r in again], [r.risk for r in rows])
