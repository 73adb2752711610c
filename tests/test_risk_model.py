"""The risk model against a plain solver, and its quality measures against all pairs of rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitalake.operators.risk_model import fit_risk_model, load_model, prediction_quality
from vitalake.plans import jobs

FEATURES = ("a", "b", "same", "missing")
SCHEMA = "a double, b int, same double, missing double, y int"


def plain_risks(x: np.ndarray, y: np.ndarray, train: np.ndarray) -> np.ndarray:
    """Gradient descent on the same loss."""
    means = np.array([np.nanmean(c) if np.isfinite(c).any() else 0.0 for c in x[train].T])
    x = np.where(np.isnan(x), means, x)
    spread = x[train].std(axis=0)
    x = np.where(spread > 1e-12, (x - means) / np.where(spread > 1e-12, spread, 1), 0)
    b, w = 0.0, np.zeros(x.shape[1])
    for _ in range(60_000):
        error = 1 / (1 + np.exp(-(b + x[train] @ w))) - y[train]
        b, w = b - 0.5 * error.mean(), w - 0.5 * (x[train].T @ error / train.sum() + 0.01 * w)
    return 1 / (1 + np.exp(-(b + x @ w)))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    a, b = rng.normal(50, 9, 300), rng.integers(0, 4, 300)
    y = (rng.random(300) < 1 / (1 + np.exp(-(a - 50) / 5 - b + 2))).astype(int)
    return [(None if i % 9 == 0 else float(a[i]), int(b[i]), 0.1, None, int(y[i])) for i in range(300)]


def test_risks_agree_with_a_plain_solver(spark, rows):
    data = spark.createDataFrame(rows, SCHEMA)
    model = fit_risk_model(data, FEATURES, "y")
    assert load_model(model.save(spark), FEATURES) == model
    found = data.select(model.risk()).collect()
    x = np.array([[np.nan if v is None else v for v in row[:4]] for row in rows], float)
    assert np.allclose([r[0] for r in found], plain_risks(x, np.array([r[4] for r in rows]), np.ones(300, bool)), atol=1e-6)


def test_equal_or_missing_outcomes(spark, rows):
    data = spark.createDataFrame(rows, SCHEMA)
    for outcome in (0, 1):
        same = fit_risk_model(data.where(f"y = {outcome}"), FEATURES, "y")
        assert data.select(same.risk().alias("r")).distinct().collect() == [(float(outcome),)]
    nothing = fit_risk_model(data.limit(0), FEATURES, "y")
    assert data.select(nothing.risk().alias("r")).distinct().collect() == [(None,)]


def test_quality_equals_a_count_of_all_pairs(spark, rows):
    scored = [(round(((row[0] or 50) - 20) / 60, 3), row[4]) for row in rows] + [(0.5, None), (None, 1)]
    found = prediction_quality(spark.createDataFrame(scored, "risk double, y int"), "y").first()
    known = [(r, y) for r, y in scored if r is not None and y is not None]
    yes, no = ([r for r, y in known if y == value] for value in (1, 0))
    wins = np.mean([(a > b) + (a == b) / 2 for a in yes for b in no])
    loss = np.mean([-np.log(r if y else 1 - r) for r, y in known])
    assert found.rows == len(known) and np.allclose([found.ranking_quality, found.log_loss], [wins, loss])
    assert prediction_quality(spark.createDataFrame([], "risk double, y int"), "y").first().rows == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stay_is_scored(spark, folder):
    source = str(data_dir() / folder)
    found = jobs.icu_mortality_model_job(spark, source)
    features = jobs.icu_stay_features_job(spark, source).select("*", F.col("gender").alias("g")).collect()
    x = [[r.age, {"M": 1, "F": 0}.get(r.g), r.heart_rate, r.systolic, r.diastolic, r.mean_pressure, r.spo2, r.labs, r.abnormal_labs] for r in features]
    y = np.array([r.died or 0 for r in features])
    train = np.array([r.died is not None and r.subject_id % 5 != 0 for r in features])
    assert {r.stay_id: r.in_training for r in found.collect()} == {r.stay_id: t for r, t in zip(features, train.tolist(), strict=True)}
    if len(set(y[train])) == 2:
        expected = plain_risks(np.array([[np.nan if v is None else v for v in row] for row in x], float), y, train)
        risks = {r.stay_id: r.risk for r in found.collect()}
        assert np.allclose([risks[r.stay_id] for r in features], expected, atol=1e-6)
