"""Time compression, minute keys and the time dimension."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitalake.functions.timeline import key_to_minute_start, rescale_time, time_key
from vitalake.operators.star import dim_time

# (input, rescaled, minute key): hand-computed with the exact integer formula.
CASES = [
    (datetime(2100, 7, 24, 23, 59, 59), datetime(2000, 7, 24, 23, 59, 59), 20000724235900000),
    (datetime(2100, 7, 25, 0, 0, 0), datetime(2000, 7, 25, 0, 0, 0), 20000725000000000),
    (datetime(2100, 7, 25, 0, 4, 47), datetime(2000, 7, 25, 0, 0, 59), 20000725000000000),
    (datetime(2100, 7, 25, 0, 4, 48), datetime(2000, 7, 25, 0, 1, 0), 20000725000100000),
    (datetime(2180, 7, 23, 12, 36, 0), datetime(2017, 3, 26, 1, 4, 5), 20170326010400000),
    (datetime(2217, 11, 7, 19, 24, 39), datetime(2025, 1, 1, 0, 0, 59), 20250101000000000),
    (datetime(2217, 11, 7, 19, 24, 40), datetime(2025, 1, 1, 0, 1, 0), 20250101000100000),
    (datetime(2220, 7, 26, 16, 0, 0), datetime(2025, 7, 26, 16, 0, 0), 20250726160000000),
]


def test_rescale_fixed_points(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES] + [(None,)], "t timestamp")
    out = df.select(rescale_time("t").alias("r"), time_key(rescale_time("t")).alias("k")).collect()
    assert [(r.r, r.k) for r in out[:-1]] == [(c[1], c[2]) for c in CASES]
    assert out[-1].r is None and out[-1].k is None


def test_rescale_date_counts_from_midnight(spark):
    df = spark.createDataFrame([(date(2180, 7, 23),)], "d date")
    row = df.select(rescale_time("d").alias("r")).first()
    assert row.r == datetime(2017, 3, 25, 22, 26, 33)


def test_fractional_seconds_are_dropped(spark):
    df = spark.createDataFrame([(datetime(2100, 7, 25, 0, 4, 47, 999999),)], "t timestamp")
    assert df.select(rescale_time("t").alias("r")).first().r == datetime(2000, 7, 25, 0, 0, 59)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=3_000_000_000, max_value=8_000_000_000), min_size=2, max_size=30))
def test_rescale_never_decreases(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "s long").select(F.timestamp_seconds("s").alias("t"))
    pairs = sorted((r.t, r.r) for r in df.select("t", rescale_time("t").alias("r")).collect())
    rescaled = [p[1] for p in pairs]
    assert rescaled == sorted(rescaled)


def test_key_round_trip(spark):
    df = spark.createDataFrame([(20250101000100000,), (20001231235900000,)], "k long")
    back = df.select(time_key(key_to_minute_start("k")).alias("k2"), "k").collect()
    assert all(r.k == r.k2 for r in back)


def test_dim_time_covers_range_inclusive(spark):
    dim = dim_time(spark, 20241231235800000, 20250101000100000)
    rows = dim.orderBy("timekey").collect()
    assert [r.timekey for r in rows] == [20241231235800000, 20241231235900000, 20250101000000000, 20250101000100000]
    assert rows[0].hour_minute == "23:58" and rows[-1].year == 2025 and rows[-1].day_of_month == 1


@pytest.mark.parametrize("bounds", [(None, None)])
def test_dim_time_empty(spark, bounds):
    assert dim_time(spark, *bounds).count() == 0


def test_custom_windows_with_a_large_ratio_stay_exact(spark):
    # one-second-finer target window: the reduced ratio is too large for long products
    old = ("2000-01-01 00:00:00", "2000-01-01 00:00:07")
    new = ("2000-01-01 00:00:00", "2100-01-01 00:00:01")
    df = spark.createDataFrame([(datetime(2000, 1, 1, 0, 0, 7),), (datetime(2000, 1, 1, 0, 0, 0),)], "t timestamp")
    got = [r.r for r in df.select(rescale_time("t", old, new).alias("r")).collect()]
    assert got == [datetime(2100, 1, 1, 0, 0, 1), datetime(2000, 1, 1, 0, 0, 0)]
