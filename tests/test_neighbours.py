"""The nearest earlier and later values, against a plain loop."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from vitalake.operators.neighbours import with_nearest


def test_nearest_values_equal_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, "a", "b"]), at, rng.choice([None, 1, 2])) for at in rng.sample(range(100), 60)]
    data = spark.createDataFrame(rows, "name string, at int, value int")
    value = F.col("value")
    # slices of ten, so that some hold no value and many neighbours lie in another slice
    found = with_nearest(data, ["name"], F.floor(F.col("at") / 10), "at", earlier={"before": value}, later={"after": value})
    expected = set()
    for name, at, own in rows:
        known = sorted((other, v) for n, other, v in rows if n == name and v is not None)
        before, after = [v for other, v in known if other < at], [v for other, v in known if other > at]
        expected.add((name, at, own, before[-1] if before else None, after[0] if after else None))
    assert {tuple(r) for r in found.collect()} == expected
