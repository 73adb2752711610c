"""Versioned tables, exact CSV and exact time arithmetic on small made-up rows."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from vitalake.functions.timeline import rescale_time
from vitalake.operators.cleaning import SilverRule
from vitalake.operators.profiling import split_column_profile
from vitalake.sources.files import csv_scan
from vitalake.sources.lake import Lake, export_csv, read_csv_export


def test_a_failed_rewrite_keeps_the_earlier_rows(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    lake.overwrite(spark.range(5), "gold", "numbers")
    failing = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("made to fail"))).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        lake.overwrite(failing, "gold", "numbers")
    assert lake.read("gold", "numbers").count() == 5
    lake.overwrite(spark.range(2), "gold", "numbers")
    assert lake.read("gold", "numbers").count() == 2


def test_a_partitioned_table_without_rows_can_be_read(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    empty = spark.createDataFrame([], "part int, value string")
    lake.overwrite(empty, "gold", "nothing", partition_by=["part"], sort_within=["value"])
    found = lake.read("gold", "nothing")
    assert found.count() == 0 and found.columns == empty.columns


def test_csv_exports_return_every_text_in_order(spark, scratch_dir):
    texts = [None, "", " padded ", 'say "x", now', "two\nlines", "back\\slash", '\\"', "a,b", "'"]
    rows = spark.createDataFrame(list(enumerate(texts)), "place int, text string").repartition(4)
    for single_file in (True, False):
        path = f"{scratch_dir}/{single_file}"
        export_csv(rows, path, ["place"], single_file)
        assert [tuple(r) for r in read_csv_export(spark, path, rows.schema).collect()] == list(enumerate(texts))


def test_standard_quoting_is_read(spark, scratch_dir):
    spark.createDataFrame([('id,text,last\n1,"say ""x"", now",b',)], "value string").coalesce(1).write.text(f"{scratch_dir}/csv")
    assert [tuple(r) for r in csv_scan(spark, f"{scratch_dir}/csv", None).collect()] == [(1, 'say "x", now', "b")]


def test_any_window_is_rescaled_exactly(spark):
    old, new = ("2000-01-01 00:00:00", "2100-01-01 00:00:07"), ("2000-01-01 00:00:00", "2099-12-31 23:59:59")
    start, one, two = (int(datetime.fromisoformat(t).replace(tzinfo=timezone.utc).timestamp()) for t in (old[0], old[1], new[1]))
    offsets = [-5, -1, 0, 1, 2, 394_466_400, 394_466_401, 3_155_760_000, 3_155_760_006]
    rows = spark.createDataFrame([(o,) for o in offsets], "o long").select(F.timestamp_seconds(F.lit(start) + F.col("o")).alias("t"))
    found = rows.select(F.unix_seconds(rescale_time("t", old, new)).alias("s")).collect()
    assert [r.s - start for r in found] == [o * (two - start) // (one - start) for o in offsets]


def test_values_just_below_a_range_edge_stay_in_their_range(spark):
    top = 3_786_825_600_000_001
    values = [0, top, *(top * k // 200 + d for k in (1, 7, 199) for d in (0, 1))]
    found = split_column_profile(spark, spark.createDataFrame([(v,) for v in values], "v long"), "v")
    expected: dict[int, int] = {}
    for v in values:
        bucket = min(200, 200 * v // top + 1)
        expected[bucket] = expected.get(bucket, 0) + 1
    assert {r.bucket: r.row_count for r in found.collect() if r.bucket and r.row_count} == expected


def test_defaults_replace_null_but_not_nan(spark):
    rule = SilverRule(table="bounds", required=(), dedup=False, defaults={"low": -1})
    rows = rule.apply(spark.createDataFrame([(None,), (float("nan"),), (2.0,)], "low double")).collect()
    assert [str(r.low) for r in rows] == ["-1.0", "nan", "2.0"]
