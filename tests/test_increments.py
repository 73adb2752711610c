"""Loads after the first: they end where a full load ends and write only what changed."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import difference, spark_rows
from tests.conftest import data_dir
from vitalake.operators import cleaning, star
from vitalake.plans.refresh import FACT, refresh_star, stays_with_readings
from vitalake.sources.increments import append_new_rows, derive, merge_changed_keys
from vitalake.sources.lake import Lake

NOW = datetime(2026, 1, 1, tzinfo=timezone.utc)


def pieces(lake, layer, name):
    return {p.path for p in lake.version(layer, name).pieces}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_two_loads_end_where_a_full_load_ends(spark, scratch_dir, folder):
    raw = {t: spark.read.parquet(f"{data_dir()}/{folder}/{t}.parquet") for t in ("patients", "icustays", "d_items", "chartevents")}
    first = {
        "patients": raw["patients"].where("subject_id % 3 <> 0").withColumn("anchor_age", F.lit(5)),
        "icustays": raw["icustays"].where("stay_id % 5 <> 4").withColumn("outtime", F.expr("IF(stay_id % 5 = 1, NULL, outtime)")),
        "d_items": raw["d_items"].unionByName(raw["d_items"].limit(1).withColumn("itemid", F.lit(1).cast("long"))),
        "chartevents": raw["chartevents"].where("storetime IS NULL OR storetime < TIMESTAMP '2180-01-01'"),
    }
    lake = Lake(spark, scratch_dir)
    refresh_star(lake, first, NOW)
    refresh_star(lake, raw, NOW)
    silver = {name: cleaning.SILVER_RULES[name].apply(table) for name, table in raw.items()}
    full = {
        ("gold", "dim_patient"): star.dim_patient(silver["patients"]),
        ("gold", "dim_icu_stay"): star.dim_icu_stay(silver["icustays"]),
        ("gold", "dim_event_type"): star.dim_event_type(silver["d_items"]),
        ("gold", FACT): star.vital_readings(silver["chartevents"]),
        **{("silver", name): table for name, table in silver.items()},
        **{("bronze", name): table for name, table in raw.items()},
    }
    for (layer, name), expected in full.items():
        found, wanted = spark_rows(lake.read(layer, name).select(*expected.columns)), spark_rows(expected)
        assert found == wanted, f"{layer}.{name}: {difference(found, wanted)}"
    fact = lake.read("gold", FACT)
    assert fact.select("ID").distinct().count() == fact.count()
    assert stays_with_readings(lake).agg(F.sum("readings")).first()[0] <= fact.count()

    versions = {table: lake.version(*table) for table in full}
    assert set(refresh_star(lake, raw, NOW).values()) == {0}
    assert versions == {table: lake.version(*table) for table in full}


def test_one_changed_key_rewrites_one_part(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    rows = spark.range(200).selectExpr("id", "id * 2 AS value").unionByName(spark.createDataFrame([(None, 1), (None, 1), (3, 6)], "id long, value long"))
    merge_changed_keys(lake, rows, "bronze", "t", "id", lambda df: df.withColumn("stamp", F.lit("old")), 16)
    derive(lake, ("bronze", "t"), ("silver", "t"), lambda df, mark: df.where("id <> 9"), "id", 16)
    before = {layer: pieces(lake, layer, "t") for layer in ("bronze", "silver")}
    changed = rows.withColumn("value", F.expr("IF(id = 7, NULL, value)"))
    assert len(merge_changed_keys(lake, changed, "bronze", "t", "id", lambda df: df.withColumn("stamp", F.lit("new")), 16)) == 1
    assert derive(lake, ("bronze", "t"), ("silver", "t"), lambda df, mark: df.where("id <> 9"), "id", 16) == 1
    for layer, old in before.items():
        assert len(pieces(lake, layer, "t") - old) == 1
    assert spark_rows(lake.read("bronze", "t").drop("stamp")) == spark_rows(changed)
    assert [r.id for r in lake.read("bronze", "t").where("stamp = 'new'").collect()] == [7]
    assert merge_changed_keys(lake, changed.where("id > 100"), "bronze", "t", "id", lambda df: df.withColumn("stamp", F.lit("new")), 16)
    assert lake.read("bronze", "t").count() == 99


def test_repeats_at_the_mark_and_undated_rows_are_added_once(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)

    def load(*rows):
        return append_new_rows(lake, spark.createDataFrame(list(rows), "at int, value string"), "bronze", "t", "at", lambda df: df)

    assert load((None, "a")) and load((None, "a"), (1, "x"), (2, "y"))
    assert not load((None, "a"), (1, "x"), (2, "y"))
    assert load((None, "a"), (None, "a"), (1, "x"), (2, "y"), (2, "y"), (2, "z"))
    expected = [(None, "a"), (None, "a"), (1, "x"), (2, "y"), (2, "y"), (2, "z")]
    assert spark_rows(lake.read("bronze", "t")) == spark_rows(spark.createDataFrame(expected, "at int, value string"))


def test_rows_after_the_mark_are_added_without_a_comparison(spark, scratch_dir):
    lake, plans = Lake(spark, scratch_dir), []

    def load(*rows):
        def stamp(new):
            plans.append(new._jdf.queryExecution().optimizedPlan().toString())
            return new

        return append_new_rows(lake, spark.createDataFrame(list(rows), "at int, value string"), "bronze", "t", "at", stamp)

    first = [(None, "a"), (1, None), (2, "y"), (2, "y")]
    second = [*first, (None, "a"), (2, None), (3, "z"), (3, "z"), (4, None)]
    assert load(*first) and load(*second)
    assert plans[-1].startswith("Union") and plans[-1].count("replicaterows") == 1
    assert spark_rows(lake.read("bronze", "t")) == spark_rows(spark.createDataFrame(second, "at int, value string"))
    folders = set(Path(scratch_dir, "bronze", "t").iterdir())
    assert not load(*second) and not load()
    assert set(Path(scratch_dir, "bronze", "t").iterdir()) == folders


def test_the_mark_is_the_same_moment_in_every_time_zone(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    # the second of two hours that New York calls 01:00 to 02:00 that night
    rows = spark.range(2).selectExpr("timestamp_seconds(1793514600 + id) + INTERVAL '0.000123' SECOND AS at", "id")
    try:
        for zone, new in (("America/New_York", True), ("America/New_York", False), ("UTC", False), ("Asia/Tokyo", False)):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert append_new_rows(lake, rows, "bronze", "t", "at", lambda df: df) == new
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_lake_removes_what_it_replaced_itself(spark, scratch_dir):
    kept, removed = Lake(spark, scratch_dir), Lake(spark, scratch_dir, keep_replaced=0)
    first = {kept.overwrite(spark.range(3), "gold", "t")}
    removed.overwrite(spark.range(4), "gold", "t")
    removed.overwrite(spark.range(5), "gold", "t")
    left = {r.path for r in kept.replaced_pieces("gold", "t").collect()}
    assert len(left) == 2 and removed.read("gold", "t").count() == 5
    assert [Path(path.removeprefix("file:")).exists() for path in sorted(left, key=lambda path: path in first)] == [False, True]
