"""Erasing patients: no table and no replaced copy holds them afterwards."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from vitalake.plans.erasure import PATIENT_TABLES, _Patients, erase_patients
from vitalake.plans.refresh import refresh_star
from vitalake.sources.lake import Lake, Version

NOW = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_erased_patients_are_nowhere_in_the_lake(spark, scratch_dir):
    raw = {t: spark.read.parquet(f"{data_dir()}/odd/{t}.parquet") for t in ("patients", "icustays", "d_items", "chartevents", "admissions")}
    lake = Lake(spark, scratch_dir)
    lake.overwrite(raw.pop("admissions"), "bronze", "admissions")
    stay = raw["icustays"].where("stay_id IS NOT NULL AND hadm_id IS NOT NULL").orderBy("stay_id").first()
    # made-up readings without a patient: two belong to the stay, one to nobody known
    nameless = raw["chartevents"].limit(3).withColumn("subject_id", F.lit(None).cast("long")).collect()
    keys = [(stay.stay_id, None), (None, stay.hadm_id), (-1, -1)]
    rows = [tuple(dict(row.asDict(), stay_id=s, hadm_id=h).values()) for row, (s, h) in zip(nameless, keys, strict=True)]
    raw["chartevents"] = raw["chartevents"].unionByName(spark.createDataFrame(rows, raw["chartevents"].schema))
    refresh_star(lake, raw, NOW)
    stored = {table: lake.version(*table[1:]) for table in PATIENT_TABLES if lake.newest(*table[1:])}
    assert {r.rows_removed for r in erase_patients(lake, [-5]).collect()} == {0}
    assert all(lake.version(*table[1:]) == version for table, version in stored.items())

    report = {r.table_name: r for r in erase_patients(lake, [stay.subject_id]).collect()}
    assert set(report) == {table[0] for table in stored} and report["bronze.icustays"].rows_removed >= 1
    for (shown, layer, name), version in stored.items():
        kept = lake.read(layer, name)
        old = {p.path for p in version.pieces} - {p.path for p in lake.version(layer, name).pieces}
        assert not any(Path(path.removeprefix("file:")).exists() for path in old)
        assert kept.count() == report[shown].rows_left
        if "subject_id" in kept.columns:
            assert kept.where(F.col("subject_id") == stay.subject_id).isEmpty()
        if "stay_id" in kept.columns:
            assert kept.where(F.col("stay_id") == stay.stay_id).isEmpty()
    events = lake.read("bronze", "chartevents").where("subject_id IS NULL")
    assert events.where("stay_id = -1").count() == 1 and events.where(F.col("hadm_id") == stay.hadm_id).isEmpty()
    assert {r.rows_removed for r in erase_patients(lake, [stay.subject_id]).collect()} == {0}

    # the source has dropped the patient too: the next load ends where a load of that source alone would
    rest = {name: t.where(~F.col("subject_id").eqNullSafe(stay.subject_id)) if "subject_id" in t.columns else t for name, t in raw.items()}
    silver = spark_rows(lake.read("silver", "chartevents"))
    refresh_star(lake, {name: rest[name] for name in ("patients", "icustays", "d_items")}, NOW)
    assert spark_rows(lake.read("silver", "chartevents")) == silver


def test_the_rows_that_stay_come_from_one_read_of_the_table(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    for name in ("admissions", "icustays", "chartevents"):
        lake.overwrite(spark.read.parquet(f"{data_dir()}/odd/{name}.parquet"), "bronze", name)
    rest = _Patients(lake, [1]).others(lake.read("bronze", "chartevents"))
    plan = rest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 + 3  # the table; stays for their ids, and stays and admissions for admission ids


def test_every_table_is_read_once_to_find_the_patients(spark, scratch_dir, monkeypatch):
    lake = Lake(spark, scratch_dir)
    ids = "subject_id long, hadm_id long, stay_id long"
    lake.overwrite(spark.createDataFrame([(1, 10), (1, 10), (2, 20)], "subject_id long, hadm_id long"), "bronze", "admissions")
    lake.overwrite(spark.createDataFrame([(1, None, 100), (2, 20, 200), (None, 10, None)], ids), "bronze", "icustays")
    # repeated rows, rows known by their admission and stay at once, and rows that name another patient
    events = [(1, 10, 100), (1, 10, 100), (None, 10, 100), (None, None, 100), (2, 10, 100), (None, None, None), (None, None, None)]
    lake.overwrite(spark.createDataFrame(events, ids), "bronze", "chartevents")
    lake.overwrite(spark.createDataFrame([(100,), (200,), (None,)], "stay_id long"), "gold", "dim_icu_stay")
    lake.commit("silver", "patients", Version(spark.createDataFrame([], ids).schema, ()))
    read = []
    plain = Lake.read_pieces
    monkeypatch.setattr(Lake, "read_pieces", lambda self, schema, pieces: read.extend(p.path for p in pieces) or plain(self, schema, pieces))

    def erased(subject):
        read.clear()
        return {r.table_name: (r.rows_removed, r.rows_left) for r in erase_patients(lake, [subject]).collect()}

    assert set(erased(-5).values()) == {(0, 0), (0, 3), (0, 7)}
    assert read.count(lake.path("bronze", "chartevents")) == read.count(lake.path("gold", "dim_icu_stay")) == 1
    assert erased(1) == {
        "bronze.admissions": (2, 1),
        "bronze.icustays": (2, 1),
        "bronze.chartevents": (4, 3),
        "gold.dim_icu_stay": (1, 2),
        "silver.patients": (0, 0),
    }
    assert spark_rows(lake.read("bronze", "chartevents")) == spark_rows(spark.createDataFrame(events[4:], ids))
