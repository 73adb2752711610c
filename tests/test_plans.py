"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.conftest import data_dir
from vitalake.plans import jobs, reports
from vitalake.plans.jobs import Workspace


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()



@pytest.fixture(scope="module")
def ws(spark):
    return Workspace(spark, str(data_dir() / "sf0.001"))


def scan_details(text: str) -> list[str]:
    """The detail blocks of the Parquet scans in a formatted plan."""
    return [b for b in text.split("\n\n") if re.match(r"\(\d+\) Scan parquet", b.strip())]


def test_report_filters_reach_the_scans(ws):
    scans = scan_details(plan_text(reports.blood_pressure_report(ws.star())))
    chart = [s for s in scans if "charttime" in s]
    assert chart and all("EqualTo(subject_id,19999001)" in s and "EqualTo(stay_id,39999001)" in s for s in chart)
    patients = [s for s in scans if "anchor_age" in s]
    assert patients and "EqualTo(subject_id,19999001)" in patients[0]


def test_fact_rows_never_pass_one_partition(ws, spark):
    df = ws.fact()
    text = plan_text(df)
    # a single-partition exchange may only carry one row per range of keys
    single = [b for b in text.split("\n\n") if "SinglePartition" in b]
    assert single, "the offsets of key ranges are one running sum"
    for block in single:
        assert re.search(r"Input \[\d+\]: \[_nb_range#\d+, _nb_count#\d+L\]", block), block


def test_scans_read_only_needed_columns(ws):
    chart = scan_details(plan_text(reports.duplicate_minute_keys(ws.readings())))[0]
    schema = re.search(r"ReadSchema: struct<([^>]*)>", chart).group(1)
    assert "caregiver_id" not in schema and "storetime" not in schema


def test_month_partitions_are_pruned(spark, scratch_dir):
    from vitalake.operators.star import dim_time
    from vitalake.sources.lake import Lake

    lake = Lake(spark, scratch_dir)
    dim = dim_time(spark, 20151030000000000, 20151202000000000)
    lake.overwrite(dim, "gold", "dim_time", partition_by=["year", "month"], sort_within=["timekey"], clustered=True)
    november = lake.read("gold", "dim_time").where("year = 2015 AND month = 11")
    scan = scan_details(plan_text(november))[0]
    assert "PartitionFilters: [isnotnull(year" in scan and "(month#" in scan
    assert november.count() == 30 * 24 * 60


def test_report_prunes_stored_time_months(spark, scratch_dir):
    from vitalake.operators.star import dim_time
    from vitalake.sources.lake import Lake

    # a made-up star with a stored, month-partitioned time dimension
    lake = Lake(spark, scratch_dir)
    lake.overwrite(dim_time(spark, 20150901000000000, 20151231235900000), "gold", "dim_time",
                   partition_by=["year", "month"], sort_within=["timekey"], clustered=True)
    fact = spark.createDataFrame(
        [(1, 10, 220050, 20151113090500000, 110.0, "mmHg"), (1, 10, 220051, 20151113090500000, 60.0, "mmHg"),
         (1, 10, 220052, None, 80.0, "mmHg"), (2, 20, 220050, 20151001000000000, 120.0, "mmHg")],
        "subject_id long, stay_id long, itemid long, timekey long, value_of_measurements double, "
        "unit_of_measurements string")
    patients = spark.createDataFrame([(1, "F", 70), (2, "M", 60)], "subject_id long, gender string, age int")
    stays = spark.createDataFrame([(10, "MICU", None, None), (20, "SICU", None, None)],
                                  "stay_id long, ICU_room_name string, intime timestamp, outtime timestamp")
    events = spark.createDataFrame([(220050, "systolic", -1.0, -1.0), (220051, "diastolic", -1.0, -1.0)],
                                   "itemid long, vital_sign_type string, lownormalvalue double, highnormalvalue double")
    stored = reports.Star(fact, patients, stays, events, lake.read("gold", "dim_time"))
    derived = reports.Star(fact, patients, stays, events)
    for name, table in (("dim_patient", patients), ("dim_icu_stay", stays), ("dim_event_type", events), ("fact_icu_vital_sign_event", fact)):
        lake.overwrite(table, "gold", name)
    report = jobs.stored_blood_pressure_report_job(spark, scratch_dir, subject=1, stay=10)
    assert report.collect() == reports.blood_pressure_report(stored, subject=1, stay=10).collect()
    assert report.collect() == reports.blood_pressure_report(derived, subject=1, stay=10).collect()
    assert [r.bp_type for r in report.collect()] == ["systolic", "diastolic"]
    time_scans = [s for s in scan_details(plan_text(report)) if "full_datetime" in s]
    assert any("* 100) + month" in s and "201511" in s.split("PartitionFilters")[1] for s in time_scans)
    assert jobs.stored_blood_pressure_report_job(spark, scratch_dir, subject=3, stay=10).collect() == []


def test_numbering_shuffles_the_rows_once_without_broadcasts(spark):
    from vitalake.operators.numbering import dense_ids_by_key

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(1000).selectExpr("IF(id % 5 = 0, NULL, id % 5) AS k", "id AS reading")
        numbered = dense_ids_by_key(rows, "k")
        blocks = [b for b in plan_text(numbered).split("\n\n") if ") Exchange" in b]
        assert sum("reading#" in b for b in blocks) == 1
        assert sorted(r.ID for r in numbered.collect()) == list(range(1, 1001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_triplets_shuffle_the_readings_twice_without_broadcasts(spark, scratch_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        columns = "subject_id long, stay_id long, itemid long, timekey long, value_of_measurements double, unit_of_measurements string"
        spark.createDataFrame([(1, 1, 220050, 201511130905 * 100_000, 1.0, "mmHg")], columns).write.parquet(f"{scratch_dir}/fact")
        aligned = reports.align_pressure_triplets(spark.read.parquet(f"{scratch_dir}/fact"))
        blocks = [b for b in plan_text(aligned).split("\n\n") if ") Exchange" in b]
        assert sum("value_of_measurements#" in b for b in blocks) == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_star_integrity_reads_the_fact_once(spark, scratch_dir):
    from vitalake.operators.quality import star_integrity

    spark.createDataFrame([(1, 10), (1, None), (3, 20), (None, 20)], "p long, s long").write.parquet(f"{scratch_dir}/fact")
    fact = spark.read.parquet(f"{scratch_dir}/fact")
    patients = spark.createDataFrame([(1,), (1,), (2,), (None,)], "p long")
    none = spark.createDataFrame([], "s long")
    found = star_integrity(fact, [("patient", "p", patients), ("stay", "s", none)])
    assert sorted(map(tuple, found.collect())) == [("patient", "p", 4, 1, 1, 1, 1), ("stay", "s", 0, 0, 0, 3, 1)]
    assert len(scan_details(plan_text(found))) == 1
    empty = star_integrity(fact.limit(0), [("stay", "s", none)]).collect()
    assert [tuple(r) for r in empty] == [("stay", "s", 0, 0, 0, 0, 0)]
