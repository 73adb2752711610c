"""Jobs whose result SQL cannot state exactly: checked by properties, brute force or round trips."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import duck, rows_of, spark_rows, sql_rows
from tests.conftest import data_dir
from vitalake.plans import jobs, oracles, reports
from vitalake.sources.lake import read_csv_export

FOLDERS = ["sf0.001", "odd"]

FACT_SQL = f"WITH {oracles.STAR_CTES}\nSELECT subject_id, stay_id, itemid, timekey, value_of_measurements, unit_of_measurements FROM fact"


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_ids_dense_by_subject(spark, folder):
    source = data_dir() / folder
    fact = jobs.fact_vital_signs_job(spark, str(source))
    rows = fact.collect()
    assert sorted(r.ID for r in rows) == list(range(1, len(rows) + 1))
    by_id = sorted(rows, key=lambda r: r.ID)
    assert [r.subject_id for r in by_id] == sorted(r.subject_id for r in by_id)
    rest = spark_rows(fact.drop("ID"))
    assert rest == sql_rows(duck(source), FACT_SQL)


def test_stay_readings_are_the_fact_rows_of_the_stay(spark):
    source = str(data_dir() / "odd")
    readings = jobs.stay_readings_job(spark, source).collect()
    fact = jobs.fact_vital_signs_job(spark, source)
    expected = fact.where(
        (F.col("subject_id") == 19999001) & (F.col("stay_id") == 39999001) & F.col("itemid").isin(220050, 220051, 220052)
    )
    assert Counter(tuple(r)[1:7] for r in readings) == Counter(tuple(r)[1:7] for r in expected.collect())
    assert all(r.vital_sign_type is not None for r in readings)


def test_surrogate_keys(spark):
    source = str(data_dir() / "odd")
    keyed = jobs.surrogate_key_star_job(spark, source).collect()
    fact = jobs.fact_vital_signs_job(spark, source)
    assert len(keyed) == fact.count()
    ws = jobs.Workspace(spark, source)
    patients = ws.dims()[0].distinct().collect()
    # surrogates 1..n over distinct rows, ascending natural key: a key's least surrogate
    # is one plus the number of distinct rows with a smaller key
    subjects = sorted({r.subject_id for r in patients})
    least = {}
    position = 1
    for subject in subjects:
        rows_of_subject = [r for r in patients if r.subject_id == subject]
        least[subject] = position
        position += len(rows_of_subject)
    by_id = {r.ID: r for r in fact.collect()}
    for row in keyed:
        assert row.patient_sk == least.get(by_id[row.ID].subject_id)


def test_bronze_all_continues_past_a_missing_table(spark):
    source = data_dir() / "sf0.001"
    audit = {r.table: r for r in jobs.bronze_ingest_all_job(spark, str(source)).collect()}
    assert len(audit) == 8
    missing = audit.pop("noteevents")
    assert not missing.success and missing.records == 0 and missing.error
    for name, row in audit.items():
        assert row.success and row.error is None
        assert row.records == spark.read.parquet(str(source / f"{name}.parquet")).count()


def test_gold_registration_counts(spark):
    source = str(data_dir() / "sf0.001")
    counts = {r.table_name: r.row_count for r in jobs.gold_table_registration_job(spark, source).collect()}
    assert set(counts) == set(jobs.GOLD_TABLES)
    assert counts["fact_icu_vital_sign_event"] == jobs.Workspace(spark, source).readings().count()
    assert spark.table("dim_time").where("year = 2015 AND month = 11").count() > 0


def test_batch_refresh_counts_and_rerun(spark):
    source = data_dir() / "sf0.001"
    ws = jobs.Workspace(spark, str(source))
    first = {r.table_name: r.row_count for r in jobs.lakehouse_batch_refresh(ws).collect()}
    again = {r.table_name: r.row_count for r in jobs.lakehouse_batch_refresh(ws).collect()}
    assert first == again and len(first) == 13
    con = duck(source)
    for table in ("patients", "icustays", "d_items", "chartevents"):
        raw = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        assert first[f"bronze.{table}"] == raw
    assert first["silver.chartevents"] == sum(sql_rows(con, oracles.SILVER_CHARTEVENTS_SQL).values())
    assert first["gold.dim_patient"] == sum(sql_rows(con, oracles.DIM_PATIENT_SQL).values())
    report = reports.blood_pressure_report(ws.star())
    exported = read_csv_export(spark, f"{ws.root}/exports/blood_pressure", report.schema)
    assert [tuple(r) for r in exported.collect()] == [tuple(r) for r in report.collect()]


def test_quantiles_within_rank_error(spark):
    source = data_dir() / "odd"
    bounds = [r.bound for r in jobs.split_column_quantiles_job(spark, str(source)).orderBy("k").collect()]
    assert len(bounds) == 199 and bounds == sorted(bounds)
    values = sorted(r[0] for r in duck(source).execute(
        "SELECT charttime AT TIME ZONE 'UTC' FROM chartevents WHERE charttime IS NOT NULL").fetchall())
    n = len(values)
    import bisect
    for k, bound in enumerate(bounds, start=1):
        low, high = bisect.bisect_left(values, bound), bisect.bisect_right(values, bound)
        target = k * n / 200
        assert low - 0.01 * n <= target <= high + 0.01 * n


def test_distinct_subject_estimates(spark):
    source = data_dir() / "odd"
    got = {r.itemid: r.subjects_estimate for r in jobs.distinct_subjects_per_item_approx_job(spark, str(source)).collect()}
    exact = dict(duck(source).execute(
        f"WITH {oracles.SILVER_CHARTEVENTS_CTE} SELECT itemid, count(DISTINCT subject_id) FROM silver_chartevents GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[i] - exact[i]) <= 0.05 * exact[i] for i in exact)


def test_flat_json_records_match_flat_rows(spark):
    source = str(data_dir() / "odd")
    records = [json.loads(r.record) for r in jobs.cdc_flatten_json_job(spark, source).collect()]
    assert all(len(r) == 13 for r in records)
    flat = jobs.cdc_flatten_stream_job(spark, source)
    expected = rows_of([tuple(r) for r in flat.collect()])
    names = flat.columns
    assert rows_of([tuple(r[name] for name in names) for r in records]) == expected


def test_report_csv_keeps_order(spark):
    source = str(data_dir() / "odd")
    back = [tuple(r) for r in jobs.report_csv_export_job(spark, source).collect()]
    report = [tuple(r) for r in jobs.blood_pressure_report_job(spark, source).collect()]
    assert [r[3] for r in back] == sorted(r[3] for r in back)
    assert Counter(back) == Counter(report)


def test_report_order(spark):
    rows = jobs.blood_pressure_all_stays_job(spark, str(data_dir() / "odd")).collect()
    keys = [(r.subject_id, r.stay_id, r.full_datetime, ["systolic", "diastolic", "mean"].index(r.bp_type)) for r in rows]
    assert keys == sorted(keys)


def test_dim_time_equals_sql(spark, scratch_dir):
    """All 13 million minutes, compared inside DuckDB (EXCEPT ALL both ways), spanning the fact's keys."""
    source = data_dir() / "sf0.001"
    dim = jobs.dim_time_job(spark, str(source))
    dim.write.parquet(f"{scratch_dir}/dim_time")
    con = duck(source)
    lo, hi = con.execute(f"WITH {oracles.STAR_CTES} SELECT min(timekey), max(timekey) FROM fact").fetchone()
    stats = spark.read.parquet(f"{scratch_dir}/dim_time").agg(
        F.count("*").alias("n"), F.min("timekey").alias("lo"), F.max("timekey").alias("hi"),
        F.count_distinct("timekey").alias("keys")).first()
    assert (stats.lo, stats.hi) == (lo, hi) and stats.n == stats.keys
    con.execute(f"CREATE TABLE want AS {oracles.DIM_TIME_FACT_RANGE_SQL}")
    con.execute(
        "CREATE VIEW got AS SELECT timekey, year, month, day_of_month, hour, minute, hour_minute, "
        f"full_datetime AT TIME ZONE 'UTC' AS full_datetime FROM read_parquet('{scratch_dir}/dim_time/*.parquet')"
    )
    assert con.execute("SELECT count(*) FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got)").fetchone()[0] == 0
    assert con.execute("SELECT count(*) FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want)").fetchone()[0] == 0
    assert con.execute("SELECT count(*) FROM got").fetchone()[0] > 0
