"""Each job against its reference SQL, on the smallest tables and on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys, so every
cleaning rule and join rule is exercised.
"""

from __future__ import annotations

import pytest

from tests.compare import duck, spark_rows, sql_rows, difference
from tests.conftest import data_dir
from vitalake.plans import jobs
from vitalake.plans.oracles import ORACLE_SQL

JOBS = {
    "fact_admissions": jobs.fact_admissions_job,
    "fact_outpatient_measurements": jobs.fact_outpatient_measurements_job,
    "vital_alerts_stream": jobs.vital_alerts_stream_job,
    "item_dictionary_history": jobs.item_dictionary_history_job,
    "lab_abnormal_flags": jobs.lab_abnormal_flags_job,
    "silver_patients": jobs.silver_patients_job,
    "silver_icustays": jobs.silver_icustays_job,
    "silver_d_items": jobs.silver_d_items_job,
    "silver_chartevents": jobs.silver_chartevents_job,
    "dedup_chartevents": jobs.dedup_chartevents_job,
    "dim_patient": jobs.dim_patient_job,
    "dim_icu_stay": jobs.dim_icu_stay_job,
    "dim_event_type": jobs.dim_event_type_job,
    "silver_labevents": jobs.silver_labevents_job,
    "fact_lab_results": jobs.fact_lab_results_job,
    "stay_timeline": jobs.stay_timeline_job,
    "data_quality_checks": jobs.data_quality_checks_job,
    "icu_stay_features": jobs.icu_stay_features_job,
    "abnormal_readings_per_stay": jobs.abnormal_readings_per_stay_job,
    "duplicate_minute_keys": jobs.duplicate_minute_keys_job,
    "readings_per_item": jobs.readings_per_item_job,
    "vital_signs_hourly": jobs.vital_signs_hourly_job,
    "align_pressure_triplets": jobs.align_pressure_triplets_job,
    "column_null_profile": jobs.column_null_profile_job,
    "layer_row_reconciliation": jobs.layer_row_reconciliation_job,
    "preview_rows": jobs.preview_rows_job,
    "join_diagnostics": jobs.join_diagnostics_job,
    "star_integrity": jobs.star_integrity_job,
    "split_column_profile": jobs.split_column_profile_job,
    "cdc_operation_counts": jobs.cdc_operation_counts_job,
    "cdc_flatten_stream": jobs.cdc_flatten_stream_job,
    "cdc_after_image_stream": jobs.cdc_after_image_stream_job,
    "cdc_decode_types": jobs.cdc_decode_types_job,
    "cdc_route_tables": jobs.cdc_route_tables_job,
    "cdc_current_state": jobs.cdc_current_state_job,
    "cdc_current_state_stream": jobs.cdc_current_state_stream_job,
    "cdc_state_as_of": jobs.cdc_state_as_of_job,
    "cdc_contacts_current_state": jobs.cdc_contacts_current_state_job,
    "cdc_silver_d_items": jobs.cdc_silver_d_items_job,
    "cdc_live_replica": jobs.cdc_live_replica_job,
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    source = data_dir() / folder
    json_text = name in ("cdc_route_tables", "cdc_live_replica")
    got = spark_rows(JOBS[name](spark, str(source)), json_text)
    want = sql_rows(duck(source), ORACLE_SQL[name], json_text)
    assert got == want, difference(got, want)


def test_every_sql_has_a_job():
    assert set(ORACLE_SQL) - {"dim_time_fact_range"} <= set(JOBS)
