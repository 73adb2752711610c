"""The pressure reports against rows joined in plain Python from the cleaned tables."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from tests.conftest import data_dir
from vitalake.plans import jobs, reports

KINDS = {220050: "systolic", 220051: "diastolic", 220052: "mean"}


def expected_rows(workspace: jobs.Workspace) -> Counter:
    """Every pressure reading once for each matching patient, stay and item row."""
    patients, stays, items = (table.collect() for table in workspace.dims())
    rows: Counter = Counter()
    stay_rows, item_rows = Counter(r.stay_id for r in stays), Counter(r.itemid for r in items)
    for reading in workspace.readings().where("itemid IN (220050, 220051, 220052) AND timekey IS NOT NULL").collect():
        minute = datetime.strptime(str(reading.timekey)[:12], "%Y%m%d%H%M")
        copies = stay_rows[reading.stay_id] * item_rows[reading.itemid]
        for patient in patients:
            if copies and patient.subject_id == reading.subject_id:
                calendar = (minute, minute.day, f"{minute:%H:%M}", minute.hour, minute.minute)
                row = (patient.subject_id, patient.age, patient.gender, *calendar, reading.stay_id)
                rows[(*row, KINDS[reading.itemid], reading.value_of_measurements, reading.unit_of_measurements)] += copies
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_hold_every_joined_reading(spark, folder):
    source = str(data_dir() / folder)
    everything = expected_rows(jobs.Workspace(spark, source))
    assert everything
    found = jobs.blood_pressure_all_stays_job(spark, source)
    assert Counter(map(tuple, found.collect())) == everything
    columns = found.columns
    subject, stay = columns.index("subject_id"), columns.index("stay_id")
    other = min((r[subject], r[stay]) for r in everything)
    for chosen in ((reports.REPORT_SUBJECT, reports.REPORT_STAY), other):
        one = jobs.blood_pressure_report_job(spark, source, *chosen).collect()
        assert Counter(map(tuple, one)) == Counter({r: n for r, n in everything.items() if (r[subject], r[stay]) == chosen})
        places = [(r.full_datetime, list(KINDS.values()).index(r.bp_type)) for r in one]
        assert places == sorted(places)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_vital_sign_report_flags_every_joined_reading(spark, folder):
    source = str(data_dir() / folder)
    workspace = jobs.Workspace(spark, source)
    patients, stays, items = (table.collect() for table in workspace.dims())
    chosen = f"subject_id = {reports.REPORT_SUBJECT} AND stay_id = {reports.REPORT_STAY} AND timekey IS NOT NULL"
    known = sum(r.subject_id == reports.REPORT_SUBJECT for r in patients) * sum(r.stay_id == reports.REPORT_STAY for r in stays)
    expected: Counter = Counter()
    for reading in workspace.readings().where(chosen).collect():
        value, minute = reading.value_of_measurements, datetime.strptime(str(reading.timekey)[:12], "%Y%m%d%H%M")
        for item in items:
            if item.itemid == reading.itemid:
                low, high = (None if bound == -1 else bound for bound in (item.lownormalvalue, item.highnormalvalue))
                flag = "unknown" if value is None or low is None or high is None else "normal"
                if value is not None and high is not None and value > high:
                    flag = "high"
                if value is not None and low is not None and value < low:
                    flag = "low"
                ids = (reading.subject_id, reading.stay_id, minute, item.itemid, item.vital_sign_type)
                expected[(*ids, value, reading.unit_of_measurements, low, high, flag)] += known
    assert expected
    found = jobs.vital_sign_report_job(spark, source).collect()
    assert Counter(map(tuple, found)) == expected
    assert [(r.full_datetime, r.itemid) for r in found] == sorted((r.full_datetime, r.itemid) for r in found)
