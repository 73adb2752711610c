"""Silver rules on small hand-made rows, including the odd cases.

All patients, stays, items and readings here are made up for the tests.
"""

from __future__ import annotations

from datetime import date, datetime

from vitalake.operators import cleaning

PATIENTS = "subject_id long, gender string, anchor_age int, anchor_year int, anchor_year_group string, dod date"


def test_patients_repeats_padding_and_nulls(spark):
    rows = [
        (1, "F", 40, 2150, "2014 - 2016", None),
        (1, "F", 40, 2150, "2014 - 2016", None),  # exact repeat
        (1, " F ", 40, 2150, "2014 - 2016", None),  # padded copy survives dedup
        (2, "M\t", 50, 2150, " 2017 - 2019 ", date(2180, 7, 23)),  # tab stays
        (3, None, 60, 2150, "x", None),  # missing gender
    ]
    out = cleaning.silver_patients(spark.createDataFrame(rows, PATIENTS)).collect()
    assert sorted((r.subject_id, r.gender) for r in out) == [(1, "F"), (1, "F"), (2, "M\t")]
    two = [r for r in out if r.subject_id == 2][0]
    assert two.anchor_year_group == "2017 - 2019" and two.dod == datetime(2017, 3, 25, 22, 26, 33)


def test_icustays_care_unit_defaults(spark):
    schema = "stay_id long, subject_id long, hadm_id long, first_careunit string, last_careunit string, intime timestamp, outtime timestamp, los double"
    rows = [(1, 1, 1, None, "  ", None, None, 1.0), (2, 1, None, "MICU", "MICU", None, None, 1.0)]
    out = cleaning.silver_icustays(spark.createDataFrame(rows, schema)).collect()
    assert [(r.stay_id, r.first_careunit, r.last_careunit) for r in out] == [(1, "ICU", "")]


def test_d_items_patch_fill_and_repeats(spark):
    schema = ("itemid long, label string, abbreviation string, linksto string, category string, unitname string, "
              "param_type string, lownormalvalue double, highnormalvalue double")
    rows = [
        (220045, "Heart Rate", "HR", "chartevents", "Routine", "bpm", "Numeric", 1.0, 2.0),
        (220045, "Heart Rate", "HR", "chartevents", "Routine", "bpm", "Numeric", 3.0, 4.0),  # same after the patch
        (220050, "Arterial", None, "chartevents", "Routine", None, None, None, None),
        (220051, None, "X", "chartevents", "Routine", "mmHg", "Numeric", 1.0, 2.0),  # no label
    ]
    out = cleaning.silver_d_items(spark.createDataFrame(rows, schema)).collect()
    got = sorted((r.itemid, r.lownormalvalue, r.highnormalvalue, r.abbreviation, r.unitname) for r in out)
    assert got == [(220045, 60.0, 100.0, "HR", "bpm"), (220050, -1.0, -1.0, "N/A", "N/A")]


def test_chartevents_keep_repeats(spark):
    schema = ("subject_id long, hadm_id long, stay_id long, caregiver_id long, charttime timestamp, storetime timestamp, "
              "itemid long, value string, valuenum double, valueuom string, warning int")
    row = (1, 1, 10, 5, datetime(2100, 7, 25, 0, 4, 48), None, 220050, " 72 ", 72.0, " mmHg", None)
    rows = [row, row, (None,) + row[1:]]
    out = cleaning.silver_chartevents(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 2
    assert (out[0].value, out[0].valueuom, out[0].warning, out[0].charttime) == ("72", "mmHg", 0, datetime(2000, 7, 25, 0, 1))
    assert cleaning.dedup_chartevents(spark.createDataFrame(rows, schema)).count() == 1
