"""Report semantics on small hand-built stars (all rows made up for the tests)."""

from __future__ import annotations

from datetime import datetime

from vitalake.plans import reports
from vitalake.plans.reports import Star

FACT = "subject_id long, stay_id long, itemid long, timekey long, value_of_measurements double, unit_of_measurements string"


def key(text: str) -> int:
    return int(text) * 100000


def star(spark, fact_rows, patients=None, stays=None, events=None):
    return Star(
        spark.createDataFrame(fact_rows, FACT),
        spark.createDataFrame(patients or [(1, "F", 70)], "subject_id long, gender string, age int"),
        spark.createDataFrame(stays or [(10, "MICU", None, None)],
                              "stay_id long, ICU_room_name string, intime timestamp, outtime timestamp"),
        spark.createDataFrame(
            events or [(220050, "Arterial BP systolic", -1.0, -1.0), (220051, "Arterial BP diastolic", -1.0, -1.0),
                       (220052, "Arterial BP mean", 70.0, 100.0), (220045, "Heart Rate", 60.0, 100.0)],
            "itemid long, vital_sign_type string, lownormalvalue double, highnormalvalue double"),
    )


def test_report_joins_filters_and_orders(spark):
    rows = [
        (1, 10, 220051, key("201511130905"), 60.0, "mmHg"),
        (1, 10, 220050, key("201511130905"), 110.0, "mmHg"),
        (1, 10, 220052, None, 80.0, "mmHg"),  # no minute: absent
        (1, 10, 220045, key("201511130905"), 72.0, "bpm"),  # not a pressure item
        (1, 11, 220050, key("201511130900"), 120.0, "mmHg"),  # other stay
        (2, 10, 220050, key("201511130900"), 120.0, "mmHg"),  # other subject
    ]
    out = reports.blood_pressure_report(star(spark, rows), subject=1, stay=10).collect()
    assert [(r.bp_type, r.bp_value, r.hour_minute, r.age) for r in out] == [("systolic", 110.0, "09:05", 70),
                                                                            ("diastolic", 60.0, "09:05", 70)]
    assert out[0].full_datetime == datetime(2015, 11, 13, 9, 5)


def test_duplicate_dimension_rows_multiply_and_orphans_drop(spark):
    rows = [(1, 10, 220050, key("201511130905"), 110.0, "mmHg"), (1, 10, 220052, key("201511130905"), 90.0, "mmHg")]
    events = [(220050, "Arterial BP systolic", -1.0, -1.0), (220050, "Arterial BP systolic", -1.0, -1.0)]
    out = reports.blood_pressure_report(star(spark, rows, events=events), subject=1, stay=10).collect()
    assert [r.bp_type for r in out] == ["systolic", "systolic"]  # mean has no dimension row


def test_vital_flags(spark):
    rows = [
        (1, 10, 220045, key("201511130900"), 55.0, "bpm"),
        (1, 10, 220045, key("201511130901"), 80.0, "bpm"),
        (1, 10, 220045, key("201511130902"), 101.0, "bpm"),
        (1, 10, 220045, key("201511130903"), None, "bpm"),
        (1, 10, 220050, key("201511130904"), 300.0, "mmHg"),  # bounds unknown (-1)
    ]
    out = reports.vital_sign_report(star(spark, rows), subject=1, stay=10).collect()
    assert [r.flag for r in out] == ["low", "normal", "high", "unknown", "unknown"]
    assert out[-1].low_normal is None and out[-1].high_normal is None


def test_triplets_share_the_middle_minute(spark):
    rows = [
        (1, 10, 220050, key("201511131304"), 120.0, "mmHg"),
        (1, 10, 220051, key("201511131305"), 70.0, "mmHg"),
        (1, 10, 220052, key("201511131305"), 85.0, "mmHg"),
        # a broken triplet: two systolic readings in one group
        (1, 10, 220050, key("201511131400"), 121.0, "mmHg"),
        (1, 10, 220050, key("201511131400"), 122.0, "mmHg"),
        (1, 10, 220052, key("201511131400"), 86.0, "mmHg"),
        # a last, short group
        (1, 10, 220051, key("201511131500"), 71.0, "mmHg"),
    ]
    out = sorted(reports.align_pressure_triplets(spark.createDataFrame(rows, FACT)).collect(),
                 key=lambda r: (r.timekey, r.itemid, r.value_of_measurements))
    assert [(r.time_group, r.aligned) for r in out[:3]] == [(key("201511131305"), True)] * 3
    assert all(not r.aligned and r.time_group == r.timekey for r in out[3:])


def test_abnormal_counts_with_conflicting_bounds(spark):
    rows = [(1, 10, 220045, key("201511130900"), 55.0, "bpm"), (1, 10, 220052, key("201511130900"), 50.0, "mmHg")]
    events = [(220045, "Heart Rate", 60.0, 100.0), (220052, "Arterial BP mean", 70.0, 100.0),
              (220052, "Arterial BP mean", 65.0, 100.0)]  # two differing rows: bounds unknown
    s = star(spark, rows, events=events)
    out = {r.itemid: (r.readings, r.low, r.unknown) for r in reports.abnormal_readings_per_stay(s.fact, s.dim_event_type).collect()}
    assert out == {220045: (1, 1, 0), 220052: (1, 0, 1)}
