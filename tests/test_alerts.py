"""Spells of abnormal vital signs while readings arrive late, twice and in any order."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from tests.compare import spark_rows
from vitalake.sources.lake import Lake
from vitalake.streaming.alerts import SPELLS, abnormal_spells, stored_alerts, vital_alerts_stream, vital_moments
from vitalake.streaming.jobs import Trigger

EVENTS = "subject_id long, stay_id long, itemid long, charttime timestamp, valuenum double"
START = datetime(2180, 1, 1, 22, tzinfo=timezone.utc)


def reading(stay, hours, value, item=220045, subject=1):
    return (subject, stay, item, START + timedelta(hours=hours), value)


def test_late_readings_and_restarts_end_where_one_batch_does(spark, scratch_dir):
    items = spark.createDataFrame([(220045, 60.0, 100.0), (220277, 90.0, -1.0), (220050, 90.0, 140.0), (220050, 95.0, 140.0)], "itemid long, lownormalvalue double, highnormalvalue double")
    deliveries = [
        [reading(1, 0, 50.0), reading(1, 1, 40.0), reading(1, 30, 45.0), reading(2, 0, 120.0), reading(3, 0, 99.0, 220277)],
        # between two readings of the first delivery: the spell falls apart
        [reading(1, 2, 80.0), reading(1, 1, 40.0), reading(2, 0, 90.0), reading(4, 0, 70.0, 220050), reading(4, 1, 200.0, 220050)],
        [reading(1, 31, 130.0), reading(1, 32, float("nan")), reading(1, 33, None), reading(None, 0, 10.0), reading(5, 0, 10.0, subject=None)],
    ]
    lake, source = Lake(spark, f"{scratch_dir}/lake"), f"{scratch_dir}/events"

    def run():
        events = spark.readStream.schema(EVENTS).parquet(source)
        vital_alerts_stream(events, items, lake, f"{scratch_dir}/checkpoint", Trigger(available_now=True)).awaitTermination()

    for number, delivery in enumerate(deliveries):
        spark.createDataFrame(delivery, EVENTS).coalesce(1).write.mode("append").parquet(source)
        run()
        if number == 0:
            first = stored_alerts(spark, lake).where("stay_id = 1").collect()
            assert [(r.moments, r.ended) for r in first] == [(3, None)]
    version = lake.version(*SPELLS)
    run()
    assert lake.version(*SPELLS) == version

    stored = {(r.stay_id, r.side, r.moments, r.worst, r.ended is None) for r in stored_alerts(spark, lake).collect()}
    assert stored == {(1, "low", 2, 40.0, False), (1, "low", 1, 45.0, False), (1, "high", 1, 130.0, True), (4, "high", 1, 200.0, True)}
    everything = spark.createDataFrame([row for delivery in deliveries for row in delivery], EVENTS)
    assert spark_rows(stored_alerts(spark, lake)) == spark_rows(abnormal_spells(vital_moments(everything), items))
