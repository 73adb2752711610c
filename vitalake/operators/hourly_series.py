"""Hourly vital signs of every ICU stay, and whether low blood pressure follows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalake.operators.stay_features import VITAL_NAMES, stays_with_raw_times, vital_events, vital_medians

#: Mean arterial pressure below which organs may lack blood.
LOW_PRESSURE = 70
_HOUR = 3_600_000_000


def stay_hours(icustays: DataFrame, chartevents: DataFrame) -> DataFrame:
    """One row per stay and hour from its begin on, while the hour starts before the patient leaves the unit.

    Vital signs are the medians of the hour's readings, or the latest earlier hour's
    that had any. ``low_next`` is 1 if the mean pressure measured in the next hour is
    low, 0 if not and null if it was not measured. Readings meet stays by stay and
    day, so that a stay with very many readings is spread over the tasks; what
    follows has one row per hour.
    """
    length = F.unix_micros("left_unit") - F.unix_micros("admitted")
    stays = stays_with_raw_times(icustays).where("admitted < left_unit")
    stays = stays.select("stay_id", "subject_id", "admitted", F.ceil(length / _HOUR).cast("int").alias("hours"))

    end = F.timestamp_micros(F.unix_micros("admitted") + F.col("hours") * F.lit(_HOUR))
    days = stays.select("stay_id", "admitted", "hours", F.explode(F.sequence(F.to_date("admitted"), F.to_date(end))).alias("day"))
    hour = F.floor((F.unix_micros("charttime") - F.unix_micros("admitted")) / _HOUR).cast("int")
    readings = vital_events(chartevents).select("stay_id", "itemid", "valuenum", "charttime", F.to_date("charttime").alias("day"))
    measured = readings.join(days, ["stay_id", "day"]).withColumn("hour", hour).where("hour >= 0 AND hour < hours")
    medians = measured.groupBy("stay_id", "hour").agg(*vital_medians())

    series = stays.select("stay_id", "subject_id", F.explode(F.sequence(F.lit(0), F.col("hours") - 1)).alias("hour")).join(medians, ["stay_id", "hour"], "left")
    along = Window.partitionBy("stay_id").orderBy("hour")
    return series.select(
        "stay_id",
        "subject_id",
        "hour",
        *[F.last(name, ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, 0)).alias(name) for name in VITAL_NAMES],
        (F.lead("mean_pressure").over(along) < LOW_PRESSURE).cast("int").alias("low_next"),
    )
