"""Facts beside the ICU's own: hospital admissions and outpatient measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions.text import trim_columns, trim_spaces
from vitalake.functions.timeline import rescale_time, time_key
from vitalake.operators.neighbours import with_nearest

_NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def days_between(start: str, end: str) -> Column:
    """Days with fractions; negative if ``end`` comes first, null if either is null."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 86_400_000_000


def fact_admissions(admissions: DataFrame, silver_icustays: DataFrame) -> DataFrame:
    """One row per admission: its length, use of intensive care, outcome and the days until the patient's next one.

    Durations are in raw time, since compressed times do not keep them; the minute
    keys are on the compressed axis like those of the other facts. An admission
    without intensive care has 0 stays and days.
    """
    care = silver_icustays.groupBy("hadm_id").agg(F.count("*").alias("icu_stays"), F.sum("los").alias("icu_days"))
    ordered = admissions.select(
        "hadm_id", "subject_id", "admission_type", "hospital_expire_flag", "admittime", "dischtime", F.struct("admittime", "hadm_id").alias("turn")
    )
    followed = with_nearest(ordered, ["subject_id"], F.trunc("admittime", "month"), "turn", later={"next_admittime": F.col("admittime")})
    return followed.join(care, "hadm_id", "left").select(
        "hadm_id",
        "subject_id",
        trim_spaces("admission_type").alias("admission_type"),
        F.col("hospital_expire_flag").cast("int").alias("died"),
        time_key(rescale_time("admittime")).alias("admit_timekey"),
        time_key(rescale_time("dischtime")).alias("discharge_timekey"),
        days_between("admittime", "dischtime").alias("hospital_days"),
        F.coalesce("icu_stays", F.lit(0)).cast("bigint").alias("icu_stays"),
        F.coalesce("icu_days", F.lit(0.0)).alias("icu_days"),
        days_between("dischtime", "next_admittime").alias("days_to_next"),
    )


def fact_outpatient_measurements(omr: DataFrame) -> DataFrame:
    """Outpatient results as numbers.

    ``128/77`` gives a systolic and a diastolic row, ``<5`` the value 5 with its
    sign; a result that is no number keeps its row with a null value. Repeated
    rows count once.
    """
    results = trim_columns(omr.dropDuplicates(), ["result_name", "result_value"])

    def number(pattern: str, group: int) -> Column:
        return F.nullif(F.regexp_extract("result_value", rf"\A{pattern}\z", group), F.lit("")).try_cast("double")

    def reading(part: str | None, sign: Column, value: Column) -> Column:
        return F.struct(F.lit(part).cast("string").alias("part"), sign.alias("sign"), value.alias("value"))

    pair, single = f"({_NUMBER})/({_NUMBER})", f"([<>]?)({_NUMBER})"
    sign = F.nullif(F.regexp_extract("result_value", rf"\A{single}\z", 1), F.lit(""))
    none = F.lit(None).cast("string")
    both = F.array(reading("systolic", none, number(pair, 1)), reading("diastolic", none, number(pair, 2)))
    readings = F.when(F.col("result_value").rlike(rf"\A{pair}\z"), both).otherwise(F.array(reading(None, sign, number(single, 2))))
    return results.withColumn("reading", F.explode(readings)).select(
        "subject_id", time_key(rescale_time("chartdate")).alias("timekey"), "seq_num", "result_name", "reading.part", "reading.sign", "reading.value"
    )
