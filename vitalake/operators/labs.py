"""Lab results in the star: each result with the ICU stay during which it was taken."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.timeline import time_key


def stays_by_day(silver_icustays: DataFrame) -> DataFrame:
    """(subject_id, day, stays): each patient's stays on every day they touch, latest begun first, then by smallest id.

    A stay without an in or out time, or that ends before it begins, touches no day.
    """
    timed = silver_icustays.where("intime <= outtime").select("subject_id", "stay_id", "intime", "outtime")
    days = timed.withColumn("day", F.explode(F.sequence(F.to_date("intime"), F.to_date("outtime"))))
    stay = F.struct((-F.unix_micros("intime")).alias("begun"), "stay_id", "intime", "outtime")
    return days.groupBy("subject_id", "day").agg(F.sort_array(F.collect_set(stay)).alias("stays"))


def fact_lab_results(silver_labevents: DataFrame, silver_icustays: DataFrame) -> DataFrame:
    """One row per silver lab result, with its minute key and stay.

    Of several stays at the time of the result, the one begun last counts, then the
    smallest id; without any the stay is null. Results meet stays by patient and
    day, so a patient with very many results is spread over the tasks, and each
    result meets one list of stays, so none is lost or repeated.
    """
    labs = silver_labevents.withColumn("day", F.to_date("charttime"))
    joined = labs.join(stays_by_day(silver_icustays), ["subject_id", "day"], "left")
    during = F.filter("stays", lambda stay: F.col("charttime").between(stay["intime"], stay["outtime"]))
    return joined.select(
        "labevent_id",
        "subject_id",
        F.get(during, F.lit(0))["stay_id"].alias("stay_id"),
        "itemid",
        time_key("charttime").alias("timekey"),
        F.col("valuenum").alias("value_of_measurements"),
        F.col("valueuom").alias("unit_of_measurements"),
        F.col("ref_range_lower").alias("lownormalvalue"),
        F.col("ref_range_upper").alias("highnormalvalue"),
    )
