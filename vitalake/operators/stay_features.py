"""One row of features per ICU stay: the patient, the first day's vital signs and labs, and the outcome.

First-day readings are found on raw times, since compressed times do not keep
durations. Events meet stays by key and calendar day, of which 24 hours touch
two, so a stay or patient with very many events is spread over the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.operators.cleaning import ICUSTAYS, VITAL_ITEMS

#: Feature names of the vital items, in the order of VITAL_ITEMS.
VITAL_NAMES = ("heart_rate", "systolic", "diastolic", "mean_pressure", "spo2")
_STAY = ["stay_id", "subject_id", "admitted"]


def stays_with_raw_times(icustays: DataFrame) -> DataFrame:
    """Silver stays that keep the raw in and out times as ``admitted`` and ``left_unit``."""
    return ICUSTAYS.apply(icustays.withColumns({"admitted": F.col("intime"), "left_unit": F.col("outtime")}))


def first_day_events(stays: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Events of the 24 hours after each stay's begin, matched by ``key``, with the stay's own columns."""
    end = F.col("admitted") + F.expr("INTERVAL 24 HOURS")
    days = F.explode(F.sequence(F.to_date("admitted"), F.to_date(end)))
    begun = stays.where("admitted IS NOT NULL").select(*_STAY, end.alias("first_day_end"), days.alias("day"))
    same = [key, "day"]
    dated = events.withColumn("day", F.to_date("charttime")).drop(*[c for c in _STAY if c != key])
    return dated.join(begun, same).where("charttime >= admitted AND charttime < first_day_end")


def vital_medians() -> list[Column]:
    """The exact median of each vital item's values; the mean of the middle two for an even count."""
    return [F.percentile(F.when(F.col("itemid") == item, F.col("valuenum")), 0.5).alias(name) for item, name in zip(VITAL_ITEMS, VITAL_NAMES, strict=True)]


def vital_events(chartevents: DataFrame) -> DataFrame:
    """Valued readings of the vital items; rows that are equal in every column count once."""
    return chartevents.where(F.col("itemid").isin(list(VITAL_ITEMS)) & F.col("valuenum").isNotNull()).dropDuplicates()


def agreed_value(column: str) -> Column:
    """The value that all rows of a group share; null if they disagree."""
    return F.when(F.min(column) == F.max(column), F.min(column)).alias(column)


def icu_stay_features(icustays: DataFrame, dim_patient: DataFrame, admissions: DataFrame, chartevents: DataFrame, labevents: DataFrame) -> DataFrame:
    """One row per silver stay; a stay without an in time has no medians and no labs.

    ``age`` and ``gender`` are null where the patient's rows disagree, ``died`` where the
    stay's admission is unknown.
    """
    stays = stays_with_raw_times(icustays)
    medians = first_day_events(stays, vital_events(chartevents), "stay_id").groupBy(*_STAY).agg(*vital_medians())
    labs = first_day_events(stays, labevents.select("subject_id", "charttime", "flag"), "subject_id").groupBy(*_STAY)
    lab_counts = labs.agg(F.count("*").alias("labs"), F.count_if(F.col("flag") == "abnormal").alias("abnormal_labs"))
    patients = dim_patient.groupBy("subject_id").agg(agreed_value("age"), agreed_value("gender"))
    outcomes = admissions.groupBy("hadm_id").agg(F.max("hospital_expire_flag").cast("int").alias("died"))
    found = (
        stays.select(*_STAY, "hadm_id")
        .join(medians, _STAY, "left")
        .join(lab_counts, _STAY, "left")
        .join(patients, "subject_id", "left")
        .join(outcomes, "hadm_id", "left")
        .fillna(0, ["labs", "abnormal_labs"])
    )
    return found.select("stay_id", "subject_id", "age", "gender", *VITAL_NAMES, "labs", "abnormal_labs", "died")
