"""The ICU vital-sign star: four dimensions and one fact.

* ``dim_patient``       - who: subject, gender, age.
* ``dim_icu_stay``      - where: stay, care unit, in and out times.
* ``dim_event_type``    - what: the five vital items and their normal ranges.
* ``dim_time``          - when: one row per minute, keyed like the fact.
* ``fact_icu_vital_sign_event`` - one row per silver vital reading.

Dimensions are built from silver tables by projection, so they are as large
as their sources and need no shuffle of their own. The fact never consults a
dimension; its dense IDs come from :func:`dense_ids_by_key`.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.functions.timeline import KEY_SCALE, calendar_columns, key_to_minute_start, time_key
from vitalake.operators.cleaning import VITAL_ITEMS
from vitalake.operators.numbering import dense_ids_by_key

DIM_TIME_COLUMNS = ["timekey", "year", "month", "day_of_month", "hour", "minute", "hour_minute", "full_datetime"]
FACT_COLUMNS = [
    "ID",
    "subject_id",
    "stay_id",
    "itemid",
    "timekey",
    "value_of_measurements",
    "unit_of_measurements",
]

# Rows per generated partition of the time dimension.
MINUTES_PER_PARTITION = 1 << 19


def dim_patient(silver_patients: DataFrame) -> DataFrame:
    """One row per silver patient row: subject_id, gender, age."""
    return silver_patients.select("subject_id", "gender", F.col("anchor_age").alias("age"))


def dim_icu_stay(silver_icustays: DataFrame) -> DataFrame:
    """One row per silver stay: stay_id, ICU_room_name (first care unit), intime, outtime."""
    return silver_icustays.select("stay_id", F.col("first_careunit").alias("ICU_room_name"), "intime", "outtime")


def dim_event_type(silver_d_items: DataFrame, items: tuple[int, ...] = VITAL_ITEMS) -> DataFrame:
    """The vital items of the silver dictionary with their names and ranges (-1 = unknown)."""
    return silver_d_items.where(F.col("itemid").isin(list(items))).select(
        "itemid", F.col("label").alias("vital_sign_type"), "lownormalvalue", "highnormalvalue"
    )


def vital_readings(silver_chartevents: DataFrame, items: tuple[int, ...] = VITAL_ITEMS) -> DataFrame:
    """The fact's rows without their IDs: vital readings with a minute key.

    Reports that do not show the ID use this directly, which keeps their
    filters pushed down to the chart-event scan.
    """
    return silver_chartevents.where(F.col("itemid").isin(list(items))).select(
        "subject_id",
        "stay_id",
        "itemid",
        time_key("charttime").alias("timekey"),
        F.col("valuenum").alias("value_of_measurements"),
        F.col("valueuom").alias("unit_of_measurements"),
    )


def fact_vital_signs(silver_chartevents: DataFrame, items: tuple[int, ...] = VITAL_ITEMS, salts: int = 64) -> DataFrame:
    """The vital-sign fact: readings numbered 1..N densely, ascending by subject."""
    return dense_ids_by_key(vital_readings(silver_chartevents, items), "subject_id", "ID", salts).select(*FACT_COLUMNS)


def calendar_of_keys(keys: DataFrame) -> DataFrame:
    """Time-dimension rows for the minute keys in column ``timekey`` of ``keys``."""
    return keys.select(F.col("timekey").cast("long").alias("timekey")).withColumns(
        calendar_columns(key_to_minute_start("timekey"))
    ).select(*DIM_TIME_COLUMNS)


def minute_key_bounds(fact: DataFrame) -> tuple[int | None, int | None]:
    """Least and greatest non-null minute key of a fact (one small aggregate)."""
    row = fact.agg(F.min("timekey").alias("lo"), F.max("timekey").alias("hi")).first()
    return (row["lo"], row["hi"]) if row else (None, None)


def dim_time(spark: SparkSession, first_key: int | None, last_key: int | None) -> DataFrame:
    """One row per minute from ``first_key`` to ``last_key`` inclusive.

    Generated with ``spark.range`` in parallel partitions rather than as one
    large array, so 25 years of minutes (13 million rows) never sit in one row.
    """
    schema = ", ".join(
        [
            "timekey bigint",
            "year int",
            "month int",
            "day_of_month int",
            "hour int",
            "minute int",
            "hour_minute string",
            "full_datetime timestamp",
        ]
    )
    if first_key is None or last_key is None:
        return spark.createDataFrame([], schema)
    first_minute, last_minute = _epoch_minute(first_key), _epoch_minute(last_key)
    count = last_minute - first_minute + 1
    parts = max(1, -(-count // MINUTES_PER_PARTITION))
    minutes = spark.range(first_minute, last_minute + 1, 1, parts)
    starts = minutes.select(F.timestamp_seconds(F.col("id") * 60).alias("full_datetime"))
    return starts.withColumns({"timekey": time_key("full_datetime"), **calendar_columns("full_datetime")}).select(
        *DIM_TIME_COLUMNS
    )


def _epoch_minute(key: int) -> int:
    """Minutes since the epoch of the minute a key names (for the two range bounds)."""
    moment = datetime.strptime(str(key // KEY_SCALE), "%Y%m%d%H%M").replace(tzinfo=timezone.utc)
    return int(moment.timestamp()) // 60


def dim_time_for_fact(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """The minute dimension spanning exactly the fact's least to greatest minute key."""
    first_key, last_key = minute_key_bounds(fact)
    return dim_time(spark, first_key, last_key)


def surrogate_keys(dim: DataFrame, key: str, sk_col: str) -> DataFrame:
    """Distinct dimension rows numbered 1..n in ascending natural-key order."""
    keyed = dense_ids_by_key(dim.distinct(), key, sk_col)
    return keyed.select(sk_col, *dim.columns)


def surrogate_keyed_fact(fact: DataFrame, dims: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """The fact pointing at dimensions ``(name, natural key, dimension with surrogate keys)``.

    The fact gets ``<name>_sk`` per dimension: the least surrogate among the
    dimension rows with the fact's natural key, null if none. Each lookup is
    pre-aggregated to one row per natural key before the left join.
    """
    out = fact
    for name, key, dim in dims:
        sk = f"{name}_sk"
        out = out.join(dim.groupBy(key).agg(F.min(sk).alias(sk)), key, "left")
    return out.select("ID", *[f"{name}_sk" for name, _, _ in dims], "timekey", "value_of_measurements", "unit_of_measurements")
