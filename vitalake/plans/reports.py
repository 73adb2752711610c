"""Reports over the vital-sign star.

The star is passed as DataFrames, so a report runs the same over gold tables
read by name and over a star derived lazily from raw tables. Fact rows are
filtered first (the filters reach the Parquet scan), then inner-joined to the
dimensions on their keys: a fact row without a match in a dimension drops
out, a duplicated dimension key multiplies it.

The time dimension is a pure function of its key over the minutes the fact
spans. When no time dimension is passed, its columns are computed from the
fact's key directly, which equals the inner join with the full dimension and
needs no shuffle; rows with a null key drop out just as in the join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.functions.timeline import calendar_columns, floor_div, key_to_epoch_minute, key_to_minute_start
from vitalake.operators.cleaning import UNKNOWN_BOUND, VITAL_ITEMS
from vitalake.operators.numbering import rank_within_groups
from vitalake.operators.star import DIM_TIME_COLUMNS, minute_key_bounds

# Arterial blood pressure items and their line names in the report.
PRESSURE_TYPES = {220050: "systolic", 220051: "diastolic", 220052: "mean"}
PRESSURE_ITEMS = tuple(PRESSURE_TYPES)

# The stay the flagship report shows unless told otherwise.
REPORT_SUBJECT = 19999001
REPORT_STAY = 39999001

BP_COLUMNS = [
    "subject_id",
    "age",
    "gender",
    "full_datetime",
    "day_of_month",
    "hour_minute",
    "hour",
    "minute",
    "stay_id",
    "bp_type",
    "bp_value",
    "unit",
]


@dataclass
class Star:
    """The star's tables. ``fact`` needs subject_id, stay_id, itemid, timekey,
    value_of_measurements and unit_of_measurements; ``dim_time`` may be None."""

    fact: DataFrame
    dim_patient: DataFrame
    dim_icu_stay: DataFrame
    dim_event_type: DataFrame
    dim_time: DataFrame | None = None


def case_label(column: Column | str, labels: dict[object, str]) -> Column:
    """Map codes to labels; an unlisted code gives null."""
    c = F.col(column) if isinstance(column, str) else column
    expr = None
    for code, label in labels.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    return expr


def with_time(rows: DataFrame, dim_time: DataFrame | None, key: str = "timekey") -> DataFrame:
    """Add the time dimension's columns for ``rows[key]`` (inner semantics).

    A stored dimension is joined on the key and also on the year and month
    the key names: both are partition columns of the stored dimension, so
    dynamic partition pruning can read only the months the filtered rows
    touch (Spark keeps it when the static plan broadcasts the filtered side,
    or when it may compute pruning values separately).
    """
    if dim_time is not None:
        year = floor_div(F.col(key), 10_000_000_000_000).cast("int")
        month = F.pmod(floor_div(F.col(key), 100_000_000_000), F.lit(100)).cast("int")
        keyed = rows.withColumns({"_time_year": year, "_time_month": month})
        dims = dim_time.withColumnRenamed("timekey", key)
        joined = keyed.join(
            dims,
            (keyed[key] == dims[key]) & (keyed["_time_year"] == dims["year"]) & (keyed["_time_month"] == dims["month"]),
        )
        return joined.drop(dims[key]).drop("_time_year", "_time_month")
    calendar = {name: col for name, col in calendar_columns(key_to_minute_start(key)).items()}
    return rows.where(F.col(key).isNotNull()).withColumns(calendar)


def star_rows(star: Star, fact: DataFrame, time_key_col: str = "timekey") -> DataFrame:
    """Fact rows inner-joined to all four dimensions."""
    joined = (
        fact.join(star.dim_patient, "subject_id")
        .join(star.dim_icu_stay.select("stay_id"), "stay_id")
        .join(star.dim_event_type.select("itemid", "vital_sign_type", "lownormalvalue", "highnormalvalue"), "itemid")
    )
    times = star.dim_time
    if times is not None:
        times = months_between(times, *minute_key_bounds(fact.select(F.col(time_key_col).alias("timekey"))))
    return with_time(joined, times, time_key_col)


def months_between(dim_time: DataFrame, first_key: int | None, last_key: int | None) -> DataFrame:
    """The stored minutes of the months from one minute key to another; other months' files are not read."""
    if first_key is None or last_key is None:
        return dim_time.where(F.lit(False))
    month = F.col("year") * 100 + F.col("month")
    return dim_time.where(month.between(first_key // 100_000_000_000, last_key // 100_000_000_000))


def _bp_select(rows: DataFrame) -> DataFrame:
    return rows.select(
        "subject_id",
        "age",
        "gender",
        "full_datetime",
        "day_of_month",
        "hour_minute",
        "hour",
        "minute",
        "stay_id",
        case_label("itemid", PRESSURE_TYPES).alias("bp_type"),
        F.col("value_of_measurements").alias("bp_value"),
        F.col("unit_of_measurements").alias("unit"),
        "itemid",
    )


def blood_pressure_report(star: Star, subject: int = REPORT_SUBJECT, stay: int = REPORT_STAY) -> DataFrame:
    """One stay's systolic, diastolic and mean pressure over time, with patient details.

    Ordered by time, then item.
    """
    fact = star.fact.where(
        (F.col("subject_id") == subject) & (F.col("stay_id") == stay) & F.col("itemid").isin(list(PRESSURE_ITEMS))
    )
    rows = _bp_select(star_rows(star, fact))
    return rows.orderBy("full_datetime", "itemid").select(*BP_COLUMNS)


def blood_pressure_all_stays(star: Star) -> DataFrame:
    """The pressure report for every stay, ordered by subject, stay, time and item."""
    fact = star.fact.where(F.col("itemid").isin(list(PRESSURE_ITEMS)))
    rows = _bp_select(star_rows(star, fact))
    return rows.orderBy("subject_id", "stay_id", "full_datetime", "itemid").select(*BP_COLUMNS)


def known_bound(c: Column | str) -> Column:
    """A normal-range bound with the unknown marker (-1) shown as null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c != F.lit(UNKNOWN_BOUND), c)


def vital_flag(value: Column, low: Column, high: Column) -> Column:
    """'low', 'high', 'normal' or 'unknown' for a reading against known bounds."""
    return (
        F.when(value.isNull(), F.lit("unknown"))
        .when(low.isNotNull() & (value < low), F.lit("low"))
        .when(high.isNotNull() & (value > high), F.lit("high"))
        .when(low.isNotNull() & high.isNotNull(), F.lit("normal"))
        .otherwise(F.lit("unknown"))
    )


def vital_sign_report(
    star: Star, subject: int = REPORT_SUBJECT, stay: int = REPORT_STAY, items: tuple[int, ...] = VITAL_ITEMS
) -> DataFrame:
    """All vital signs of one stay over time, with normal ranges and a flag per reading."""
    fact = star.fact.where(
        (F.col("subject_id") == subject) & (F.col("stay_id") == stay) & F.col("itemid").isin(list(items))
    )
    rows = star_rows(star, fact).select(
        "subject_id",
        "stay_id",
        "full_datetime",
        "itemid",
        "vital_sign_type",
        F.col("value_of_measurements").alias("value"),
        F.col("unit_of_measurements").alias("unit"),
        known_bound("lownormalvalue").alias("low_normal"),
        known_bound("highnormalvalue").alias("high_normal"),
    )
    rows = rows.withColumn("flag", vital_flag(F.col("value"), F.col("low_normal"), F.col("high_normal")))
    return rows.orderBy("full_datetime", "itemid")


def stay_readings(
    fact: DataFrame,
    dim_event_type: DataFrame,
    subject: int = REPORT_SUBJECT,
    stay: int = REPORT_STAY,
    items: tuple[int, ...] = PRESSURE_ITEMS,
) -> DataFrame:
    """One stay's readings of the listed items with each item's name (null if unknown)."""
    rows = fact.where(
        (F.col("subject_id") == subject) & (F.col("stay_id") == stay) & F.col("itemid").isin(list(items))
    )
    names = dim_event_type.where(F.col("itemid").isin(list(items))).select("itemid", "vital_sign_type")
    return rows.join(names, "itemid", "left").select(*fact.columns, "vital_sign_type")


def stay_with_most_labs(lab_fact: DataFrame) -> tuple[int | None, int | None]:
    """(subject_id, stay_id) of the stay with most lab results, the smallest id of several; nulls if no result has a stay."""
    counts = lab_fact.where("stay_id IS NOT NULL").groupBy("stay_id").agg(F.count("*").alias("results"), F.min("subject_id").alias("subject_id"))
    row = counts.orderBy(F.desc("results"), "stay_id").first()
    return (row.subject_id, row.stay_id) if row else (None, None)


def stay_timeline(vital_fact: DataFrame, lab_fact: DataFrame, dim_event_type: DataFrame, subject: int | None, stay: int | None) -> DataFrame:
    """One stay's vital signs and lab results in order of time, each with its normal range and a flag.

    A vital item's bound is unknown where the dimension has none or its rows
    disagree on it; a lab result brings its own bounds.
    """

    def agreed(name: str) -> Column:
        return F.when(F.min(name) == F.max(name), known_bound(F.min(name)))

    bounds = dim_event_type.groupBy("itemid").agg(*[agreed(name).alias(name) for name in ("lownormalvalue", "highnormalvalue")])
    chosen = (F.col("subject_id") == F.lit(subject)) & (F.col("stay_id") == F.lit(stay)) & F.col("timekey").isNotNull()
    vitals = vital_fact.where(chosen).join(bounds, "itemid", "left").withColumn("kind", F.lit("vital"))
    labs = lab_fact.where(chosen).withColumn("kind", F.lit("lab"))
    rows = [
        part.select(
            "subject_id",
            "stay_id",
            key_to_minute_start("timekey").alias("full_datetime"),
            "kind",
            "itemid",
            F.col("value_of_measurements").alias("value"),
            F.col("unit_of_measurements").alias("unit"),
            F.col("lownormalvalue").alias("low_normal"),
            F.col("highnormalvalue").alias("high_normal"),
        )
        for part in (vitals, labs)
    ]
    flag = vital_flag(F.col("value"), F.col("low_normal"), F.col("high_normal"))
    return rows[0].unionByName(rows[1]).withColumn("flag", flag).orderBy("full_datetime", "kind", "itemid")


def align_pressure_triplets(fact: DataFrame, items: tuple[int, ...] = PRESSURE_ITEMS) -> DataFrame:
    """Give pressure readings charted together one shared minute.

    Per stay, readings ordered by (minute key, item, value, unit; nulls last)
    are cut into consecutive groups of three. A group of three different items
    whose minutes lie at most one minute apart is *aligned*: each of its rows
    gets the second row's key as ``time_group``. Other rows keep their own key.

    Long stays are ranked hour by hour (:func:`rank_within_groups`), so a stay
    with a large share of all readings is not sorted in one task; the group
    statistics use a window over (stay, group), at most three rows each.
    """
    rows = fact.where(F.col("itemid").isin(list(items)) & F.col("timekey").isNotNull()).select(
        "subject_id", "stay_id", "itemid", "timekey", "value_of_measurements", "unit_of_measurements"
    )
    order = [
        F.col("timekey").asc_nulls_last(),
        F.col("itemid").asc_nulls_last(),
        F.col("value_of_measurements").asc_nulls_last(),
        F.col("unit_of_measurements").asc_nulls_last(),
    ]
    hour = floor_div(F.col("timekey"), 10_000_000)
    ranked = rank_within_groups(rows, ["stay_id"], hour, order, "position")
    ranked = ranked.withColumn("triplet", floor_div(F.col("position") - 1, 3))
    group = Window.partitionBy("stay_id", "triplet")
    minute = key_to_epoch_minute("timekey")
    second_key = F.max(F.when(F.col("position") - F.col("triplet") * 3 == 2, F.col("timekey"))).over(group)
    aligned = (
        (F.count(F.lit(1)).over(group) == 3)
        & (F.size(F.collect_set("itemid").over(group)) == 3)
        & ((F.max(minute).over(group) - F.min(minute).over(group)) <= 1)
    )
    return ranked.select(
        "subject_id",
        "stay_id",
        "itemid",
        "timekey",
        "value_of_measurements",
        F.when(aligned, second_key).otherwise(F.col("timekey")).alias("time_group"),
        aligned.alias("aligned"),
        "unit_of_measurements",
    )


def blood_pressure_report_aligned(star: Star, subject: int = REPORT_SUBJECT, stay: int = REPORT_STAY) -> DataFrame:
    """The pressure report with each reading moved to its triplet's shared minute."""
    stay_rows = star.fact.where((F.col("stay_id") == stay) & F.col("itemid").isin(list(PRESSURE_ITEMS)))
    aligned = align_pressure_triplets(stay_rows).where(F.col("subject_id") == subject)
    fact = aligned.select(
        "subject_id",
        "stay_id",
        "itemid",
        "time_group",
        "value_of_measurements",
        "unit_of_measurements",
    )
    rows = _bp_select(star_rows(star, fact, "time_group"))
    return rows.orderBy("full_datetime", "itemid").select(*BP_COLUMNS)


def item_bounds(dim_event_type: DataFrame) -> DataFrame:
    """Known bounds per item; unknown when an item has several differing rows."""
    per_item = dim_event_type.groupBy("itemid").agg(
        F.count_distinct(F.struct("lownormalvalue", "highnormalvalue")).alias("variants"),
        F.first("lownormalvalue").alias("low"),
        F.first("highnormalvalue").alias("high"),
    )
    single = F.col("variants") == 1
    return per_item.select(
        "itemid",
        F.when(single, known_bound("low")).alias("low"),
        F.when(single, known_bound("high")).alias("high"),
    )


def abnormal_readings_per_stay(fact: DataFrame, dim_event_type: DataFrame) -> DataFrame:
    """Per (stay, item): readings below, within and above range, and unjudgeable ones.

    The bounds table has one row per vital item (a fixed, small bound), so it
    is broadcast; the counts are a partial hash aggregate.
    """
    bounds = F.broadcast(item_bounds(dim_event_type))
    rows = fact.where(F.col("stay_id").isNotNull()).join(bounds, "itemid", "left")
    flag = vital_flag(F.col("value_of_measurements"), F.col("low"), F.col("high"))
    return rows.groupBy("stay_id", "itemid").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(flag == "low").alias("low"),
        F.count_if(flag == "normal").alias("normal"),
        F.count_if(flag == "high").alias("high"),
        F.count_if(flag == "unknown").alias("unknown"),
    )


def duplicate_minute_keys(fact: DataFrame) -> DataFrame:
    """(stay, item, minute key) combinations held by two or more readings."""
    rows = fact.where(F.col("stay_id").isNotNull() & F.col("timekey").isNotNull())
    counted = rows.groupBy("stay_id", "itemid", "timekey").agg(F.count(F.lit(1)).alias("readings"))
    return counted.where(F.col("readings") >= 2)


def vital_signs_hourly(fact: DataFrame) -> DataFrame:
    """Per stay, item and hour of the compressed axis: reading counts and value range.

    ``readings`` counts all rows (repeats included), ``valued`` those with a
    value; least, greatest and mean ignore missing values. A partial hash
    aggregate: long stays and frequent items are combined map-side.
    """
    rows = fact.where(F.col("stay_id").isNotNull() & F.col("timekey").isNotNull())
    hour_key = floor_div(F.col("timekey"), 10_000_000) * F.lit(10_000_000)
    return rows.groupBy("stay_id", "itemid", key_to_minute_start(hour_key).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("value_of_measurements").alias("valued"),
        F.min("value_of_measurements").alias("min_value"),
        F.max("value_of_measurements").alias("max_value"),
        F.avg("value_of_measurements").alias("mean_value"),
    )


__all__ = [
    "BP_COLUMNS",
    "DIM_TIME_COLUMNS",
    "PRESSURE_ITEMS",
    "PRESSURE_TYPES",
    "Star",
    "abnormal_readings_per_stay",
    "align_pressure_triplets",
    "blood_pressure_all_stays",
    "blood_pressure_report",
    "blood_pressure_report_aligned",
    "case_label",
    "duplicate_minute_keys",
    "stay_readings",
    "vital_flag",
    "vital_sign_report",
    "vital_signs_hourly",
]


def lab_abnormal_flags(labevents: DataFrame) -> DataFrame:
    """Count silver lab results per patient and item, judged by the range of their own row.

    A value beyond a known bound is low or high, one within two known bounds is
    normal, anything else is unknown. A value equal to a bound is within it.
    """
    value, lower, upper = F.col("valuenum"), F.col("ref_range_lower"), F.col("ref_range_upper")
    verdict = (
        F.when(value.isNull(), "unknown")
        .when(value < lower, "low")
        .when(value > upper, "high")
        .when(lower.isNotNull() & upper.isNotNull(), "normal")
        .otherwise("unknown")
    )
    counts = [F.count_if(F.col("verdict") == name).alias(name) for name in ("low", "normal", "high", "unknown")]
    return labevents.withColumn("verdict", verdict).groupBy("subject_id", "itemid").agg(F.count("*").alias("readings"), *counts)
