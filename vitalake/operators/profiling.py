"""Profiles of columns and items: split-column ranges, quantiles, reading counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_micros(df: DataFrame, column: str) -> DataFrame:
    kind = df.schema[column].dataType.simpleString()
    if kind.startswith("timestamp"):
        value = F.unix_micros(F.col(column).cast("timestamp"))
    elif kind == "date":
        value = F.unix_date(F.col(column)).cast("long")
    else:
        value = F.col(column).cast("long")
    return df.select(value.alias("v"))


def split_column_profile(spark: SparkSession, df: DataFrame, column: str, n: int = 200) -> DataFrame:
    """Bounds, nulls, distinct count and rows per equal-width range of a split column.

    Values are compared as whole microseconds (timestamps), days (dates) or
    integers. A value falls in bucket ``floor(n * (v - lo) / (hi - lo)) + 1``,
    with ``hi`` in bucket ``n``; every bucket 1..n is listed, empty ones too,
    plus a bucket-null row counting nulls. Two jobs: one aggregate for the
    bounds (a single row to the driver), one for the bucket counts.
    """
    kind = df.schema[column].dataType.simpleString()
    values = _as_micros(df, column)
    stats = values.agg(
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
        F.count_distinct("v").alias("distinct"),
    ).first()
    lo, hi, nulls, distinct = stats["lo"], stats["hi"], stats["nulls"], stats["distinct"]
    every = spark.range(1, n + 1).select(F.col("id").cast("int").alias("bucket"))
    present = values.where(F.col("v").isNotNull())
    if lo is None:
        counted = spark.createDataFrame([], "bucket int, row_count long")
    else:
        span = max(hi - lo, 1)
        offset = (F.col("v") - F.lit(lo)).cast("decimal(38,0)")
        bucket = F.least(F.call_function("div", offset * F.lit(n), F.lit(span)).cast("int") + 1, F.lit(n))
        counted = present.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("row_count"))
    filled = every.join(counted, "bucket", "left").select(
        "bucket", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )
    null_row = spark.createDataFrame([(None, int(nulls))], "bucket int, row_count long")
    rows = filled.unionByName(null_row)

    out_type = "timestamp" if kind.startswith("timestamp") else ("date" if kind == "date" else "bigint")
    to_value = _from_micros(kind)

    def edge(steps):
        if lo is None:
            return F.lit(None).cast(out_type)
        start = F.lit(lo) + F.call_function("div", steps.cast("decimal(38,0)") * F.lit(hi - lo), F.lit(n))
        return F.when(F.col("bucket").isNotNull(), to_value(start))

    def bound(v):
        return to_value(F.lit(v).cast("long")) if v is not None else F.lit(None).cast(out_type)

    return rows.select(
        F.col("bucket").cast("int").alias("bucket"),
        edge(F.col("bucket") - 1).alias("range_start"),
        edge(F.col("bucket")).alias("range_end"),
        F.col("row_count").cast("long").alias("row_count"),
        bound(lo).alias("column_min"),
        bound(hi).alias("column_max"),
        F.lit(int(nulls)).cast("long").alias("null_count"),
        F.lit(int(distinct)).cast("long").alias("distinct_count"),
    )


def _from_micros(kind: str):
    if kind.startswith("timestamp"):
        return F.timestamp_micros
    if kind == "date":
        return lambda c: F.date_from_unix_date(c.cast("int"))
    return lambda c: c


def split_column_quantiles(df: DataFrame, column: str, n: int = 200, accuracy: int = 10_000) -> DataFrame:
    """Approximate k/n quantiles (k = 1..n-1) of a column's non-null values.

    ``percentile_approx`` merges per-partition sketches, so no value is
    gathered anywhere; rank error is at most 1/accuracy of the count.
    """
    fractions = [k / n for k in range(1, n)]
    bounds = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, fractions, accuracy).alias("bounds")
    )
    return bounds.select(F.posexplode("bounds").alias("pos", "bound")).select(
        (F.col("pos") + 1).cast("int").alias("k"), "bound"
    )


def distinct_subjects_per_item_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct subjects per item (relative std. error ``rsd``)."""
    return events.groupBy("itemid").agg(
        F.approx_count_distinct("subject_id", rsd).cast("long").alias("subjects_estimate")
    )


def readings_per_item(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Readings and distinct subjects per charted item, labelled from the dictionary.

    The label is the smallest one the dictionary holds for the item (null if
    none). The dictionary side is pre-aggregated to one row per item.
    """
    counts = events.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("subject_id").alias("subjects")
    )
    labels = dictionary.groupBy("itemid").agg(F.min("label").alias("label"))
    return counts.join(labels, "itemid", "left").select(
        "itemid", "label", F.col("readings").cast("long"), F.col("subjects").cast("long")
    )
