"""Dense numbering of large tables without funnelling rows into one task.

A plain ``row_number()`` over an unpartitioned window moves every row to a
single task, and a window partitioned by a hot key (one patient or stay that
holds a large share of all rows) sorts that key's rows in one task. Both
operators here split the work into (key, bucket) windows and compute where
each bucket starts from a small table of bucket counts:

1. count rows per (key, bucket) - a partial hash aggregate, small output;
2. running sums over those counts give each bucket's offset; where all keys
   follow one another, first within ranges of keys, then over one row per range;
3. join the offsets back (AQE broadcasts them when they are small) and add a
   ``row_number()`` within each (key, bucket) window.

The large table is shuffled once, by (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.session import new_run_folder

_GROUP = "_nb_group"
_HASH = "_nb_hash"
_COUNT = "_nb_count"
_OFFSET = "_nb_offset"
_RANGE = "_nb_range"
_RANGE_OFFSET = "_nb_range_offset"


def _preceding_sum(count: str, order: list[str], partition: list[str] | None = None) -> Column:
    window = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    if partition:
        window = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(count).over(window), F.lit(0)).cast("long")


def dense_ids_by_key(df: DataFrame, key: str, id_col: str = "ID", salts: int = 64) -> DataFrame:
    """Number all rows 1..N so that a row with a smaller ``key`` gets a smaller ID.

    Rows of one key get a contiguous block of IDs in a repeatable order (a
    hash bucket of the whole row, then the row hash, then all columns). Each
    key is split into at most ``salts`` buckets by that row hash, so a key
    holding a third of the table is numbered by up to ``salts`` tasks.

    The counts per key and bucket are written once, in ranges of keys, so that a
    range's number stays the same however often it is read. The only single-task
    step is a running sum over one row per range. A null key sorts first.
    """
    columns = df.columns
    salted = df.withColumn(_HASH, F.xxhash64(*columns)).withColumn(_GROUP, F.struct(F.col(key).alias("key"), F.pmod(_HASH, F.lit(salts)).alias("bucket")))
    counts = salted.groupBy(_GROUP).agg(F.count(F.lit(1)).alias(_COUNT)).repartitionByRange(f"{_GROUP}.key")
    path = new_run_folder(df.sparkSession, "key-counts")
    counts.withColumn(_RANGE, F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    ranges = ranged.groupBy(_RANGE).agg(F.sum(_COUNT).alias(_COUNT)).select(_RANGE, _preceding_sum(_COUNT, [_RANGE]).alias(_RANGE_OFFSET))
    within_range = ranged.select(_RANGE, _GROUP, _preceding_sum(_COUNT, [_GROUP], [_RANGE]).alias(_OFFSET))
    offsets = within_range.join(ranges, _RANGE).select(_GROUP, (F.col(_OFFSET) + F.col(_RANGE_OFFSET)).alias(_OFFSET))

    # the row hash orders almost every pair by itself; the columns only break hash ties
    order = [F.col(_HASH), *[F.col(f"`{c}`").asc_nulls_last() for c in columns]]
    return _numbered(salted, offsets, order, id_col).select(id_col, *columns)


def _numbered(rows: DataFrame, offsets: DataFrame, order: list[Column], number: str) -> DataFrame:
    """Number the rows of each group from its offset on.

    Groups are structs: those that hold null are equal too, so the join and the
    window group rows alike and share one shuffle.
    """
    r, o = rows.alias("r"), offsets.alias("o")
    joined = r.join(o, F.col(f"r.{_GROUP}") == F.col(f"o.{_GROUP}")).select("r.*", f"o.{_OFFSET}")
    return joined.withColumn(number, (F.col(_OFFSET) + F.row_number().over(Window.partitionBy(_GROUP).orderBy(*order))).cast("long"))


def rank_within_groups(
    df: DataFrame,
    groups: list[str],
    bucket: Column,
    order: list[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col``: 1..n within each group, in ``order``.

    ``bucket`` must not decrease along ``order`` within a group (for example
    the hour of a time that leads the order). Each group is split into its
    buckets, so a very long group is ranked by many tasks; bucket offsets come
    from a running sum over the small (group, bucket) count table. A null
    group value forms a group of its own, and a null bucket sorts first.
    """
    columns = df.columns
    with_group = df.withColumn(_GROUP, F.struct(*[F.col(name).alias(f"g{i}") for i, name in enumerate(groups)], bucket.alias("bucket")))
    counts = with_group.groupBy(_GROUP).agg(F.count(F.lit(1)).alias(_COUNT))
    same_group = [f"{_GROUP}.g{i}" for i in range(len(groups))]
    offsets = counts.select(_GROUP, _preceding_sum(_COUNT, [f"{_GROUP}.bucket"], same_group).alias(_OFFSET))
    return _numbered(with_group, offsets, order, rank_col).select(*columns, rank_col)
