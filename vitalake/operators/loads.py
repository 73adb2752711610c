"""Comparing and combining loads of one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.sources.ingest import LINEAGE_COLUMNS


def incremental_diff(old: DataFrame, new: DataFrame, key: str, ignore: tuple[str, ...] = LINEAGE_COLUMNS) -> DataFrame:
    """Keys inserted, updated or deleted between two loads of a keyed table.

    A full outer join on the key (one shuffle of both loads by key) compares
    every column except ``ignore`` null-safely; keys whose rows are equal do
    not appear. ``change`` is 'insert', 'delete' or 'update'.
    """
    compared = [c for c in old.columns if c != key and c not in ignore and c in new.columns]
    o = old.select(key, *compared).withColumn("__present", F.lit(True)).alias("o")
    n = new.select(key, *compared).withColumn("__present", F.lit(True)).alias("n")
    joined = o.join(n, F.col(f"o.{key}").eqNullSafe(F.col(f"n.{key}")), "full")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"o.`{c}`").eqNullSafe(F.col(f"n.`{c}`"))
    change = (
        F.when(F.col("o.__present").isNull(), F.lit("insert"))
        .when(F.col("n.__present").isNull(), F.lit("delete"))
        .when(~same, F.lit("update"))
    )
    return joined.select(F.coalesce(F.col(f"o.{key}"), F.col(f"n.{key}")).alias(key), change.alias("change")).where(
        F.col("change").isNotNull()
    )


def schema_evolving_union(*loads: DataFrame) -> DataFrame:
    """All rows of loads whose columns were added or dropped over time.

    Columns are the union by name in first-seen order; a column a load lacks
    is null in its rows.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), loads)
