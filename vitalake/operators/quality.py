"""Data-quality checks: null profiles, join diagnostics, star integrity, layer reconciliation.

Each check is one aggregation job over pre-aggregated inputs: keys are
counted per side first (partial hash aggregates, so a hot key sends one row
per map task), and sides are compared through a full outer join of those
small count tables instead of joining raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.operators.cleaning import SilverRule


def column_null_profile(df: DataFrame) -> DataFrame:
    """Total, non-null and null counts for every column, in one pass.

    Empty strings and NaN are values, not nulls.
    """
    counts = [F.count(F.lit(1)).alias("__total")] + [
        F.count(F.col(f"`{name}`")).alias(f"nn_{i}") for i, name in enumerate(df.columns)
    ]
    one_row = df.agg(*counts)
    pairs = [F.struct(F.lit(name).alias("column_name"), F.col(f"nn_{i}").alias("non_null")) for i, name in enumerate(df.columns)]
    exploded = one_row.select(F.col("__total").alias("total"), F.explode(F.array(*pairs)).alias("p"))
    return exploded.select(
        F.col("p.column_name").alias("column_name"),
        F.col("total"),
        F.col("p.non_null").alias("non_null"),
        (F.col("total") - F.col("p.non_null")).alias("nulls"),
    )


def _key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias(name))


def _compare_keys(left: DataFrame, right: DataFrame, key_left: str, key_right: str) -> DataFrame:
    """One row per key value of either side with its row count on each side (null-safe)."""
    lc = _key_counts(left, key_left, "ln").alias("l")
    rc = _key_counts(right, key_right, "rn").alias("r")
    return lc.join(rc, F.col("l.k").eqNullSafe(F.col("r.k")), "full").select(
        F.coalesce(F.col("l.k"), F.col("r.k")).alias("k"),
        (F.col("l.k").isNull() & F.col("l.ln").isNotNull()).alias("left_null"),
        (F.col("r.k").isNull() & F.col("r.rn").isNotNull()).alias("right_null"),
        F.col("l.ln").alias("ln"),
        F.col("r.rn").alias("rn"),
    )


def join_diagnostics(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Why a join is empty or short, in one row.

    total, non_null_keys, null_keys (left side), the key's type on each side,
    joined_rows (inner equi-join: nulls never match, repeated keys multiply)
    and shared_keys (distinct values on both sides, null counting as a value).
    """
    keys = _compare_keys(left, right, key, key)
    left_type = left.schema[key].dataType.simpleString()
    right_type = right.schema[key].dataType.simpleString()
    zero = F.lit(0).cast("long")
    return keys.agg(
        F.coalesce(F.sum("ln"), zero).cast("long").alias("total"),
        F.coalesce(F.sum(F.when(~F.col("left_null"), F.col("ln"))), zero).cast("long").alias("non_null_keys"),
        F.coalesce(F.sum(F.when(F.col("left_null"), F.col("ln"))), zero).cast("long").alias("null_keys"),
        F.lit(left_type).alias("left_type"),
        F.lit(right_type).alias("right_type"),
        F.coalesce(F.sum(F.when(~F.col("left_null") & ~F.col("right_null"), F.col("ln") * F.col("rn"))), zero)
        .cast("long")
        .alias("joined_rows"),
        F.count_if(F.col("ln").isNotNull() & F.col("rn").isNotNull()).cast("long").alias("shared_keys"),
    )


def star_integrity(fact: DataFrame, dims: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Duplicate natural keys and fact rows without a dimension row, one row per ``(name, key, dimension)``.

    Keys are whole numbers. The fact is read once: its keys become rows, which
    are counted per dimension and key together with the dimensions' own rows.
    """

    def counted(place: int, value, fact_rows: int, dim_rows: int):
        return F.struct(
            F.lit(place).alias("place"),
            value.cast("long").alias("k"),
            F.lit(fact_rows).cast("long").alias("fn"),
            F.lit(dim_rows).cast("long").alias("dn"),
        )

    fact_keys = fact.select(F.inline(F.array(*[counted(i, F.col(key), 1, 0) for i, (_, key, _) in enumerate(dims)])))
    dim_keys = [dim.select(counted(i, F.col(key), 0, 1).alias("c")).select("c.*") for i, (_, key, dim) in enumerate(dims)]
    # Rows that count nothing, so that an empty dimension of an empty fact is reported too.
    nothing = fact.sparkSession.range(len(dims)).select(
        F.col("id").cast("int").alias("place"), F.lit(None).cast("long").alias("k"), *[F.lit(0).cast("long").alias(n) for n in ("fn", "dn")]
    )
    rows = reduce(DataFrame.unionByName, [fact_keys, *dim_keys, nothing])
    keys = rows.groupBy("place", "k").agg(F.sum("fn").alias("fn"), F.sum("dn").alias("dn"))
    known = F.col("k").isNotNull()
    found = keys.groupBy("place").agg(
        F.sum("dn").alias("dim_rows"),
        F.count_if(F.col("dn") > 1).alias("duplicate_keys"),
        (F.sum("dn") - F.count_if(F.col("dn") > 0)).alias("extra_rows"),
        F.sum(F.when(known & (F.col("dn") == 0), F.col("fn")).otherwise(0)).alias("orphan_facts"),
        F.sum(F.when(~known, F.col("fn")).otherwise(0)).alias("null_key_facts"),
    )
    names, key_columns = (F.array(*[F.lit(dim[i]) for dim in dims]) for i in (0, 1))
    return found.select(
        names[F.col("place")].alias("dimension"), key_columns[F.col("place")].alias("key_column"), *found.columns[1:]
    )


def reconcile_layer(raw: DataFrame, rule: SilverRule) -> DataFrame:
    """Row counts from raw to silver for one table, in one aggregation.

    raw_rows = repeat_rows + null_key_rows + silver_rows. The repeat count is
    taken on the rows the rule deduplicates (after its patch step).
    """
    zero = F.lit(0).cast("long")
    if rule.dedup:
        distinct = rule.prepared(raw).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
        counts = distinct.agg(
            F.coalesce(F.sum("n"), zero).cast("long").alias("raw_rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            F.count_if(rule.keys_present()).cast("long").alias("silver_rows"),
        )
    else:
        counts = raw.agg(
            F.count(F.lit(1)).cast("long").alias("raw_rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            F.count_if(rule.keys_present()).cast("long").alias("silver_rows"),
        )
    return counts.select(
        F.lit(rule.table).alias("table_name"),
        "raw_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("repeat_rows"),
        (F.col("distinct_rows") - F.col("silver_rows")).alias("null_key_rows"),
        "silver_rows",
    )
