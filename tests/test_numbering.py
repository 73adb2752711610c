"""Dense numbering that splits hot keys across tasks (on generated rows)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitalake.operators.numbering import dense_ids_by_key, rank_within_groups


def _check_dense(rows):
    ids = sorted(r.ID for r in rows)
    assert ids == list(range(1, len(rows) + 1))
    by_key = sorted(rows, key=lambda r: r.ID)
    keys = [r.k for r in by_key]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 3)), min_size=0, max_size=60))
def test_ids_are_dense_and_follow_the_key(spark, data):
    df = spark.createDataFrame(data, "k long, v long").repartition(3)
    _check_dense(dense_ids_by_key(df, "k", salts=4).collect())


def test_hot_key_is_split_and_repeatable(spark):
    # one key holds most rows, with exact repeats
    rows = [(1, i % 7) for i in range(500)] + [(2, 1), (0, 3), (0, 3)]
    df = spark.createDataFrame(rows, "k long, v long")
    first = dense_ids_by_key(df, "k", salts=16)
    _check_dense(first.collect())
    again = dense_ids_by_key(df.repartition(5), "k", salts=16)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_rank_within_groups_follows_order_across_buckets(spark):
    rows = [("a", t, t // 10) for t in range(95)] + [("b", t, t // 10) for t in (5, 3, 40)]
    df = spark.createDataFrame(rows, "g string, t long, h long")
    ranked = rank_within_groups(df, ["g"], F.col("h"), [F.col("t")], "rank").collect()
    for group in ("a", "b"):
        ordered = sorted((r.t, r.rank) for r in ranked if r.g == group)
        assert [rank for _, rank in ordered] == list(range(1, len(ordered) + 1))


def test_rank_keeps_rows_with_null_groups(spark):
    rows = [(None, 3, 0), (None, 1, 0), ("a", 2, 0)]
    df = spark.createDataFrame(rows, "g string, t long, h long")
    ranked = rank_within_groups(df, ["g"], F.col("h"), [F.col("t")], "rank").collect()
    assert sorted((r.g or "", r.t, r.rank) for r in ranked) == [("", 1, 1), ("", 3, 2), ("a", 2, 1)]
