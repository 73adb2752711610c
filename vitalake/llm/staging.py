"""Tables an operator writes between its steps, in the shared folder of the cluster."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.session import new_run_folder, remove_folder

#: Rows of a narrow table that every executor can hold; about 50 MB of ids and numbers.
HELD_ROWS = 1_000_000
_collected: list[list[str]] = []


def stage(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees: work is not
    repeated, and a lost executor costs no more than its own tasks. With
    ``partition_by`` each value of that column gets a folder of its own.
    """
    path = new_run_folder(df.sparkSession, label)
    if _collected:
        _collected[-1].append(path)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def removing_staged(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are staged inside, once whatever was made from them is written."""
    _collected.append([])
    try:
        yield
    finally:
        for path in _collected.pop():
            remove_folder(spark, path)


def held_if_small(narrow: DataFrame, label: str) -> DataFrame:
    """A narrow table for a join, staged; sent whole to every executor if its counted rows are few enough."""
    staged = stage(narrow, label)
    return F.broadcast(staged) if staged.count() <= HELD_ROWS else staged


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name
