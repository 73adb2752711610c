"""Raw source tables: one Parquet table per name inside a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class RawTables:
    """Reads raw tables ``<folder>/<name>.parquet`` with their own schemas.

    Reads are lazy; filters and projections applied later reach the Parquet
    scan (``PushedFilters`` and ``ReadSchema`` in the plan).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
