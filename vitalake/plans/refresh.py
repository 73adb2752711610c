"""Loads after the first one: every layer of the star follows its source.

Event tables grow and carry the time of storing; all other tables are compared
by key. Silver and gold are then made from the bronze pieces that are new to
them. The result is what a full load of the same source would give, except that
fact IDs continue after the greatest one given so far.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalake.operators import star
from vitalake.operators.cleaning import SILVER_RULES
from vitalake.sources.increments import append_new_rows, derive, merge_changed_keys
from vitalake.sources.ingest import DEFAULT_SOURCE_SYSTEM, LINEAGE_COLUMNS, lineage_columns
from vitalake.sources.jdbc import Connection, SplitSpec, jdbc_scan
from vitalake.sources.lake import Lake

FACT = "fact_icu_vital_sign_event"


@dataclass(frozen=True)
class SourceTable:
    """How a source table is read and how its new rows are told: by ``key``, or by a time ``progress`` that only grows."""

    key: str | None = None
    progress: str | None = None
    fetch_size: int = 10_000
    split: SplitSpec | None = None

    def scan(self, spark: SparkSession, conn: Connection, name: str) -> DataFrame:
        """The table in its database; conditions on it are evaluated there."""
        return jdbc_scan(spark, conn, name, self.fetch_size, self.split)


SOURCE_TABLES = {
    "patients": SourceTable(key="subject_id"),
    "icustays": SourceTable(key="stay_id", fetch_size=20_000, split=SplitSpec("stay_id", 30_000_000, 40_000_000, 2)),
    "d_items": SourceTable(key="itemid"),
    "chartevents": SourceTable(
        progress="storetime", fetch_size=50_000, split=SplitSpec("charttime", "2100-07-25 00:00:00", "2220-07-26 16:00:00", 200)
    ),
}
#: Gold dimension, its source table, its projection of the silver table and its key.
DIMENSIONS = {
    "patients": ("dim_patient", star.dim_patient),
    "icustays": ("dim_icu_stay", star.dim_icu_stay),
    "d_items": ("dim_event_type", star.dim_event_type),
}


def refresh_star(lake: Lake, sources: dict[str, DataFrame], at: datetime, system: str = DEFAULT_SOURCE_SYSTEM) -> dict[str, int]:
    """Bring bronze, silver and gold up to date with the given source tables.

    Returns how many pieces were written per ``layer.table``; a repeated load writes none.
    """
    written: dict[str, int] = {}
    for name, source in sources.items():
        settings = SOURCE_TABLES[name]

        def stamp(rows: DataFrame, name: str = name) -> DataFrame:
            return lineage_columns(rows, system, name, at)

        if settings.progress:
            written[f"bronze.{name}"] = int(append_new_rows(lake, source, "bronze", name, settings.progress, stamp))
        else:
            written[f"bronze.{name}"] = len(merge_changed_keys(lake, source, "bronze", name, settings.key, stamp))

        def clean(rows: DataFrame, mark: str | None, name: str = name) -> DataFrame:
            return SILVER_RULES[name].apply(rows.drop(*LINEAGE_COLUMNS))

        written[f"silver.{name}"] = derive(lake, ("bronze", name), ("silver", name), clean, settings.key)
        if name in DIMENSIONS:
            gold, project = DIMENSIONS[name]
            written[f"gold.{gold}"] = derive(lake, ("silver", name), ("gold", gold), lambda rows, mark, project=project: project(rows), settings.key)
        else:
            written[f"gold.{FACT}"] = derive(lake, ("silver", name), ("gold", FACT), numbered_readings, mark="ID")
    return written


def numbered_readings(silver_chartevents: DataFrame, last_id: str | None) -> DataFrame:
    """New fact rows, numbered on from ``last_id``."""
    fact = star.fact_vital_signs(silver_chartevents).withColumn("ID", F.col("ID") + int(last_id or 0))
    return fact.sortWithinPartitions("subject_id", "stay_id")


def stays_with_readings(lake: Lake) -> DataFrame:
    """Every stay of the stored star with its number of vital readings and the latest one's minute key."""
    readings = lake.read("gold", FACT).groupBy("stay_id").agg(F.count("*").alias("readings"), F.max("timekey").alias("last_timekey"))
    return lake.read("gold", "dim_icu_stay").join(readings, "stay_id", "left").fillna(0, ["readings"])
