"""Expectations on raw tables, checked before cleaning.

Each table is read once: every row gets the list of checks it fails, the counts
are taken as the rows pass, and failing rows go to quarantine with their lists.
The raw tables stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from vitalake.functions.timeline import AXIS_FROM
from vitalake.sources.lake import Lake

REPORT_SCHEMA = "table_name string, check_name string, column_name string, checked_rows bigint, failed_rows bigint, passed boolean"


@dataclass(frozen=True)
class Expectations:
    """What is expected of one table's columns. ``reference`` maps a column to the table whose key it refers to."""

    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    reference: tuple[tuple[str, str], ...] = ()
    in_window: tuple[str, ...] = ()

    def checks(self) -> list[tuple[str, str]]:
        """(check, column) in order."""
        columns = {"not_null": self.not_null, "unique": self.unique, "reference": [c for c, _ in self.reference], "in_window": self.in_window}
        return [(check, column) for check, names in columns.items() for column in names]


EXPECTATIONS = {
    "patients": Expectations(not_null=("subject_id", "gender", "anchor_age", "anchor_year"), unique=("subject_id",), in_window=("dod",)),
    "icustays": Expectations(
        not_null=("stay_id", "subject_id", "hadm_id"),
        unique=("stay_id",),
        reference=(("subject_id", "patients"),),
        in_window=("intime", "outtime"),
    ),
    "d_items": Expectations(not_null=("itemid", "label", "linksto", "category"), unique=("itemid",)),
    "chartevents": Expectations(
        not_null=("subject_id", "stay_id", "itemid"),
        reference=(("subject_id", "patients"), ("stay_id", "icustays"), ("itemid", "d_items")),
        in_window=("charttime", "storetime"),
    ),
}


def with_failed_checks(table: DataFrame, expected: Expectations, owner: Callable[[str], DataFrame]) -> DataFrame:
    """The table with ``failed_checks``, a list of ``check:column`` per row.

    All checks but ``not_null`` pass over nulls. A value that stands in several rows
    fails ``unique`` in each of them. Looked-up keys have one row each, so no row is
    repeated; a hot key costs nothing where the keys are few enough to be broadcast,
    and is split by adaptive execution where they are not.
    """
    first, last = (F.lit(edge).cast("timestamp") for edge in AXIS_FROM)
    failed: dict[tuple[str, str], Column] = {("not_null", c): F.col(c).isNull() for c in expected.not_null}
    rows = table
    for column in expected.unique:
        repeated = table.where(F.col(column).isNotNull()).groupBy(F.col(column)).agg((F.count("*") > 1).alias(f"_repeated_{column}"))
        rows = rows.join(repeated, column, "left")
        failed["unique", column] = F.coalesce(f"_repeated_{column}", F.lit(False))
    for column, name in expected.reference:
        keys = owner(name).select(column).dropna().distinct().withColumn(f"_found_{column}", F.lit(True))
        rows = rows.join(keys, column, "left")
        failed["reference", column] = F.col(column).isNotNull() & F.col(f"_found_{column}").isNull()
    for column in expected.in_window:
        failed["in_window", column] = F.coalesce(~F.col(column).cast("timestamp").between(first, last), F.lit(False))
    names = [F.when(failed[check], F.lit(":".join(check))) for check in expected.checks()]
    return rows.select(*table.columns, F.array_compact(F.array(*names)).alias("failed_checks"))


def check_tables(lake: Lake, read: Callable[[str], DataFrame], expectations: dict[str, Expectations] = EXPECTATIONS) -> DataFrame:
    """Check every table that ``read`` returns by name; one row per check.

    Rows that fail any check replace the lake's table ``quarantine.<table>``.
    """
    report = []
    for name, expected in expectations.items():
        checks, counted = expected.checks(), Observation()
        judged = with_failed_checks(read(name), expected, read)
        counts = [F.count("*").alias("rows"), *[F.count(column).alias(f"known_{column}") for column in {c for _, c in checks}]]
        counts += [F.count_if(F.array_contains("failed_checks", ":".join(check))).alias(":".join(check)) for check in checks]
        lake.overwrite(judged.observe(counted, *counts).where(F.size("failed_checks") > 0), "quarantine", name)
        found = counted.get
        for check, column in checks:
            failures = found[f"{check}:{column}"]
            report.append((name, check, column, found["rows" if check == "not_null" else f"known_{column}"], failures, failures == 0))
    return lake.spark.createDataFrame(report, REPORT_SCHEMA)
