"""Comparing a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb

RAW_TABLES = [
    "patients",
    "admissions",
    "icustays",
    "d_items",
    "chartevents",
    "labevents",
    "omr",
    "cdc_messages",
]


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, json_columns: bool):
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, bool):
        return value
    if hasattr(value, "is_integer") and not isinstance(value, int):  # Decimal
        return round(float(value), 6)
    if json_columns and isinstance(value, str) and value[:1] in "{[":
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def rows_of(records, json_columns: bool = False) -> Counter:
    return Counter(tuple(_norm(v, json_columns) for v in row) for row in records)


def spark_rows(df, json_columns: bool = False) -> Counter:
    return rows_of([tuple(r) for r in df.collect()], json_columns)


def sql_rows(con, sql: str, json_columns: bool = False) -> Counter:
    return rows_of(con.execute(sql).fetchall(), json_columns)


def difference(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"spark-only {len(list((left - right).elements()))}: {only_left}\nsql-only {len(list((right - left).elements()))}: {only_right}"
