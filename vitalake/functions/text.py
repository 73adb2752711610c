"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trim_spaces(c: Column | str) -> Column:
    """Strip U+0020 spaces at both ends; tabs and other blanks stay, case is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(" "))


def trim_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Trim the listed string columns in one projection, keeping column order."""
    return df.withColumns({name: trim_spaces(name) for name in columns})
