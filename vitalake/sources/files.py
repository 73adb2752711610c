"""File jobs: CSV folders to Parquet, smoke counts over CSV, batch appends to a table."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# CSV text is read exactly: no trimming, a quote inside quoted text is doubled, empty unquoted fields are null.
_EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """The data files of a folder (listing only; no data is read)."""
    return sorted(spark.read.format("text").load(folder).inputFiles())


def csv_header_matches(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Whether a CSV file's header names equal the schema's names, in order.

    Reads the header line only.
    """
    header = spark.read.options(header="true", inferSchema="false", **_EXACT_TEXT).csv(path).columns
    return header == schema.fieldNames()


def csv_scan(spark: SparkSession, paths: list[str] | str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header line (gzip is recognised by extension).

    With a schema, values are typed by it; without one, types are inferred
    from the text (a full extra pass - avoid on large inputs).
    """
    reader = spark.read.options(header="true", **_EXACT_TEXT)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(paths)


def csv_folder_to_parquet(spark: SparkSession, folder: str, schema: T.StructType, target: str) -> list[str]:
    """Convert every conforming CSV file of ``folder`` into one Parquet folder.

    Files whose header names differ from the schema are rejected and not read;
    the rejected paths are returned. The target folder is replaced. Header
    checks read one line per file and run as concurrent small Spark jobs.
    """
    files = csv_files(spark, folder)
    with ThreadPoolExecutor(max_workers=max(1, min(16, len(files)))) as pool:
        matches = list(pool.map(lambda f: csv_header_matches(spark, f, schema), files))
    accepted = [f for f, ok in zip(files, matches) if ok]
    rejected = [f for f, ok in zip(files, matches) if not ok]
    for path in rejected:
        log.warning("rejected %s: header does not match the schema", path)
    if accepted:
        df = csv_scan(spark, accepted, schema)
    else:
        df = spark.createDataFrame([], schema)
    df.write.mode("overwrite").parquet(target)
    return rejected


def csv_count_by_column(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Rows per value of one column of a CSV folder read with inferred types."""
    return csv_scan(spark, folder).groupBy(column).count().withColumnRenamed("count", "row_count")


def declare_table(spark: SparkSession, name: str, schema: T.StructType, location: str, file_format: str = "parquet") -> None:
    """Declare an empty table with a fixed schema at ``location``; the name must be new."""
    if spark.catalog.tableExists(name):
        raise ValueError(f"table {name} already exists")
    spark.catalog.createTable(name, path=location, source=file_format, schema=schema)


def append_files(spark: SparkSession, name: str, paths: list[str], file_format: str = "parquet") -> list[str]:
    """Load files into a declared table one insert at a time, in order.

    Each file is one append, matched to the table's columns by name and cast
    to their types. A file missing a declared column fails its insert and adds
    nothing; the failed paths are returned and the other files still load.
    """
    columns = spark.table(name).schema
    failed = []
    for path in paths:
        batch = spark.read.format(file_format).load(path)
        missing = [f.name for f in columns if f.name not in batch.columns]
        if missing:
            log.warning("insert of %s failed: missing columns %s", path, missing)
            failed.append(path)
            continue
        batch.select(*[batch[f.name].cast(f.dataType).alias(f.name) for f in columns]).write.insertInto(name)
    return failed
