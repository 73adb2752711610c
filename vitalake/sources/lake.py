"""The layered lake: bronze, silver and gold tables as Parquet folders.

A :class:`Lake` is rooted in one folder; a table's rows lie in *pieces*, folders
below ``<root>/<layer>/<name>``. Each write makes new pieces and then a new
version, a one-row marker that names the pieces readers see. So a failed write
leaves the earlier rows as they were, and a write that adds or replaces a few
pieces (:mod:`vitalake.sources.increments`) leaves the others untouched.

Replaced pieces stay for readers that still use them. A lake removes those that
it wrote itself once they have been replaced for ``keep_replaced`` seconds;
:meth:`Lake.replaced_pieces` lists all others for whoever looks after the storage.
Tables can also be registered in the session catalog under a name so that SQL
and reports read them by name without copying data.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake.session import remove_folder

log = logging.getLogger(__name__)

_VERSION = "written_ns long, schema string, mark string, pieces array<struct<path: string, part: int, sources: array<string>>>"
# Standard CSV quoting; text may hold line breaks. The null marker cannot occur in text, so an empty field stays null and "" stays empty.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass
class WriteResult:
    """What a counted write reports."""

    path: str
    records: int
    seconds: float


@dataclass(frozen=True)
class Piece:
    """Some rows of a table: the folder that holds them, or None if there are none.

    ``part`` is the number of the hash part its keys belong to, if the table is
    cut by key; ``sources`` are the pieces of other tables it was made from.
    """

    path: str | None
    part: int | None = None
    sources: tuple[str, ...] = ()


@dataclass(frozen=True)
class Version:
    """What readers see of a table; ``mark`` says how far its source has been read."""

    schema: T.StructType
    pieces: tuple[Piece, ...]
    mark: str | None = None


class Lake:
    """Versioned Parquet tables under ``root/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet", keep_replaced: float = 3600):
        self.spark = spark
        self.root = root.rstrip("/")
        self.format = file_format
        self.keep_replaced = keep_replaced
        self._written: set[str] = set()
        self._committed: dict[tuple[str, str], tuple[Piece, ...]] = {}
        self._replaced: dict[str, float] = {}
        self._removed: set[str] = set()

    def path(self, layer: str, name: str) -> str:
        """The data folder of a table that was written in one piece."""
        (piece,) = self.version(layer, name).pieces
        return piece.path

    def _versions(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}/versions"

    def new_folder(self, layer: str, name: str) -> str:
        """A folder for new rows of a table; readers do not see it before :meth:`commit` names it."""
        path = f"{self.root}/{layer}/{name}/data-{uuid.uuid4().hex}"
        self._written.add(path)
        return path

    def newest(self, layer: str, name: str) -> Version | None:
        """The newest complete version of a table; None if it was never written."""
        try:
            versions = self.spark.read.schema(_VERSION).parquet(f"{self._versions(layer, name)}/*")
        except AnalysisException:
            return None
        row = versions.orderBy(F.desc("written_ns")).first()
        if row is None:
            return None
        pieces = tuple(Piece(p.path, p.part, tuple(p.sources)) for p in row.pieces)
        return Version(T.StructType.fromJson(json.loads(row.schema)), pieces, row.mark)

    def version(self, layer: str, name: str) -> Version:
        found = self.newest(layer, name)
        if found is None:
            raise LookupError(f"{self.root} has no table {layer}.{name}")
        return found

    def commit(self, layer: str, name: str, version: Version) -> None:
        """Let readers see ``version`` from now on."""
        pieces = [(p.path, p.part, list(p.sources)) for p in version.pieces]
        now = time.time_ns()
        marker = self.spark.createDataFrame([(now, version.schema.json(), version.mark, pieces)], _VERSION)
        marker.coalesce(1).write.parquet(f"{self._versions(layer, name)}/{now:020d}")
        named = {p.path for p in version.pieces}
        for piece in self._committed.get((layer, name), ()):
            if piece.path and piece.path not in named and piece.path.split("/part=")[0] in self._written:
                self._replaced[piece.path] = time.monotonic()
        self._committed[layer, name] = version.pieces
        self.remove_replaced()

    def remove_replaced(self, after: float | None = None) -> None:
        """Remove the pieces that this lake object wrote and that were replaced ``after`` seconds ago or earlier (else ``keep_replaced``)."""
        for path, since in list(self._replaced.items()):
            if time.monotonic() - since >= (self.keep_replaced if after is None else after):
                remove_folder(self.spark, path)
                self._removed.add(path)
                del self._replaced[path]

    def copies_left(self, layer: str, name: str) -> int:
        """How many replaced pieces of a table this lake object has not removed."""
        return sum(row.path not in self._removed for row in self.replaced_pieces(layer, name).toLocalIterator())

    def replaced_pieces(self, layer: str, name: str) -> DataFrame:
        """(path, last_seen): pieces that earlier versions named and the newest does not, with the time of the last that did."""
        versions = self.spark.read.schema(_VERSION).parquet(f"{self._versions(layer, name)}/*")
        newest = versions.agg(F.max("written_ns")).first()[0]
        named = versions.select("written_ns", F.explode("pieces.path").alias("path")).where(F.col("path").isNotNull())
        last = named.groupBy("path").agg(F.max("written_ns").alias("last_ns")).where(F.col("last_ns") < newest)
        return last.select("path", F.timestamp_micros((F.col("last_ns") / 1000).cast("long")).alias("last_seen"))

    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: list[str] | None = None,
        sort_within: list[str] | None = None,
        clustered: bool = False,
    ) -> str:
        """Replace a table in full.

        With ``partition_by`` the layout depends on what is known about the rows:

        * ``clustered``: the input already arrives grouped by the partition
          columns (a generated time range), so it is written as it is;
        * ``sort_within``: rows are range-partitioned on the partition columns
          *and* the sort columns, so a very large partition value is split
          across tasks instead of landing in one, and every file is sorted;
        * otherwise each task writes its own rows per partition value, with no
          shuffle (right for few distinct values, such as a table name).
        """
        path = self.new_folder(layer, name)
        writer_df = df
        if partition_by and not clustered and sort_within:
            writer_df = df.repartitionByRange(*partition_by, *sort_within)
        if partition_by and sort_within:
            writer_df = writer_df.sortWithinPartitions(*partition_by, *sort_within)
        writer = writer_df.write.format(self.format)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self.commit(layer, name, Version(df.schema, (Piece(path),)))
        return path

    def overwrite_counted(self, df: DataFrame, layer: str, name: str, **layout) -> WriteResult:
        """Replace a table and count its rows in the same pass as the write.

        ``layout`` takes the partitioning arguments of :meth:`overwrite`.
        """
        started = time.monotonic()
        observation = Observation(f"rows_{layer}_{name}")
        path = self.overwrite(df.observe(observation, F.count(F.lit(1)).alias("rows")), layer, name, **layout)
        records = int(observation.get.get("rows", 0))
        seconds = time.monotonic() - started
        log.info("wrote %s rows to %s in %.2f s", f"{records:,}", path, seconds)
        return WriteResult(path, records, seconds)

    def read(self, layer: str, name: str) -> DataFrame:
        """The newest complete version, with the columns it was written with even if it has no rows."""
        version = self.version(layer, name)
        return self.read_pieces(version.schema, version.pieces)

    def read_pieces(self, schema: T.StructType, pieces: Iterable[Piece]) -> DataFrame:
        """The rows of some pieces of a table."""
        paths = [piece.path for piece in pieces if piece.path]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.format).schema(schema).load(paths).select(*[f"`{name}`" for name in schema.names])

    def register(self, qualified_name: str, layer: str, table: str) -> None:
        """Serve an existing table folder under ``qualified_name``, without copying data.

        The name must live in a namespace this lake owns (it is replaced if it
        exists there). Partitioned folders are discovered: every partition
        folder is visible through the name.
        """
        path = self.path(layer, table)
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.sql(f"DROP TABLE {qualified_name}")  # metadata only: the table is external
        self.spark.catalog.createTable(qualified_name, path=path, source=self.format)
        if _is_partitioned(self.spark, qualified_name):
            self.spark.catalog.recoverPartitions(qualified_name)


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(column.isPartition for column in spark.catalog.listColumns(name))


def export_csv(df: DataFrame, path: str, order: list[Column | str], single_file: bool = True) -> str:
    """Write a result as CSV with a header line, its rows in ``order``.

    Nulls are empty fields and empty text is ``""``; text with commas, quotes
    or line breaks is quoted and quotes in it are doubled; times are
    ``yyyy-MM-dd HH:mm:ss``. With ``single_file`` (for reports sized for a
    person or a dashboard) one task writes and sorts everything. Otherwise the
    part files, in order of their names, hold the rows in order.
    """
    placed = df.repartition(1) if single_file else df.repartitionByRange(*order)
    placed.sortWithinPartitions(*order).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of :func:`export_csv` as they were written, typed by ``schema``.

    Line breaks inside text need each file to be read by one task.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", nullValue="\u0001").csv(path)
