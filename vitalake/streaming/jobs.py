"""Structured Streaming jobs over a change-message log.

The message source is any stream with the columns ``topic, partition,
offset, key, value, timestamp``: a Kafka topic read with
``startingOffsets=earliest`` gives exactly these, and so does a folder of
Parquet files holding delivered messages (used where no broker is
available). All jobs checkpoint their progress, so a restart on the same
checkpoint continues where the last run stopped without losing or repeating
rows; the default triggers match the periods the jobs were designed for.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitalake.sources.increments import merge_into_parts
from vitalake.sources.lake import Lake
from vitalake.streaming.cdc import (
    CONTACTS_TOPIC,
    D_ITEMS_FIELDS,
    D_ITEMS_TOPIC,
    cdc_after_image,
    flatten_parsed,
    is_delete,
    keyed_changes,
    last_change_per_key,
    merge_state,
    parse_envelopes,
    visible_state,
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered messages from a folder (or glob) of Parquet files, oldest first.

    On first start every file present is read; later files are picked up as
    they arrive. ``max_files_per_trigger`` spreads a large backlog over
    several micro-batches.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def kafka_stream(
    spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """Messages of a Kafka topic from the earliest offset, with value as text.

    ``max_offsets_per_trigger`` spreads a large backlog over several
    micro-batches (every message is still read). Needs the Kafka connector
    on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


@dataclass
class Trigger:
    """A processing-time period, or ``available_now`` to drain what exists and stop."""

    seconds: int = 60
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.seconds} seconds")


def flatten_to_bronze(
    messages: DataFrame,
    sink: str,
    checkpoint: str,
    topic: str = D_ITEMS_TOPIC,
    trigger: Trigger = Trigger(60),
    max_rows_per_file: int = 100,
) -> StreamingQuery:
    """Append flat typed change rows of one topic to a Parquet folder.

    Deletes are counted and written nowhere; every other change with an after
    image becomes one row. Each micro-batch has a folder of its own for its
    rows and one for its number of deletes, named for the checkpoint and the
    batch: a retried batch replaces its own, and nothing else.
    """
    source = f"{crc32(checkpoint.encode()):08x}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counted = Observation()
        parsed = parse_envelopes(batch).observe(counted, F.count_if(is_delete()).alias("deletes"))
        folder = f"batch={source}-{batch_id:012d}"
        rows = flatten_parsed(parsed).write.option("maxRecordsPerFile", str(max_rows_per_file))
        rows.mode("overwrite").parquet(f"{sink}/rows/{folder}")
        deletes = batch.sparkSession.createDataFrame([(int(counted.get["deletes"]),)], "deletes long")
        deletes.coalesce(1).write.mode("overwrite").parquet(f"{sink}/deletes/{folder}")

    selected = messages.where(F.col("topic") == topic)
    writer = selected.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return trigger.apply(writer).start()


def flat_changes(spark: SparkSession, sink: str) -> DataFrame:
    """All rows that :func:`flatten_to_bronze` wrote."""
    return spark.read.parquet(f"{sink}/rows").drop("batch")


def deletes_seen(spark: SparkSession, sink: str) -> int:
    """Delete messages of all micro-batches so far, restarts included."""
    return spark.read.parquet(f"{sink}/deletes").agg(F.sum("deletes")).first()[0]


def after_image_to_table(
    spark: SparkSession,
    messages: DataFrame,
    table: str,
    location: str,
    checkpoint: str,
    topic: str = D_ITEMS_TOPIC,
    trigger: Trigger = Trigger(10),
) -> StreamingQuery:
    """Continuously append the after image of each change to a declared table.

    The table is declared with the nine dictionary columns if it does not
    exist yet; rows are only ever appended.
    """
    schema = ", ".join(f"{name} {kind}" for name, kind in D_ITEMS_FIELDS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet LOCATION '{location}'")
    rows = cdc_after_image(messages.where(F.col("topic") == topic))
    writer = rows.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    return trigger.apply(writer).toTable(table)


class StateStore:
    """Current states of keyed tables, each cut into parts by key.

    A batch of changes rewrites only the parts that hold its keys. Merging is
    repeatable: the latest change of a key wins whatever the order, so a retried
    batch, or a whole log read again under a new checkpoint, ends in the same
    state. Removed keys stay as markers, so an older change arriving later cannot
    revive them. Replaced parts are removed an hour later.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.lake = Lake(spark, folder)

    def apply(self, changes: DataFrame, table: str) -> list[int]:
        """Merge keyed changes (:func:`keyed_changes`) into a table's state; returns the parts written."""
        latest = last_change_per_key(changes).persist()  # used for its parts, then for its rows
        try:
            return merge_into_parts(self.lake, latest, "state", table, "change_key", merge_state)
        finally:
            latest.unpersist()

    def read(self, table: str) -> DataFrame | None:
        """The state of a table with its markers; None before its first change."""
        return self.lake.read("state", table) if self.lake.newest("state", table) else None


def current_state_stream(
    spark: SparkSession,
    messages: DataFrame,
    state_folder: str,
    checkpoint: str,
    key: str = "itemid",
    fields=D_ITEMS_FIELDS,
    topic: str = D_ITEMS_TOPIC,
    trigger: Trigger = Trigger(60),
) -> StreamingQuery:
    """Keep a table's current state from its change stream, batch by batch."""
    store = StateStore(spark, state_folder)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.apply(keyed_changes(batch, key, fields), topic)

    selected = messages.where(F.col("topic") == topic)
    writer = selected.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    return trigger.apply(writer).start()


def latest_state(spark: SparkSession, state_folder: str, fields=D_ITEMS_FIELDS, topic: str = D_ITEMS_TOPIC) -> DataFrame:
    """The rows present in the state that :func:`current_state_stream` keeps."""
    state = StateStore(spark, state_folder).read(topic)
    if state is None:
        schema = ", ".join(f"{name} {kind}" for name, kind in fields) + ", ts_ms bigint"
        return spark.createDataFrame([], schema)
    return visible_state(state, fields)


#: Captured tables: name, topic of its changes and whole-number key.
CAPTURED_TABLES = (("d_items", D_ITEMS_TOPIC, "itemid"), ("contacts", CONTACTS_TOPIC, "id"))


def live_replica_stream(
    spark: SparkSession,
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    tables: tuple[tuple[str, str, str], ...] = CAPTURED_TABLES,
    trigger: Trigger = Trigger(60),
) -> StreamingQuery:
    """Keep copies of all captured tables from one change log, until stopped.

    Each micro-batch appends its readable changes to ``<folder>/changes``, in a
    folder of its own that a retry replaces, and merges them into the tables'
    states. Rows stay JSON text, so tables of any shape share the job.
    """
    store = StateStore(spark, folder)
    source = f"{crc32(checkpoint.encode()):08x}"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        readable = parse_envelopes(batch).where("readable").persist()
        try:
            readable.write.mode("overwrite").parquet(f"{folder}/changes/batch={source}-{batch_id:012d}")
            for table, topic, key in tables:
                store.apply(keyed_changes(readable.where(F.col("topic") == topic), key, None), table)
        finally:
            readable.unpersist()

    selected = messages.where(F.col("topic").isin([topic for _, topic, _ in tables]))
    writer = selected.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply_batch)
    return trigger.apply(writer).start()


def replica_rows(spark: SparkSession, folder: str, tables: tuple[tuple[str, str, str], ...] = CAPTURED_TABLES) -> DataFrame:
    """(table_name, row_key, after, ts_ms): the rows present in all copies that :func:`live_replica_stream` keeps."""
    store = StateStore(spark, folder)
    found = spark.createDataFrame([], "table_name string, row_key bigint, after string, ts_ms bigint")
    for table, _, _ in tables:
        state = store.read(table)
        if state is not None:
            present = state.where("NOT removed")
            found = found.unionByName(present.select(F.lit(table).alias("table_name"), F.col("change_key").alias("row_key"), F.col("image").alias("after"), "ts_ms"))
    return found


__all__ = [
    "MESSAGE_SCHEMA",
    "StateStore",
    "Trigger",
    "after_image_to_table",
    "current_state_stream",
    "deletes_seen",
    "flat_changes",
    "flatten_to_bronze",
    "is_delete",
    "kafka_stream",
    "latest_state",
    "live_replica_stream",
    "message_stream",
    "parse_envelopes",
    "replica_rows",
]
