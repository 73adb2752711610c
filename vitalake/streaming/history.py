"""Every version of a captured table's rows, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.functions.timeline import floor_div
from vitalake.operators.neighbours import with_nearest
from vitalake.operators.numbering import rank_within_groups
from vitalake.streaming.cdc import D_ITEMS_FIELDS, keyed_changes

# A key's changes are worked on in stretches of the source's log: 64 MB of it, or a million messages without a log position.
_LOG_BYTES, _MESSAGES = 2**26, 10**6


def row_versions(messages: DataFrame, key: str = "itemid", fields: list[tuple[str, str]] = D_ITEMS_FIELDS) -> DataFrame:
    """One row per key and version: the fields, when they became valid and when something else took their place.

    Changes that alter nothing make no version. A removal ends one and has no row;
    a row that comes back is a new version, even if it is as before.
    """
    changes = keyed_changes(messages, key, fields)
    lsn, offset = F.col("change_order.lsn"), F.col("change_order.offset")
    part = F.struct(floor_div(lsn, _LOG_BYTES).alias("log"), F.when(lsn.isNull(), floor_div(offset, _MESSAGES)).alias("messages"))
    state = F.struct("removed", F.when(~F.col("removed"), F.col("image")).alias("image"))
    starts = with_nearest(changes, ["change_key"], part, "change_order", earlier={"before": state}).where(~F.col("before").eqNullSafe(state)).drop("before")
    ended = with_nearest(starts, ["change_key"], part, "change_order", later={"next": F.struct("changed_ms")}).where("NOT removed")
    numbered = rank_within_groups(ended, ["change_key"], part, [F.col("change_order")], "version")
    names = [name for name, _ in fields]
    return numbered.select(
        F.col("change_key").alias(key),
        F.col("version").cast("int").alias("version"),
        *[F.col("image").getField(name).alias(name) for name in names if name != key],
        F.timestamp_millis("changed_ms").alias("valid_from"),
        F.timestamp_millis("next.changed_ms").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )
