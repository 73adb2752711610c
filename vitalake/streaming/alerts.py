"""Spells of abnormal vital signs, kept current while readings arrive.

What is stored of the readings is each moment's least and greatest value. Merging
these is the same in any order and however often, so late or repeated readings
and retried batches need no care. Spells are then found anew for the parts of the
stays that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalake.operators.cleaning import UNKNOWN_BOUND, VITAL_ITEMS
from vitalake.operators.neighbours import with_nearest
from vitalake.operators.stay_features import agreed_value
from vitalake.sources.increments import PARTS, derive, merge_into_parts
from vitalake.sources.lake import Lake
from vitalake.streaming.jobs import Trigger

MOMENTS, SPELLS = ("state", "vital_moments"), ("gold", "vital_alerts")
_MOMENT = ["stay_id", "itemid", "charttime"]


def vital_moments(chartevents: DataFrame) -> DataFrame:
    """The least and greatest value of each stay, vital item and time; readings without any of these or a patient are left out."""
    valued = F.col("valuenum").isNotNull() & ~F.isnan("valuenum")
    known = chartevents.where(F.col("itemid").isin(list(VITAL_ITEMS)) & valued).dropna(subset=["subject_id", "stay_id", "charttime"])
    return known.groupBy(*_MOMENT).agg(F.min("valuenum").alias("least"), F.max("valuenum").alias("greatest"))


def merge_moments(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    if stored is None:
        return new
    return stored.unionByName(new).groupBy(*_MOMENT).agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"))


def abnormal_spells(moments: DataFrame, silver_d_items: DataFrame) -> DataFrame:
    """One row per unbroken run of moments below, or above, the item's normal range.

    A moment counts only if all its values lie on that side. ``ended`` is the first
    moment after the spell, null while there is none. A bound that is unknown, or
    on which the item's rows disagree, is never crossed.
    """
    bounds = silver_d_items.where(F.col("itemid").isin(list(VITAL_ITEMS))).groupBy("itemid").agg(agreed_value("lownormalvalue"), agreed_value("highnormalvalue"))
    low, high = (F.nullif(name, F.lit(UNKNOWN_BOUND)) for name in ("lownormalvalue", "highnormalvalue"))
    side = F.when(F.col("greatest") < low, "low").when(F.col("least") > high, "high").otherwise("normal")
    # one row per vital item
    judged = moments.join(F.broadcast(bounds), "itemid", "left").withColumn("side", side)

    last_on = {f"last_{name}": F.when(F.col("side") == name, F.col("charttime")) for name in ("low", "high", "normal")}
    placed = with_nearest(judged, ["stay_id", "itemid"], F.to_date("charttime"), "charttime", earlier=last_on, later={"following": F.col("charttime")})
    # all moments of a spell follow the same last moment on another side
    other = F.when(F.col("side") == "low", F.greatest("last_high", "last_normal")).otherwise(F.greatest("last_low", "last_normal"))
    spells = placed.where("side <> 'normal'").groupBy("stay_id", "itemid", "side", other.alias("after")).agg(
        F.min("charttime").alias("started"),
        F.max("charttime").alias("last_outside"),
        F.max_by("following", "charttime").alias("ended"),
        F.count("*").alias("moments"),
        F.when(F.col("side") == "low", F.min("least")).otherwise(F.max("greatest")).alias("worst"),
    )
    return spells.drop("after").select("stay_id", "itemid", "side", "started", "last_outside", "ended", "moments", "worst")


def vital_alerts_stream(
    chartevents: DataFrame, silver_d_items: DataFrame, lake: Lake, checkpoint: str, trigger: Trigger = Trigger(60), parts: int = PARTS
) -> StreamingQuery:
    """Keep the spells of all stays in the lake (:func:`stored_alerts`) from a stream of chart events, until stopped.

    A batch rewrites the parts that hold its stays; both tables are cut into ``parts``.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_parts(lake, vital_moments(batch), *MOMENTS, "stay_id", merge_moments, parts)
        if lake.newest(*MOMENTS):
            derive(lake, MOMENTS, SPELLS, lambda moments, mark: abnormal_spells(moments, silver_d_items), "stay_id", parts)

    return trigger.apply(chartevents.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply_batch)).start()


def stored_alerts(spark: SparkSession, lake: Lake) -> DataFrame:
    """The spells found so far."""
    if lake.newest(*SPELLS):
        return lake.read(*SPELLS)
    schema = "stay_id bigint, itemid bigint, side string, started timestamp, last_outside timestamp, ended timestamp, moments bigint, worst double"
    return spark.createDataFrame([], schema)
