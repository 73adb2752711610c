"""Session settings the jobs depend on, and where a job run keeps its files."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Session setting naming a fixed lake location; when unset every run gets its own folder.
LAKE_ROOT_CONF = "vitalake.lake.root"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Stored times are UTC instants; minute keys, calendar parts and text
    renderings of times are defined in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set and the session is local, a fresh folder is made
    and set as the checkpoint folder; on a cluster that is an error, as each
    executor would write to its own disk.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    context = _context(spark)
    if not folder and context is not None:
        folder = context.getCheckpointDir()
    if not folder:
        master = spark.conf.get("spark.master", "local")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="vitalake-")
        if context is not None:
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect session."""
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def new_run_folder(spark: SparkSession, label: str = "run") -> str:
    """A folder no earlier run used, under the shared folder.

    Every job run writes its lake tables, stream checkpoints and exports
    below its own run folder, so reruns never touch another run's files.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/vitalake/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made, wherever Spark keeps it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def lake_root(spark: SparkSession) -> str:
    """Where a job run keeps its lake: the ``vitalake.lake.root`` setting if the
    session has one (tables there are replaced in place by each run), else a
    new run folder under the shared checkpoint folder."""
    fixed = spark.conf.get(LAKE_ROOT_CONF, None)
    return fixed.rstrip("/") if fixed else new_run_folder(spark)


def run_started_at() -> datetime:
    """The ingestion time of a run: now, as an aware UTC datetime.

    Aware, so that turning it into a Spark literal does not depend on the
    Python process's local time zone.
    """
    return datetime.now(timezone.utc)
