"""Session conventions shared by every job.

The warehouse works in UTC: event times arrive as UTC text, calendar and
clock keys are UTC, and validity ranges are zone-less UTC times.  Jobs call
``use_utc`` so date keys do not depend on the machine's zone.

Scratch output (streaming checkpoints, inbox copies, warehouse tables built
by a query) goes under the cluster's shared checkpoint folder, read from the
session; a fresh sub-folder is taken per run so reruns never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the session's warehouse folder, which on a cluster is also
    shared storage.  Raises when neither is set.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/turnstile/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new scratch folder and read back.  Spark knows the size
    of stored rows, so it joins a few of them without moving the other side."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder (reliable, survives
    executor loss) and return a DataFrame with a short plan."""
    spark = df.sparkSession
    try:
        sc = spark.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_root(spark))
    except Exception:
        pass
    return df.checkpoint(eager=True)
