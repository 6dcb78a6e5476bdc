"""Spark session helpers.

Jobs never hard-code storage locations: lineage is cut in the folder the
cluster names in ``spark.checkpoint.dir`` and published tables go where the
caller says.  :func:`build_session` is a convenience for local runs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Return a session tuned for this library (AQE on, UI off, Arrow on)."""
    builder = (
        SparkSession.builder.master(master)
        .appName("cohortlens")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Broadcast only behind a measured size: no broadcast from static
        # estimates; adaptive execution broadcasts a join side whose actual
        # shuffle output is below the threshold.
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "32MB")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``) is used as is.  Only when neither is
    set does the library use ``_checkpoints`` below the session's warehouse
    folder, which is where the session already writes its tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint and return it.

    Used for intermediate tables that several later steps read, so a lost
    executor never forces the whole upstream plan to rerun.  The rows are
    persisted while the checkpoint is written, so the plan runs once rather
    than once for the count and again for the checkpoint files.
    """
    checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Store ``df`` and mark it for broadcast only if it has at most ``max_rows`` rows.

    A larger table is returned without the mark, so Spark joins it by shuffling.
    """
    stored = materialize(df)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def shuffle_partitions(spark: SparkSession) -> int:
    """Configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
