"""Spark session settings and the shared work folder for written stages."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session tuned for this workload: AQE with skew handling, UTC, no web UI.

    ``shuffle_partitions`` is the upper bound AQE coalesces down from; on a cluster size it so
    that the largest shuffle (citation edges) gives partitions of a few hundred MB, e.g. a few
    thousand for tens of TB of citations.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("claimlens")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Checkpoints (the pinned cohort, the model design) are removed once unreferenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder where stages are written: the session's checkpoint directory.

    On a cluster this must be a shared file system named by ``spark.checkpoint.dir``. Only a
    local session without that setting gets a fresh private folder, registered as its
    checkpoint directory so that later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for written stages")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="claimlens-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable directory and return it."""
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run's outputs."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
