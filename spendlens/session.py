"""Session settings the library relies on, and where it keeps its work files."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

BILLING_TZ = "America/Los_Angeles"


def build_session(master: str = "local[*]", app_name: str = "spendlens",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI.

    On a cluster pass the master and size ``shuffle_partitions`` to the data
    (about 128 MB of shuffle data per partition); AQE coalesces the rest.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Billing days and naive timestamps are computed in a UTC session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage; it is read from the
    session. Only a local session may leave it unset: a fresh local folder is
    then created and registered. On a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="spendlens-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def materialize(df):
    """Computes ``df`` once and cuts its lineage with a reliable checkpoint.

    The rows are cached while the checkpoint is written, so the plan runs once
    rather than once for the count and again for the write; the result reads
    from the shared checkpoint folder and survives the loss of executors.
    """
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def checkpoint(df):
    """Writes ``df`` to the shared checkpoint folder and removes the shuffle files that this took.

    Spark would otherwise keep them on the executors' disks until the driver's garbage collector finds that
    nothing refers to them any more.
    """
    conf, cleanup = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(cleanup, None)
    conf.set(cleanup, "true")
    try:
        return df.select("*").checkpoint()  # only frames made under the setting follow it
    finally:
        if before is None:
            conf.unset(cleanup)
        else:
            conf.set(cleanup, before)
