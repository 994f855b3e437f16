"""Spark session helpers and the shared working folder.

Jobs store tables, models and stream checkpoints under one working folder.
On a cluster that folder must be shared storage; it is taken from the session:

1. ``spark.eventide.workspace`` if set;
2. otherwise the checkpoint directory (``SparkContext.getCheckpointDir()`` or
   ``spark.checkpoint.dir``);
3. otherwise, only when the master is local, a fresh folder under the system
   temporary directory is created and also installed as checkpoint directory.

A non-local session with neither setting raises, because a machine-local folder
would be invisible to executors on other hosts.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.eventide.workspace"


def build_session(app_name: str = "eventide", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or get a session with the settings the jobs rely on.

    UTC session time, adaptive execution with skew-join splitting and partition
    coalescing, Arrow transfer for pandas functions, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, installing a local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.eventide.workspace) to a shared folder")
    folder = tempfile.mkdtemp(prefix="eventide-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def workspace(spark: SparkSession) -> str:
    """Root folder for stored tables, models and stream checkpoints."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "eventide")
        spark.conf.set(WORKSPACE_CONF, root)
    return root


def workspace_path(spark: SparkSession, *parts: str) -> str:
    """A path below the working folder."""
    return os.path.join(workspace(spark), *parts)
