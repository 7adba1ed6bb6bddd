"""Session construction and the shared work folder.

Jobs that persist intermediate or final tables (checkpoints between cycle
rounds, the current-payments table, saved models, stream checkpoints) write
below the folder the cluster names in ``spark.checkpoint.dir``. On a cluster
that folder must be shared storage; a job refuses to invent a machine-local
one there. Only a local-mode session without the setting gets a fresh folder
of its own, which is the situation of tests and single-machine use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for persisted intermediate state.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). A local-mode session without it gets a fresh
    folder, which is also registered as the context's checkpoint directory.
    """
    sc = spark.sparkContext
    # the configured folder is shared by every session; the context's checkpoint
    # directory is a per-session subfolder of it, used only for RDD checkpoints
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "and job outputs in the cluster configuration")
    folder = tempfile.mkdtemp(prefix="ledgerlens-")
    sc.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A folder below the checkpoint root for one job's outputs.

    ``unique`` adds a random suffix so concurrent or repeated runs never share
    (and never overwrite) each other's files.
    """
    root = checkpoint_root(spark).rstrip("/")
    suffix = f"-{uuid.uuid4().hex[:12]}" if unique else ""
    return f"{root}/ledgerlens/{name}{suffix}"
