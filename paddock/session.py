"""Session settings and the shared work folder.

Jobs that write intermediate tables or stream checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder
is shared storage; a local session without the setting gets a fresh folder of
its own so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "paddock") -> SparkSession:
    """A session with the settings every job here assumes: UTC clock, AQE, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Keep one JSON parse per payload instead of one per extracted field.
        .config("spark.sql.optimizer.enableJsonExpressionOptimization", "false")
        .config("spark.ui.enabled", "false")
        # Checkpoint files of frames that are no longer referenced are removed by Spark.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir``; when it is unset and the session is local,
    a new private folder is created and registered. A non-local session without
    the setting is refused, because a machine-local folder is not visible to
    executors on other hosts.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write intermediate data")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-ckpt-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
