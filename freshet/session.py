"""Session helpers: a sensible local session, and the shared scratch root.

Jobs that cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``.  It is read from the session; only
a local-mode session without one gets a private folder, so that tests and
laptops work without set-up.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "freshet", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with adaptive execution on, UTC time and the UI off."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(_CHECKPOINT_KEY, checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set and the master is local, a private folder is created
    and registered, as a test would; on a cluster an unset value is an error,
    because a machine-local folder is not visible to every executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="freshet-checkpoints-"))
        root = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """The path of a new folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/freshet/{job}/{uuid.uuid4().hex}"
