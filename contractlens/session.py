"""Spark session settings for running the jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "contractlens") -> SparkSession:
    """A session with AQE on and the web UI off. Spark removes checkpoint
    files it wrote once nothing refers to them. On a cluster, pass the
    cluster's master and size the shuffle partitions to the data."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


_LOCAL_SHARED: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables: the
    `spark.checkpoint.dir` the session names.

    When a local session names none, as in a test, a fresh folder is made once per
    application and used as the checkpoint folder. On a cluster the executors
    could not share it, so there the setting is required."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_SHARED and sc.getCheckpointDir():
        _LOCAL_SHARED[app] = sc.getCheckpointDir()
    if app not in _LOCAL_SHARED:
        if not sc.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        _LOCAL_SHARED[app] = tempfile.mkdtemp(prefix="contractlens-")
        sc.setCheckpointDir(_LOCAL_SHARED[app] + "/checkpoints")
    return _LOCAL_SHARED[app]
