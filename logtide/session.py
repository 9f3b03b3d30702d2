"""Spark session settings and the shared scratch folder.

Every job here is plain DataFrame code, so the session settings matter more
than anything else for speed: UTC timestamps (log hours are UTC), adaptive
query execution (coalesces the many small shuffle partitions of hourly
rollups and splits skewed groups such as one hot host or bucket), and a
checkpoint folder that all executors can reach for jobs that write tables.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: hours are UTC strings, and AQE adapts
# shuffle partition counts and skewed partitions at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    # A floor for coalesced shuffle partitions; at scale partitions are far
    # larger, on small inputs it keeps writes of many hours parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
}


def build_session(master: str = "local[*]", app_name: str = "logtide", **extra: str) -> SparkSession:
    """Create or reuse a session with the settings above.

    On a cluster pass the cluster's master and size ``spark.sql.shuffle.partitions``
    and ``spark.sql.files.maxPartitionBytes`` for the data; locally eight shuffle
    partitions match the cores.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_SETTINGS)
    conf.setdefault("spark.ui.enabled", "false")
    conf.setdefault("spark.sql.shuffle.partitions", "8")
    if master.startswith("local"):
        # In local mode the driver is the only JVM; give it room for the whole job.
        conf.setdefault("spark.driver.memory", "8g")
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


# Settings results depend on: hours, days and windows are UTC.
REQUIRED_SETTINGS = {"spark.sql.session.timeZone": "UTC"}


def require_settings(spark: SparkSession) -> None:
    """Set what correct results depend on (UTC session time) on a session the jobs did not build."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The folder, shared by all executors, where jobs keep checkpoints and work tables.

    It is the session's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh temporary folder of its own; a cluster session without one
    is an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/") if hasattr(sc, "getCheckpointDir") else folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return os.fspath(path)
