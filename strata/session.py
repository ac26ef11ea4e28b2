"""Session helpers: a tuned local session for tests and scripts, and the shared work folder.

Jobs that must write (a new table, text shards, a stream checkpoint) write under the shared
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that setting must point
at storage every executor sees; only a local-mode session may fall back to a fresh temporary
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORKDIR_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "strata") -> SparkSession:
    """A local session configured the way the jobs expect (UTC clock, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session is local, a new
    temporary folder is made and registered as the checkpoint folder; on a cluster an unset
    value is an error, because a machine-local folder would not survive a lost executor.
    """
    value = spark.conf.get(WORKDIR_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {WORKDIR_CONF} to a folder on shared storage before running jobs that write"
            )
        value = tempfile.mkdtemp(prefix="strata-")
        spark.conf.set(WORKDIR_CONF, value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def tune_for_scale(spark: SparkSession, shuffle_partitions: int = 4000,
                   advisory_bytes: int = 128 * 1024 * 1024, split_bytes: int = 256 * 1024 * 1024) -> None:
    """Settings for large inputs on a cluster.

    Shuffles start wide (``shuffle_partitions``) and adaptive execution coalesces them to
    about ``advisory_bytes`` each, so no reducer has to spill a huge partition; skewed join
    partitions are split; scans read ``split_bytes`` per task; streaming state lives in
    RocksDB, off the JVM heap.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * advisory_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
