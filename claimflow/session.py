"""Spark session settings and the shared work folder.

Jobs that store tables (merges, refreshes, streams) write under the session's
checkpoint directory, which a cluster sets to a shared folder through
``spark.checkpoint.dir``. Only when it is unset, as in a local run, a fresh
local folder is made and registered.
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
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    # Streams remember every remittance, which is more than executor memory holds.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str = "local[*]",
    app_name: str = "claimflow",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that Spark uses for `path`, and the path as it takes it."""
    resolved = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return resolved.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), resolved


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; a new local one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="claimflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a storing job, under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    fs, resolved = file_system(spark, path)
    fs.mkdirs(resolved)
    return path
