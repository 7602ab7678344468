"""Session settings and the shared work folder for tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Streaming state lives in RocksDB so it can exceed memory, and its
# changes are checkpointed incrementally; AQE coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = "local[*]", app_name: str = "keyledger", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them. ``master=None`` leaves the
    master to the cluster's launcher."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, ``spark.checkpoint.dir``; raises when it is not set."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return "%s/keyledger/%s/%s" % (shared_dir(spark), job, uuid.uuid4().hex)


# Keyed streaming state that can outgrow memory goes to RocksDB, checkpointed as changelogs.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_HDFS_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def prepare_partitioned_writes(spark: SparkSession) -> None:
    """Let tasks keep several output files open, unless the session already chose: a write into one folder per value
    of a column then needs no sort of its rows."""
    if int(spark.conf.get(_OPEN_FILES)) == 0:
        spark.conf.set(_OPEN_FILES, "64")


def prepare_streaming(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already chose one; must precede a query's first run."""
    if spark.conf.get(_STATE_STORE, _HDFS_STATE_STORE) == _HDFS_STATE_STORE:
        spark.conf.set(_STATE_STORE, RECOMMENDED_CONF[_STATE_STORE])
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
