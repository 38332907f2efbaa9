"""Session helpers: recommended settings and the shared working folder.

Jobs that keep progress (streaming checkpoints, index folders, merged
tables) write below the shared folder that the cluster names in
``spark.checkpoint.dir``.  The library never invents a machine-local
folder: if the setting is missing it raises, and the caller decides.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_choosing_store = Lock()

# Settings that suit the jobs in this library at any scale.  AQE re-plans
# joins from runtime sizes (broadcasting only sides that proved small),
# splits skewed join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Running word counts keep one entry per distinct word forever; RocksDB
    # keeps that state off the JVM heap.
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "feedyard",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, whatever the session prefers.

    Spark's default state store holds one table per query, too few for the values and
    lists that ``feedyard.streaming.state`` keeps.  A stream goes on with the settings it
    started with, so leave once it has started: jobs side by side take turns here.
    """
    with _choosing_store:
        before = spark.conf.get(STATE_STORE)
        spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
        try:
            yield
        finally:
            spark.conf.set(STATE_STORE, before)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running jobs that keep progress")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of one job below the shared root.

    Each call without ``run`` names a new folder, so separate runs never see
    each other's checkpoints; pass the same ``run`` to resume a job.
    """
    return f"{shared_root(spark)}/feedyard/{job}/{run or uuid.uuid4().hex}"
