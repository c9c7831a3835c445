"""Session settings the jobs rely on, and where they keep what they write.

Jobs write layer tables, quarantine tables and streaming checkpoints into the
shared folder that the cluster names in ``spark.checkpoint.dir``. Each job run
takes a fresh sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from the session; raises when the cluster names none, since a
    machine-local fallback would lose data when an executor is lost.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach before running jobs"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared folder for ``DataFrame.checkpoint`` if not done yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cartflow/{job}-{uuid.uuid4().hex[:12]}"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB instead of executor memory.

    Per-user running aggregates hold one state row per user ever seen; at
    large scale that state belongs on local disk with only a cache in
    memory. Call before starting the streaming queries.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
