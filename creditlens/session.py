"""Session and output-folder helpers.

Jobs write their tables below one shared root: the folder the cluster
names in ``spark.checkpoint.dir``. It must be shared storage (HDFS, S3,
a network mount) so that any executor, and any rerun after a lost
executor, sees the same files.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def build_session(app_name: str = "creditlens", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE coalesces small shuffle partitions and splits skewed ones at run
    time; the session time zone is pinned so dates and months do not move
    with the machine's zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Streaming state (one row per loan for the status tables) lives in
        # RocksDB on local disk with checkpointed changelogs, not on the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; a session without it can't run jobs that write."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    return root.rstrip("/")


def default_output_dir(spark: SparkSession, tables_dir: str) -> str:
    """Output folder of the jobs over one input folder.

    Different input folders, and different library versions, get different
    output folders, so a model trained on one data set or by another
    version is never applied by accident.
    """
    from creditlens import __version__

    key = f"{os.path.abspath(tables_dir)}|{__version__}"
    tag = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    base = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    return f"{checkpoint_root(spark)}/creditlens/{base}-{tag}"
