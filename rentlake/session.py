"""Session helpers: building a local session and finding a shared output folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "rentlake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session tuned for the listing jobs.

    On a cluster, pass the cluster's master and a shuffle partition count sized so
    one partition holds roughly 128-256 MB of shuffled data.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Saved pages are tens of kilobytes each; small Arrow batches keep the
        # extraction worker's memory flat.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        # Per-listing stream state can outgrow executor memory: keep it in RocksDB
        # and checkpoint it as changelogs.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without that setting gets a fresh temporary folder, which is
    then registered as its checkpoint directory. A cluster session without it is
    an error, because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    except Exception:
        # A remote (Connect) session has no local SparkContext: the server's
        # configuration is all there is.
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
        return root.rstrip("/")
    if root and not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    if not root and jdir.isDefined():
        root = jdir.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
        root = tempfile.mkdtemp(prefix="rentlake-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/rentlake-out/{job}/{uuid.uuid4().hex}"
