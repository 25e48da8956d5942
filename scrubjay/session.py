"""Session construction and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "scrubjay", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution, UTC time and no web UI.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (about 128-256 MB of shuffle data per partition); AQE coalesces
    small partitions and splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    Read from ``spark.checkpoint.dir`` (the cluster's shared location).  Only a
    local-mode session without that setting gets a fresh private folder, so
    tests and laptop runs work without configuration; a cluster session
    without the setting is refused rather than writing to node-local disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if root.startswith("file:"):
            root = root[len("file:"):]
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="scrubjay-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def spread(df):
    """``df`` in at least as many partitions as tasks can run at once.  For rows read from a small
    file that many passes go over: it would come in one or two partitions."""
    tasks = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= tasks else df.repartition(tasks)


def cut_lineage(df):
    """Checkpoint ``df`` to the shared checkpoint folder (reliable, survives the
    loss of an executor), computing it only once: the rows are cached while
    the checkpoint is written, as checkpointing alone would compute them twice."""
    from pyspark import StorageLevel

    work_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
