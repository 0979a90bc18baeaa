"""Session set-up and the shared work folder.

Jobs that write (staging tables, cleaned tables, stream checkpoints) put their
files under the folder the cluster names in ``spark.checkpoint.dir``.  On a
cluster that folder is shared storage every executor can reach; a machine-local
temporary folder would be lost with its executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job on this library wants from its session: adaptive execution
# re-plans joins and partition counts from runtime sizes, splits skewed
# partitions, and a UTC session zone keeps timestamp text stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "vantage",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master`` and ``shuffle_partitions`` are for local runs; on a cluster the
    submitter sets them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint folder.

    Raises when the session has none, so that a job never falls back to a
    machine-local folder by itself.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared work root for one run."""
    return f"{shared_work_root(spark)}/{label}-{uuid.uuid4().hex}"
