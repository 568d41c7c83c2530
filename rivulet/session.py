"""Session helpers: building a session with sensible defaults and locating shared storage.

Jobs that cut lineage or keep streaming state need a folder that every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; this module
only reads it. Local callers (tests, notebooks) may set one with :func:`ensure_checkpoint_dir`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "rivulet", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and staged tables.

    Reads the session's checkpoint directory (``spark.checkpoint.dir`` or one set with
    ``SparkContext.setCheckpointDir``). Raises when none is configured, because a
    machine-local fallback would not survive the loss of an executor.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return checkpoint_root(spark)
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir to a folder shared by all executors")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint directory, or ``fallback`` when none is set."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_root(spark)


def work_path(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark).rstrip('/')}/rivulet/{job}/{run_id or uuid.uuid4().hex}"
