"""Session helpers: building a session and locating the shared work folder.

Jobs that materialise tables or run streams write under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage (HDFS,
object store).  It is read from the session and never replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "churnlens", master: str | None = None,
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Return a session with the settings these jobs expect.

    AQE stays on so shuffles coalesce and skewed join partitions split at
    run time; the session time zone is UTC because stored timestamps are
    UTC wall-clock values.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    That is ``spark.checkpoint.dir``, else the folder the context already
    checkpoints to, else one in the warehouse, which all executors share.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    root = configured or sc.getCheckpointDir() or f"{spark.conf.get('spark.sql.warehouse.dir')}/churnlens"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, run_dir: str | None = None) -> str:
    """The folder a job writes its tables to: ``run_dir`` if the caller names one,
    else a new, unique one under the work root."""
    if run_dir:
        work_root(spark)
        return run_dir.rstrip("/")
    return f"{work_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
