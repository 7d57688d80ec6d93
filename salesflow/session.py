"""Spark session helpers and the shared work folder.

Jobs that write (snapshots, rejects, stream checkpoints) put their output
under the folder the cluster names in ``spark.checkpoint.dir``. That folder
is shared storage on a cluster; a machine-local folder is used only when the
session runs in local mode and names none.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_WORK_ROOT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "salesflow") -> SparkSession:
    """A session with adaptive execution and skew-join handling on.

    On a cluster, leave ``master`` to spark-submit and size
    ``spark.sql.shuffle.partitions`` to the data (about 128 MB per partition);
    adaptive execution coalesces the small ones.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    When the setting is absent, a local session gets a fresh temporary folder
    (as in tests); a cluster session raises, since a machine-local folder
    would not survive the loss of an executor.
    """
    context = spark.sparkContext
    root = spark.conf.get(_WORK_ROOT_KEY, None)
    if context.getCheckpointDir() is None:
        if not root and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for salesflow jobs")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="salesflow-"))
    return (root or context.getCheckpointDir()).removeprefix("file:")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of the job ``name``."""
    return os.path.join(work_root(spark), "salesflow", name, uuid.uuid4().hex)
