"""Session settings and the shared work folder.

Jobs that write (loads, saved results, merges, streams) keep their output
under the folder the cluster names in ``spark.checkpoint.dir``; that folder
must be on shared storage so that a lost executor or a restarted job finds
the same files.
"""

from __future__ import annotations

import os
import re
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions, and all
# date arithmetic happens in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "128MB",
}


def build_session(master: str | None = None, app_name: str = "vaxflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: writing jobs must not fall back to a
    machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", sc.master):
        # A single-machine session (tests, a laptop) has no shared storage to
        # name; its own scratch folder is the shared folder.
        root = tempfile.mkdtemp(prefix="vaxflow-checkpoints-")
        sc.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that write or checkpoint")
    return root.rstrip("/")


def results_root(spark: SparkSession) -> str:
    """Default home of saved result tables: under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "vaxflow", "results")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return os.path.join(checkpoint_root(spark), "vaxflow", f"{job}-{stamp}-{uuid.uuid4().hex[:8]}")
