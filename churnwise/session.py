"""Session construction and shared scratch locations.

``build_session`` is a convenience for local runs and tests; on a cluster the
session comes from the launcher and only ``scratch_dir`` is used.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning,
# partition coalescing and skew-join splitting), UTC session time and the
# Arrow path for the few pandas-backed steps.
BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "churnwise", extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.setdefault("spark.driver.memory", "8g")
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage, so it is read from the
    session.  Only a local-mode session without one gets a fresh temporary
    folder, which is then registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="churnwise-ckpt-")
    sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/churnwise/{job}/{uuid.uuid4().hex}"


def job_output_dir(spark: SparkSession, job: str) -> str:
    """Where a job invoked without an explicit output path writes its tables.

    ``spark.churnwise.outputDir`` wins when set; otherwise a new folder under
    the shared checkpoint root is used.
    """
    base = spark.conf.get("spark.churnwise.outputDir", None)
    if base:
        return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"
    return scratch_dir(spark, job)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_local_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)
