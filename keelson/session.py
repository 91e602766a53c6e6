"""Where jobs keep their intermediate and output tables.

Jobs that must materialise data (a checkpoint, a written ranking, a sink) put it under the shared
folder the cluster names in ``spark.checkpoint.dir``. Executors on other machines must be able to
read it back, so on a cluster a missing setting is an error. Only in local mode, where the one
machine is the whole cluster, does a session without the setting get a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class SharedFolderMissing(RuntimeError):
    """Raised when a job needs durable scratch space and the session names none."""


def shared_folder(spark: SparkSession) -> str:
    """The reliable folder of this session: ``spark.checkpoint.dir`` or the context's checkpoint dir."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="keelson-shared-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise SharedFolderMissing(
        "set spark.checkpoint.dir to a folder every executor can reach (for example on HDFS or an "
        "object store) before running jobs that checkpoint or write intermediate tables"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder, and return it."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_output_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job's output."""
    return f"{shared_folder(spark)}/keelson/{label}-{uuid.uuid4().hex}"
