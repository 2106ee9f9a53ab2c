"""Session helpers: a configured SparkSession and durable scratch folders.

Jobs that write tables or checkpoint streams put them under the shared folder
the cluster names in ``spark.checkpoint.dir``. The setting is read from the
session; only a local session without it gets a private folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # The cleaning steps derive many columns from a few; inferring constraints
    # over all those aliases costs more optimizer time than it saves.
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pipecast", **conf) -> SparkSession:
    """Get or create a session with adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir). A local
    session without one gets a fresh private folder; a cluster session without
    one is an error, since a machine-local folder would not survive the loss of
    an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.sparkContext.master or ""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    # spark.checkpoint.dir is a core setting and cannot be set on a running
    # session; the context's checkpoint folder can.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pipecast-"))
    return spark.sparkContext.getCheckpointDir()


def is_folder(spark: SparkSession, path: str) -> bool | None:
    """Whether a path is a folder, asked of the path's own file system; None if
    nothing is there."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(location).isDirectory() if files.exists(location) else None


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/pipecast/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Cut the lineage of a result several later steps reuse: a reliable
    checkpoint under the session's checkpoint root (survives executor loss),
    computed once instead of once per consumer."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
