"""Shared working folder of a job: where checkpoints and reusable tables go.

On a cluster this must be a folder every executor can reach (HDFS, S3, ...),
named by the session's ``spark.checkpoint.dir``; without it the job fails
rather than fall back to a machine-local folder. Only a ``local[...]``
session, where driver and executors share one machine, gets a fresh
temporary folder when the setting is missing.
"""

from __future__ import annotations

import posixpath
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; registers it for ``checkpoint()``."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="metascope-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for tables a job writes and reads back."""
    return posixpath.join(shared_root(spark).rstrip("/"), "metascope", *parts)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and cut its lineage (survives executor loss)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(base: str) -> str:
    """A new, unique folder below ``base`` for one run's output (sortable by start time)."""
    return posixpath.join(base.rstrip("/"), time.strftime("run-%Y%m%dT%H%M%S-") + uuid.uuid4().hex[:8])


def publish_run(spark: SparkSession, folder: str) -> None:
    """Make `folder`, a complete run, the current one of the output folder it lies in.

    Adds a line to the list of runs there; earlier runs and their lines stay.
    """
    base, name = posixpath.split(folder)
    line = spark.range(1).select(F.lit(name).alias("run"), F.lit(time.time_ns()).alias("finished"))
    line.write.mode("append").parquet(f"{base}/finished_runs")


def current_run(spark: SparkSession, base: str) -> str:
    """The folder of the run below `base` that was published last."""
    runs = spark.read.schema("run string, finished long").parquet(f"{base.rstrip('/')}/finished_runs")
    return posixpath.join(base.rstrip("/"), runs.orderBy(F.desc("finished")).first()["run"])
