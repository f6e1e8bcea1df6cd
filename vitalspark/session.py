"""Session helpers: where jobs may write, and how table folders are read."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    ``spark.checkpoint.dir`` is read from the session. Only a local session may
    fall back to a fresh folder of its own (as tests do); on a cluster a machine-local
    folder would not survive the loss of an executor, so an unset value is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job outputs"
            )
        root = tempfile.mkdtemp(prefix="vitalspark-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/vitalspark/{job}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of a folder that holds one Parquet file or folder per table."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
