"""Intermediate tables in the folder that the cluster shares for checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints; work folders go below it.

    A session on one machine that names none gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ratebook-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point DataFrame.checkpoint at spark.checkpoint.dir when the context has no folder yet."""
    root = scratch_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared scratch root, unique to this run."""
    return f"{scratch_root(spark)}/ratebook/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh work folder and read it from there.

    Unlike a cached frame it survives lost executors, and a later plan over the same tables
    never picks it up after the tables have changed.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
