"""Cutting the lineage of long jobs, in storage that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, which all executors share; only
    a session without one (a single machine) gets a temporary folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it in the shared folder and go on from there,
    so that a lost executor costs a re-read, not a re-run."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
