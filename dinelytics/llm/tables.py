"""Reading and storing tables, shared by the text operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from dinelytics.sources.checkpoints import settle, shared_folder

__all__ = ["model_file", "settle", "shared_folder", "store", "table"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder, by any path Spark reads."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new place in the shared folder, and read it
    from there."""
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def model_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
