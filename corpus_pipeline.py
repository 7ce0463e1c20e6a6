"""Turn raw documents into packed training sequences.

Each stage takes the session, the documents that the stage before it kept and
the data folder.  Its result is stored before the next stage reads it, so each
can be run again on its own.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dinelytics.llm.near_duplicates import keep_one_of_each
from dinelytics.llm.packing import WORDS, pack_documents
from dinelytics.llm.quality_rules import keep_good
from dinelytics.llm.secret_scan import remove_secrets
from dinelytics.llm.tables import model_file, store, table
from dinelytics.llm.toxicity import drop_toxic


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk: too short, repetitive, or beyond a learnt cutoff."""
    return keep_good(docs, table(spark, sf_dir, "labels"))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(docs, table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return keep_one_of_each(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passwords, keys and tokens out of the texts."""
    return remove_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into full sequences."""
    return pack_documents(docs, Path(model_file(WORDS)).read_text())


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("secret scan", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the folder's documents to packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
