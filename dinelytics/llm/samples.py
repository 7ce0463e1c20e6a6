"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the document falls in one of ``folds`` equal parts, by the
    checksum of its id; false for null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents.

    Beyond ``rows``, labels with the lowest hashes of their ids are taken.  So
    few are sent to all tasks, and the texts of other documents never move.
    Where labels of one id differ, the larger counts.
    """
    chosen = labels.groupBy("doc_id").agg(F.max(label).alias("label")).where("doc_id is not null and label is not null")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")


def mean_weights(sample: DataFrame, shares: int, learn: Callable[[list[tuple[str, int]]], np.ndarray]) -> np.ndarray | None:
    """The mean of the weights learnt from each of ``shares`` parts of a sample,
    or None when it is empty.

    A document's id decides its part.  So the model, and how many vectors of
    weights reach the driver, do not depend on the number of partitions.
    """

    def part(found: pd.DataFrame) -> pd.DataFrame:
        rows = found.sort_values(["turn", "text"])[["text", "label"]].itertuples(index=False, name=None)
        return pd.DataFrame({"weights": [learn(list(rows)).astype(np.float32).tobytes()]})

    parts = sample.select(F.pmod(F.hash("doc_id"), F.lit(shares)).alias("share"), F.xxhash64("doc_id").alias("turn"), "text", "label")
    found = parts.groupBy("share").applyInPandas(part, "weights binary").collect()
    return np.mean([np.frombuffer(r.weights, np.float32) for r in found], axis=0) if found else None
