"""Score the quality of texts by logistic regression on hashed word n-grams.

The model is learnt by follow-the-regularised-leader updates, one document at a
time, which leave most weights at exactly zero.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelytics.llm.pieces import Remembered
from dinelytics.llm.samples import in_fold, labelled_sample, mean_weights
from dinelytics.llm.tables import table

BUCKETS = 1 << 20
SCALE = 10.0  # n-grams of a text count with their share of it times this
RUNS = re.compile(r"([A-ZÀ-ÖØ-Þ]{2,})|([A-ZÀ-ÖØ-Þ])|([^\W\d_]+)|(\d+)|(.)\5*", re.S)


def _hashes(word: str) -> tuple[int, int]:
    """Of the word itself and of its form: which kinds of characters follow
    each other, with marks as they are."""
    form = "".join("A" if m[1] else "X" if m[2] else "x" if m[3] else "0" if m[4] else m[5] for m in RUNS.finditer(word))
    return zlib.crc32(word.lower().encode(errors="replace")), zlib.crc32(b"form " + form.encode(errors="replace"))


_remembered = Remembered(_hashes)


def ngrams(text: str) -> np.ndarray:
    """The buckets of a text's words and pairs of neighbours, both as written
    and by form; a pair that was there before also counts as a repeat."""
    hashes = np.array(list(map(_remembered.__getitem__, text.split())), np.int64).reshape(-1, 2)
    pairs = (hashes[:-1] * 1_000_003 + hashes[1:] * 7 + 1) % 4_294_967_291
    repeats = len(pairs) - len(np.unique(pairs[:, 0]))
    return np.concatenate([hashes.ravel(), pairs.ravel(), np.full(2 * repeats, 1)]) % (BUCKETS - 1) + 1


def score(text: str, weights: np.ndarray) -> float:
    """The chance that the text is good; bucket 0 has the constant."""
    grams = ngrams(text)
    total = weights[0] + SCALE * float(weights[grams].sum()) / max(1, len(grams))
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def learn(rows: list[tuple[str, int]], passes: int, rate: float = 0.5, sparse: float = 0.02, smooth: float = 0.1) -> np.ndarray:
    """Weights from ``rows`` of text and label (0 or 1)."""
    lean, squares = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = lean[at]
        return np.where(np.abs(z) <= sparse, 0, -(z - np.sign(z) * sparse) / ((1 + np.sqrt(squares[at])) / rate + smooth))

    for _ in range(passes):
        for text, label in rows:
            at, counts = np.unique(ngrams(text), return_counts=True)
            value = np.append(1.0, SCALE * counts / max(1, counts.sum()))
            at = np.append(0, at)
            now = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(now @ value, -30, 30))) - label) * value
            step = (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / rate
            lean[at] += slope - step * now
            squares[at] += slope**2
    return weights(slice(None)).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, rows: int = 20_000, per_share: int = 5_000, passes: int = 4) -> np.ndarray:
    """The mean of the weights learnt from shares of at most
    ``rows`` labelled documents (``quality``); zeros without any."""
    shares = -(-min(rows, max(1, labels.count())) // per_share)
    weights = mean_weights(labelled_sample(docs, labels, "quality", rows), shares, lambda found: learn(found, passes))
    return np.zeros(BUCKETS, np.float32) if weights is None else weights


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to every document.  Null and empty texts get
    the score that the constant alone gives."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 4 MB, whatever the data

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([score(x or "", shared.value) for x in batch])

    return docs.withColumn("score", scored(text))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a third of the labels, by id, are
    held out from learning."""
    docs, labels = table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "labels")
    weights = fit(docs, labels.where(~in_fold(F.col("doc_id"), 3, 1)))
    held_out = in_fold(F.col("doc_id"), 3, 1).alias("held_out")
    return score_quality(docs, weights).select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
