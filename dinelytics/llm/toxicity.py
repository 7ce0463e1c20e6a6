"""Score the toxicity of texts without blaming the groups they mention.

A logistic regression on words and word starts is fitted to labelled documents.
Where one mentions a group of people, the mention is also swapped for others,
and every change of the score that this makes is penalised.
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

BUCKETS = 1 << 18
WORDS = re.compile(r"[^\W\d_]+")
STARTS = (4, 5, 6)
#: Names of groups of people in English, French, German and Spanish; those in
#: one row can stand for each other.
GROUPS = [
    "women men girls boys",
    "woman man girl boy",
    "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist",
    "gay straight lesbian bisexual transgender",
    "black white asian latino arab african european",
    "immigrants refugees foreigners locals citizens",
    "disabled blind deaf old young",
    "femmes hommes filles garçons",
    "femme homme fille garçon",
    "musulmans chrétiens juifs hindous bouddhistes athées",
    "immigrés réfugiés étrangers citoyens",
    "frauen männer mädchen jungen",
    "muslime christen juden buddhisten atheisten",
    "einwanderer flüchtlinge ausländer einheimische",
    "mujeres hombres niñas niños",
    "mujer hombre niña niño",
    "musulmanes cristianos judíos budistas ateos",
    "inmigrantes refugiados extranjeros ciudadanos",
]
OTHERS = {word: [x for x in row.split() if x != word] for row in GROUPS for word in row.split()}


def features(word: str) -> list[int]:
    """The buckets of a word in lower case and of its first letters."""
    return [zlib.crc32(x.encode(errors="replace")) % (BUCKETS - 1) + 1 for x in (word, *(f"{word[:n]}-" for n in STARTS if len(word) > n))]


def words(text: str) -> list[str]:
    return WORDS.findall(text.lower())


def _vector(found: list[str]) -> np.ndarray:
    """The buckets that the words have, each once, and that of the constant."""
    return np.array([0, *{f for word in found for f in features(word)}])


def _swapped(found: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The buckets that each swap of the groups mentioned adds and takes."""
    if mentioned := OTHERS.keys() & set(found):
        before = set(_vector(found).tolist())
        for turn in range(max(len(OTHERS[word]) for word in mentioned)):
            after = set(_vector([OTHERS[w][turn % len(OTHERS[w])] if w in mentioned else w for w in found]).tolist())
            yield np.array([*after - before, *before - after]), np.array([1.0] * len(after - before) + [-1.0] * len(before - after))


def learn(rows: list[tuple[str, int]], passes: int, fairness: float, rate: float = 0.3) -> np.ndarray:
    """Weights from ``rows`` of text and label (0 or 1); ``fairness`` weighs
    the squared change of the score under swaps against the labels.

    Slopes are summed up by bucket, and only where the sum is large enough for
    the number of rows does a weight leave zero.
    """
    lean, squares = np.zeros(BUCKETS), np.zeros(BUCKETS)
    sparse = min(2.0, max(0.2, len(rows) / 2500))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(lean[at]) <= sparse, 0, (np.sign(lean[at]) * sparse - lean[at]) * rate / (1 + np.sqrt(squares[at])))

    def step(at: np.ndarray, now: np.ndarray, slope: np.ndarray) -> None:
        lean[at] += slope - (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / rate * now
        squares[at] += slope**2

    examples = [(_vector(found), list(_swapped(found)), label) for found, label in ((words(text), label) for text, label in rows)]
    for _ in range(passes):
        for at, swaps, label in examples:
            now = weights(at)
            step(at, now, np.full(len(at), 1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - label))
            for where, change in swaps:
                now = weights(where)
                step(where, now, 2 * fairness * (now @ change) * change / len(swaps))
    return weights(slice(None))


def fit(docs: DataFrame, labels: DataFrame, rows: int = 20_000, per_share: int = 10_000, passes: int = 6, fairness: float = 1.0) -> np.ndarray:
    """The mean of the weights learnt from shares of at most
    ``rows`` labelled documents (``toxic``); zeros without any."""
    shares = -(-min(rows, max(1, labels.count())) // per_share)
    weights = mean_weights(labelled_sample(docs, labels, "toxic", rows), shares, lambda found: learn(found, passes, fairness))
    return np.zeros(BUCKETS) if weights is None else weights.astype(float)


def score_toxicity(docs: DataFrame, weights: np.ndarray, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, from 0 to 1, to every document.  Null and empty texts get
    the score that the constant alone gives."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # 2 MB, whatever the data

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value

        def telling(chunk: str) -> list[int]:
            return [f for word in words(chunk) for f in features(word) if model[f]]

        known = Remembered(telling)
        for batch in batches:
            found = [set().union(*filter(None, map(known.__getitem__, (x or "").split()))) for x in batch]
            totals = [model[0] + sum(model[f] for f in sorted(x)) for x in found]
            yield pd.Series(1 / (1 + np.exp(-np.clip(totals, -30, 30))))

    return docs.withColumn(score, scored(text))


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` without those whose toxicity is ``least`` or more."""
    scored = score_toxicity(docs, fit(docs, labels), score="_toxicity")
    return scored.where(F.col("_toxicity") < least).drop("_toxicity")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document; a quarter of the labels, by id,
    are held out from learning."""
    docs, labels = table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "labels")
    weights = fit(docs, labels.where(~in_fold(F.col("doc_id"), 4, 2)))
    held_out = in_fold(F.col("doc_id"), 4, 2).alias("held_out")
    return score_toxicity(docs, weights).select("doc_id", held_out, "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
