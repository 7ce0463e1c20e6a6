"""The stars that a review's text suggests, in whatever language it is written.

Nothing is known about words beforehand.  Reviews with stars teach what each
word, pair of words or emoji is worth.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
#: Fewer different texts with stars than this tell no more than their mean.
LEAST_TEXTS = 200
BUCKETS = 1 << 16
#: A word with its vowel signs, or any other sign that is no digit or space.
TERM = r"([\p{L}\p{M}]+|[^\p{L}\p{M}\p{N}\s])"


def text_terms(text: Column | str) -> Column:
    """The different words and signs of a text, and pairs of neighbours."""
    found = F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(1))
    pairs = F.zip_with(found, F.slice(found, 2, F.greatest(F.size(found) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(found, F.filter(pairs, lambda pair: pair.isNotNull())))


def expected_stars(reviews: DataFrame) -> DataFrame:
    """``review_id``, ``url``, ``stars`` and ``expected_stars`` (1 to 5) of each
    of the current ``reviews``.

    Equal texts share a fold, and each fold is estimated by a linear regression
    on the starred texts of the others, so no estimate knows the stars given
    with its text.  With few texts it is the mean of the reviews with other texts.
    It is NULL for a text that is missing or blank, or with nothing to learn from.
    ``reviews`` is read several times and should be stored.
    """
    known = F.col("review_text").rlike(r"(?U)\S")
    starred = reviews.where(known & F.col("stars").isNotNull())
    texts = starred.groupBy("review_text").agg(F.count("*").alias("n"), F.sum("stars").alias("total"))
    distinct, n, total = texts.agg(F.count("*"), F.sum("n"), F.sum("total")).first()
    if distinct < LEAST_TEXTS:
        same = lambda c: F.when(F.col("stars").isNotNull(), F.col(c)).otherwise(0)
        rows = reviews.join(texts, "review_text", "left")
        estimate = F.try_divide((F.lit(total or 0) - same("total")).cast("double"), F.lit(n or 0) - same("n"))
    else:
        fold = F.pmod(F.xxhash64("review_text"), F.lit(FOLDS)).cast("int").alias("fold")
        terms = text_terms(F.coalesce("review_text", F.lit(""))).alias("terms")
        rows = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="terms", outputCol="features").transform(reviews.select("*", fold, terms))
        learnt = rows.where(known & F.col("stars").isNotNull()).select("fold", "features", F.col("stars").cast("double").alias("label"))
        doubt = 0.003 + 10 / n  # the fewer reviews there are, the less a word can mean
        fit = LinearRegression(regParam=doubt, standardization=False, solver="l-bfgs", maxIter=20).fit
        models = [fit(learnt.where(F.col("fold") != k)).setPredictionCol(f"by_{k}") for k in range(FOLDS)]
        rows = reduce(lambda df, model: model.transform(df), models, rows)
        estimate = F.get(F.array(*(f"by_{k}" for k in range(FOLDS))), F.col("fold"))
    within = F.least(F.lit(5.0), F.greatest(F.lit(1.0), estimate))
    return rows.select("review_id", "url", "stars", F.when(known & estimate.isNotNull(), within).alias("expected_stars"))
