"""The rating a restaurant should have, going by everything but its own
displayed rating."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelytics.operators import silver

FOLDS = 5
#: Fewer rated restaurants than this tell no more than their mean.
LEAST_RATED = 100
#: With so many starred reviews, their mean counts half.
DOUBT = 5


def rating_features(restaurants: DataFrame, stars: DataFrame) -> DataFrame:
    """One row per restaurant: name, address, rating, a random but fixed
    ``fold``, and the features to estimate its rating by.

    ``restaurants`` are silver restaurants with their keys, ``stars`` the sums
    of their reviewers' stars (``list_reviews.star_sums``).  What is missing
    counts as 0 and has a feature of its own to say so.
    """
    joined = restaurants.join(stars, silver.KEY_COLUMNS, "left")
    reviews = F.coalesce("n_reviews", F.lit(0))
    above = F.coalesce((F.col("stars") / F.col("n_reviews")).cast("double") - 3, F.lit(0.0))
    trust = reviews / (reviews + DOUBT)
    known = lambda c: F.col(c).isNotNull().cast("double")
    size = lambda c: F.coalesce(F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")), F.lit(0.0))
    features = {
        "stars": above,
        "trusted_stars": above * trust,
        "trust": trust,
        "has_stars": (reviews > 0).cast("double"),
        "votes": size("votes"),
        "has_votes": known("votes"),
        "cost": size("cost_for_two"),
        "has_cost": known("cost_for_two"),
        "online": F.col("has_online_order").cast("double"),
        "booking": F.col("has_table_booking").cast("double"),
    }
    fold = F.pmod(F.xxhash64(*silver.KEY_COLUMNS), F.lit(FOLDS)).cast("int")
    return joined.select("restaurant_name", "address", "rating", fold.alias("fold"), F.struct(*(c.alias(n) for n, c in features.items())).alias("by"))


def expected_ratings(features: DataFrame) -> DataFrame:
    """``restaurant_name``, ``address``, ``rating`` and ``expected_rating``.

    Restaurants are split into folds, and a linear regression on the rated ones
    of all other folds estimates those of each fold, so no estimate knows the
    restaurant's own rating.  With few rated restaurants the estimate is the
    mean rating of the others; without any it is NULL.  ``features`` is read
    several times and should be stored.
    """
    rated, total = features.agg(F.count("rating"), F.sum("rating")).first()
    own = F.coalesce("rating", F.lit(0))
    others = F.lit(rated) - F.col("rating").isNotNull().cast("int")
    estimate = F.try_divide((F.lit(total or 0) - own).cast("double"), others)
    if rated >= LEAST_RATED:
        estimate = _regression(features)
    expected = F.least(F.lit(5.0), F.greatest(F.lit(1.0), estimate))
    return features.select("restaurant_name", "address", "rating", F.when(estimate.isNotNull(), expected).alias("expected_rating"))


def _regression(features: DataFrame) -> Column:
    """The estimate of the model fitted without the row's fold."""
    names = features.schema["by"].dataType.names
    known = features.where("rating is not null").select("fold", F.col("rating").cast("double").alias("label"), "by.*")
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(known)
    fit = LinearRegression(regParam=1e-4).fit
    models = [fit(rows.where(F.col("fold") != fold)) for fold in range(FOLDS)]
    of_fold = lambda values: F.get(F.array(*map(F.lit, values)), F.col("fold"))
    terms = [of_fold([float(m.coefficients[i]) for m in models]) * F.col(f"by.{name}") for i, name in enumerate(names)]
    return sum(terms, of_fold([float(m.intercept) for m in models]))
