"""Jobs over single reviews: those in the listings' review lists and the feed of
dated reviews.  Each takes a session and the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinelytics.operators import dated_reviews as D, expected, list_reviews as L, review_stars, silver
from dinelytics.plans.market import bronze
from dinelytics.plans.sentiment import lexicon
from dinelytics.sources.catalog import Layers
from dinelytics.sources.checkpoints import settle
from dinelytics.sources.listings import read_table


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every dated review."""
    return D.current_reviews(read_table(spark, data_dir, "dated_reviews"))


def restaurant_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which places are getting better or worse, month by month."""
    return D.sentiment_trend(current(spark, data_dir), lexicon(spark, data_dir))


def review_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where reviews are written in scripts that the lexicon can't score."""
    return D.language_mix(current(spark, data_dir), read_table(spark, data_dir, "listings_raw"), lexicon(spark, data_dir))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks with far more reviews than a restaurant usually gets."""
    return D.review_bursts(current(spark, data_dir))


def stars_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stars that each review's text suggests, in any language."""
    return review_stars.expected_stars(settle(current(spark, data_dir)))


def copied_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review texts that appear at several restaurants."""
    return L.copied_reviews(bronze(spark, data_dir))


def review_star_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the displayed rating departs from the reviewers' own stars."""
    listings = bronze(spark, data_dir)
    return L.review_star_gap(silver.silver_restaurants(listings, with_key=True), L.star_sums(listings))


def expected_ratings(spark: SparkSession, data_dir: str, layers: Layers | None = None) -> DataFrame:
    """The rating to expect of each restaurant, unrated ones included.  Stores
    the features that it goes by as ``silver.rating_features``."""
    listings = bronze(spark, data_dir)
    features = expected.rating_features(silver.silver_restaurants(listings, with_key=True), L.star_sums(listings))
    return expected.expected_ratings((layers or Layers(spark)).overwrite(features, "silver", "rating_features"))
