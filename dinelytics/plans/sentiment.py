"""Review-sentiment jobs over a data folder holding ``listings_raw.parquet``
and ``sentiment_lexicon.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinelytics.operators import sentiment as S
from dinelytics.plans import market
from dinelytics.plans.progress import report
from dinelytics.sources.catalog import Layers
from dinelytics.sources.listings import read_table


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's sentiment lexicon."""
    return read_table(spark, data_dir, "sentiment_lexicon")


def distinct_review_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's distinct review-list texts."""
    return S.distinct_review_lists(market.bronze(spark, data_dir))


def explode_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review of every distinct list."""
    return S.explode_reviews(S.distinct_review_lists(market.bronze(spark, data_dir)))


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, scorable reviews of every distinct list."""
    return S.clean_reviews(explode_reviews(spark, data_dir))


def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews with their compound scores."""
    return S.score_reviews(clean_review_text(spark, data_dir), lexicon(spark, data_dir))


def sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-list restaurant sentiment (not stored)."""
    return S.restaurant_sentiment(market.bronze(spark, data_dir), lexicon(spark, data_dir))


def restaurant_sentiment(spark: SparkSession, data_dir: str, layers: Layers | None = None) -> DataFrame:
    """Store and return ``gold.restaurant_sentiment``, reporting its row count."""
    stored = (layers or Layers(spark)).overwrite(sentiment(spark, data_dir), "gold", "restaurant_sentiment")
    report("gold.restaurant_sentiment: %d rows", stored.count())
    return stored


def restaurant_sentiment_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment pooled per restaurant over its distinct review texts."""
    return S.restaurant_sentiment_pooled(market.bronze(spark, data_dir), lexicon(spark, data_dir))


def gap(spark: SparkSession, data_dir: str, min_reviews: int = 5) -> DataFrame:
    """The rating-versus-sentiment rows, lazily (nothing stored)."""
    return S.rating_sentiment_gap(
        spark, market.restaurants(spark, data_dir), sentiment(spark, data_dir), min_reviews
    )


def rating_sentiment_gap(spark: SparkSession, data_dir: str, layers: Layers | None = None) -> DataFrame:
    """Store ``silver.restaurants`` and ``gold.restaurant_sentiment``, publish
    ``gold.v_rating_sentiment_gap`` over them as a view and return the view."""
    layers = layers or Layers(spark)
    layers.overwrite(market.restaurants(spark, data_dir), "silver", "restaurants")
    layers.overwrite(sentiment(spark, data_dir), "gold", "restaurant_sentiment")
    view_sql = S.rating_sentiment_gap_view_sql(
        layers.qualified("silver", "restaurants"), layers.qualified("gold", "restaurant_sentiment")
    )
    return layers.publish_view(view_sql, "gold", "v_rating_sentiment_gap")


def inflation_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highly rated restaurants with the coolest review text."""
    return S.inflation_suspects(gap(spark, data_dir))


def hidden_gems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten low-rated restaurants with the warmest review text."""
    return S.hidden_gems(gap(spark, data_dir))


def rating_sentiment_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars against sentiment, one point per rating."""
    return S.rating_sentiment_scatter(gap(spark, data_dir))
