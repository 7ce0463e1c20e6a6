"""Single reviews from the review lists of listings: their stars beside the
displayed rating, and texts that several restaurants share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelytics.functions import reviews as R
from dinelytics.functions.numeric import ratio_half_up
from dinelytics.operators import silver
from dinelytics.operators.sentiment import clean_reviews, explode_reviews, list_texts


def starred_reviews(bronze: DataFrame) -> DataFrame:
    """Each restaurant's reviews with stars: its key, ``stars`` and ``text_id``,
    a hash of the text.  A review in several lists or versions of a list counts
    once.  Every distinct list is read once."""
    items = list_texts(bronze).select("list_id", F.explode(R.list_items("reviews_list")).alias("item"))
    found = items.select("list_id", R.stars_of_item("item").alias("stars"), R.review_of_item("item").alias("text"))
    starred = found.where("stars is not null and text is not null").select("list_id", "stars", F.sha2("text", 256).alias("text_id"))
    lists = silver.restaurant_review_lists(bronze)
    return lists.join(starred.distinct(), "list_id").select(*silver.KEY_COLUMNS, "stars", "text_id").distinct()


def star_sums(bronze: DataFrame) -> DataFrame:
    """Per restaurant key: ``n_reviews`` with stars and their sum ``stars``."""
    return starred_reviews(bronze).groupBy(*silver.KEY_COLUMNS).agg(F.count("*").alias("n_reviews"), F.sum("stars").alias("stars"))


def review_star_gap(restaurants: DataFrame, stars: DataFrame, min_reviews: int = 20) -> DataFrame:
    """The displayed rating beside the mean of the reviewers' stars, for
    restaurants with ``min_reviews`` starred reviews at least.

    ``restaurants`` are silver restaurants with their keys, ``stars`` the
    ``star_sums``.
    """
    rated = restaurants.where("rating is not null").join(stars.where(F.col("n_reviews") >= min_reviews), silver.KEY_COLUMNS)
    mean = F.col("stars") / F.col("n_reviews")
    return rated.select(
        "restaurant_name",
        "address",
        "location",
        "rating",
        "n_reviews",
        ratio_half_up(F.col("stars"), F.col("n_reviews"), 3, 2).alias("avg_stars"),
        F.round(F.col("rating") - mean, 2).cast("decimal(5,2)").alias("gap"),
    )


def copied_reviews(bronze: DataFrame) -> DataFrame:
    """Review texts found at several restaurants, with the number of those and
    of their names.

    Texts are compared in small letters, each run of white space as one space.
    Restaurants are counted by text and name first, so a text that very many
    share is summed up in parts.
    """
    reviews = clean_reviews(explode_reviews(list_texts(bronze)))
    text = F.regexp_replace(F.lower("text"), r"(?U)[\s\x1c-\x1f]+", " ")
    found = reviews.select("list_id", text.alias("review_text")).distinct()
    carried = found.join(silver.restaurant_review_lists(bronze), "list_id").select("review_text", *silver.KEY_COLUMNS).distinct()
    by_name = carried.groupBy("review_text", "name_key").agg(F.count("*").alias("restaurants"))
    texts = by_name.groupBy("review_text").agg(F.sum("restaurants").alias("restaurants"), F.count("*").alias("names"))
    return texts.where("restaurants > 1")
