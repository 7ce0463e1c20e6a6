"""Silver layer: cleaned listings and the deduplicated restaurant dimension.

Both read the bronze table and never touch ``reviews_list``, so the scan
prunes the widest column.  ``silver_listings`` is a filter and projection with
no shuffle; ``silver_restaurants`` adds one shuffle, for the best row per
restaurant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinelytics.functions import cleaning as C

LISTING_COLUMNS = [
    "restaurant_name",
    "address",
    "listing_type",
    "city",
    "rating",
    "votes",
    "cost_for_two",
    "has_online_order",
    "has_table_booking",
    "ingested_at",
]

RESTAURANT_COLUMNS = [
    "restaurant_name",
    "address",
    "location",
    "city",
    "listing_type",
    "restaurant_type",
    "has_online_order",
    "has_table_booking",
    "rating",
    "votes",
    "cost_for_two",
    "cuisines_all",
    "primary_cuisine",
    "dish_liked",
    "url",
    "ingested_at",
    "price_tier",
    "rating_segment",
]

# Key columns of the restaurant dimension: name and address, case-folded.
KEY_COLUMNS = ["name_key", "address_key"]


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose value is NULL, empty or only spaces."""
    return df.where(C.is_named(column))


def restaurant_key(name: Column | str, address: Column | str) -> list[Column]:
    """The restaurant key: name and address lower-cased with trailing spaces
    ignored.  NULL addresses group together but never join."""
    return [C.match_key(name).alias("name_key"), C.match_key(address).alias("address_key")]


def silver_listings(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The listing fact table: one typed row per named bronze row.

    Rows whose name is NULL or blank are dropped; repeated rows stay, so
    listing counts keep every delivered record.  Text columns are trimmed and
    cut to their widths; rating, cost and the yes/no flags are parsed.
    Columns named in ``keep`` are carried through after the others.
    """
    named = drop_blank(bronze, "name")
    return named.select(
        C.trim_and_cap("name", C.NAME_WIDTH).alias("restaurant_name"),
        C.trim_and_cap("address", C.ADDRESS_WIDTH).alias("address"),
        C.trim_and_cap("listed_in_type", C.LISTING_TYPE_WIDTH).alias("listing_type"),
        C.trim_and_cap("listed_in_city", C.CITY_WIDTH).alias("city"),
        C.parse_rating("rate").alias("rating"),
        F.col("votes").cast("bigint").alias("votes"),
        C.parse_cost("approx_cost_for_two").alias("cost_for_two"),
        C.yes_no_flag("online_order").alias("has_online_order"),
        C.yes_no_flag("book_table").alias("has_table_booking"),
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        *keep,
    )


def cleaned_restaurant_rows(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every named bronze row cleaned into the restaurant dimension's columns,
    plus the restaurant key and the columns named in ``keep``; one row per
    listing, before deduplication."""
    named = drop_blank(bronze, "name")
    cleaned = named.select(
        C.trim_and_cap("name", C.NAME_WIDTH).alias("restaurant_name"),
        C.trim_and_cap("address", C.ADDRESS_WIDTH).alias("address"),
        C.trim_and_cap("location", C.LOCATION_WIDTH).alias("location"),
        C.trim_and_cap("listed_in_city", C.CITY_WIDTH).alias("city"),
        C.trim_and_cap("listed_in_type", C.LISTING_TYPE_WIDTH).alias("listing_type"),
        C.trim_and_cap("rest_type", C.RESTAURANT_TYPE_WIDTH).alias("restaurant_type"),
        C.yes_no_flag("online_order").alias("has_online_order"),
        C.yes_no_flag("book_table").alias("has_table_booking"),
        C.parse_rating("rate").alias("rating"),
        F.col("votes").cast("bigint").alias("votes"),
        C.parse_cost("approx_cost_for_two").alias("cost_for_two"),
        C.trim_and_cap("cuisines", C.CUISINES_WIDTH).alias("cuisines_all"),
        C.primary_cuisine("cuisines").alias("primary_cuisine"),
        C.trim_and_cap("dish_liked", C.DISH_LIKED_WIDTH).alias("dish_liked"),
        F.col("url"),
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        *keep,
    )
    return cleaned.select(
        "*",
        *restaurant_key("restaurant_name", "address"),
        C.price_tier("cost_for_two").alias("price_tier"),
        C.rating_segment("rating").alias("rating_segment"),
    )


def best_listing_order() -> list[Column]:
    """Which listing represents a restaurant: most votes, then highest rating
    (NULLs last in both), then lowest url, city and listing type, then the
    remaining columns ascending, so the choice never depends on input order."""
    first = [
        F.col("votes").desc_nulls_last(),
        F.col("rating").desc_nulls_last(),
        F.col("url").asc_nulls_last(),
        F.col("city").asc_nulls_last(),
        F.col("listing_type").asc_nulls_last(),
    ]
    rest = [
        "restaurant_name",
        "address",
        "location",
        "restaurant_type",
        "has_online_order",
        "has_table_booking",
        "cost_for_two",
        "cuisines_all",
        "primary_cuisine",
        "dish_liked",
        "ingested_at",
    ]
    return first + [F.col(c).asc_nulls_last() for c in rest]


def keep_best_row(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``order``.

    Planned as ``row_number() = 1``, which Spark turns into a partial
    ``WindowGroupLimit`` before the shuffle and a final one after it: every
    map task keeps only its best row per key, so a key holding a large share of
    all rows sends one row per task, not all of them, to one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def silver_restaurants(bronze: DataFrame, with_key: bool = False) -> DataFrame:
    """The restaurant dimension: one cleaned row per restaurant key, taken from
    its best listing (``best_listing_order``), with price tier and rating
    segment.  Input order and partitioning do not change the result."""
    best = keep_best_row(cleaned_restaurant_rows(bronze), KEY_COLUMNS, best_listing_order())
    return best.select(*RESTAURANT_COLUMNS, *(KEY_COLUMNS if with_key else []))


def restaurant_review_lists(bronze: DataFrame) -> DataFrame:
    """Which review lists each restaurant carries: one row per restaurant key
    and distinct list, with the list's SHA-256 as ``list_id``.  Restaurants
    without an address are left out, as they can't be told apart."""
    rows = drop_blank(bronze, "name").where(F.col("address").isNotNull() & F.col("reviews_list").isNotNull())
    name, address = C.trim_and_cap("name", C.NAME_WIDTH), C.trim_and_cap("address", C.ADDRESS_WIDTH)
    return rows.select(*restaurant_key(name, address), F.sha2("reviews_list", 256).alias("list_id")).distinct()
