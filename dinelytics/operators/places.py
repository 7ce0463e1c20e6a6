"""Which listings are the same place, whatever their spelling.

Listings of one page are one place, and so are pages that list a restaurant
under the same name and address.  These links carry on through any number of
listings, so places are the connected components of the pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelytics.functions import cleaning as C
from dinelytics.operators import silver
from dinelytics.operators.components import connected_components


def known_listings(bronze: DataFrame) -> DataFrame:
    """``url``, restaurant ``key``, number of ``listings`` and the ``best`` of
    them for each page and key.  Nameless listings have neither key nor best.

    The best listing has an address if any has, then most votes, the highest
    rating, and the first name and address.
    """
    name, address = C.trim_and_cap("name", C.NAME_WIDTH), C.trim_and_cap("address", C.ADDRESS_WIDTH)
    rows = bronze.select("url", C.is_named("name").alias("named"), name.alias("name"), address.alias("address"), "votes", C.parse_rating("rate").alias("rating"))
    highest_first = lambda c: F.struct(F.col(c).isNull(), -F.col(c))
    order = F.struct(
        (F.coalesce("address", F.lit("")) == "").alias("no_address"),
        highest_first("votes").alias("votes"),
        highest_first("rating").alias("rating"),
        "name",
        F.col("address").isNull().alias("address_missing"),
        "address",
    )
    key = F.when(F.col("named"), F.struct(*silver.restaurant_key("name", "address")))
    return rows.groupBy("url", key.alias("key")).agg(F.count("*").alias("listings"), F.min(F.when(F.col("named"), order)).alias("best"))


def place_urls(known: DataFrame) -> DataFrame:
    """``url`` and ``place_id``, the first page of its place, for every page.

    Each page is linked with the first page of every restaurant key that it
    lists, so a chain's key with very many pages makes one link for each.
    """
    keyed = known.where("key.address_key <> ''").select("key", "url")
    first = keyed.groupBy("key").agg(F.min("url").alias("first"))
    same = connected_components(keyed.join(first, "key").select(F.col("url").alias("a"), F.col("first").alias("b")))
    pages = known.select("url").distinct().join(same.withColumnRenamed("node", "url"), "url", "left")
    return pages.select("url", F.coalesce("component", "url").alias("place_id"))


def places(known: DataFrame, urls: DataFrame) -> DataFrame:
    """One row per place: its pages, restaurant keys, listings and the name and
    address of its best listing, NULL for a place that no listing names."""
    return (
        known.join(urls, "url")
        .groupBy("place_id")
        .agg(
            F.min("best").alias("best"),
            F.count_distinct("url").alias("urls"),
            F.count_distinct("key").alias("restaurant_keys"),
            F.sum("listings").alias("listings"),
        )
        .select("place_id", F.col("best.name").alias("restaurant_name"), "best.address", "urls", "restaurant_keys", "listings")
    )
