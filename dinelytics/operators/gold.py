"""Gold layer: the six market aggregates.

Each table has its own population, as documented per function.  Means are
exact (``functions.numeric``): two-decimal ratings round half up from exact
sums, integer means truncate toward zero.

All six add up, so each function takes either the silver rows or sums of them
made earlier (``restaurant_sums``, ``listing_sums``).  Sums of different parts
of a silver table can be put together and added up again, so a part that
hasn't changed is never read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dinelytics.functions.numeric import ratio_half_up, share_half_up, truncated_ratio

#: What the restaurant aggregates group and filter by.
RESTAURANT_GROUP = ["city", "location", "primary_cuisine", "price_tier", "has_online_order", "is_rated", "is_priced"]
LISTING_GROUP = ["listing_type", "is_rated"]


def _one_each(rows: DataFrame, group: Sequence[str], count: str, **more: Column) -> DataFrame:
    """Every silver row as a group of one, with what the aggregates add up."""
    parts = {
        "is_rated": F.col("rating").isNotNull(),
        "is_priced": F.col("cost_for_two").isNotNull(),
        count: F.lit(1).cast("long"),
        "ratings": F.col("rating"),
        "votes": F.col("votes"),
        "voted": F.col("votes").isNotNull().cast("long"),
        "costs": F.col("cost_for_two").cast("long"),
        "priced": F.col("cost_for_two").isNotNull().cast("long"),
    }
    named = {c: F.col(c) for c in group if c not in parts} | parts | more
    return rows.select(*(c.alias(name) for name, c in named.items()))


def _restaurants(rows: DataFrame, split: Sequence[str] = ()) -> DataFrame:
    """Restaurants as groups of one; sums of restaurants as they are."""
    if "restaurants" in rows.columns:
        return rows
    booked = F.col("has_table_booking")
    more = {"bookings": booked.cast("long"), "bookings_known": booked.isNotNull().cast("long")}
    return _one_each(rows, [*split, *RESTAURANT_GROUP], "restaurants", **more)


def _listings(rows: DataFrame, split: Sequence[str] = ()) -> DataFrame:
    """Listings as groups of one; sums of listings as they are."""
    return rows if "listings" in rows.columns else _one_each(rows, [*split, *LISTING_GROUP], "listings")


def _added_up(groups: DataFrame, by: Sequence[str]) -> DataFrame:
    return groups.groupBy(*by).agg(*(F.sum(c).alias(c) for c in groups.columns if c not in by))


def restaurant_sums(restaurants: DataFrame, *split: str) -> DataFrame:
    """Counts and sums of restaurants, from which all restaurant aggregates
    follow: one row per combination of ``RESTAURANT_GROUP`` and of the columns
    named in ``split``."""
    return _added_up(_restaurants(restaurants, split), [*split, *RESTAURANT_GROUP])


def listing_sums(listings: DataFrame, *split: str) -> DataFrame:
    """Counts and sums of listings, one row per listing type, whether the
    listings are rated, and ``split``."""
    return _added_up(_listings(listings, split).drop("is_priced"), [*split, *LISTING_GROUP])


def _count(c: Column | str) -> Column:
    """A sum of counts, 0 without any."""
    return F.coalesce(F.sum(c), F.lit(0).cast("long"))


def _mean_rating(count: str) -> Column:
    return ratio_half_up(F.sum("ratings"), F.sum(F.when(F.col("is_rated"), F.col(count))), 3, 2)


def kpi_summary(restaurants: DataFrame) -> DataFrame:
    """One-row landscape over every restaurant, unrated included.

    Distinct localities and cuisines compare exactly; a NULL location is not
    counted, and an empty primary cuisine counts as one value.
    """
    online = F.col("has_online_order")
    return _restaurants(restaurants).agg(
        _count("restaurants").alias("total_restaurants"),
        _count(F.when(F.col("is_rated"), F.col("restaurants"))).alias("rated_restaurants"),
        _mean_rating("restaurants").alias("avg_rating"),
        truncated_ratio(F.sum("costs"), F.sum("priced")).alias("avg_cost_for_two"),
        share_half_up(F.sum(online * F.col("restaurants")), F.sum(F.when(online.isNotNull(), F.col("restaurants"))), 4, 1, 100).alias(
            "online_order_pct"
        ),
        share_half_up(F.sum("bookings"), F.sum("bookings_known"), 4, 1, 100).alias("table_booking_pct"),
        F.count_distinct("location").alias("total_localities"),
        F.count_distinct("primary_cuisine").alias("total_cuisines"),
    )


def city_cuisine_performance(restaurants: DataFrame) -> DataFrame:
    """Per listing area and non-empty primary cuisine: restaurant count
    (unrated included), mean rating and cost, vote total and online share."""
    online = F.col("has_online_order")
    scoped = _restaurants(restaurants).where(F.col("primary_cuisine") != "")
    return scoped.groupBy("city", "primary_cuisine").agg(
        F.sum("restaurants").alias("restaurant_count"),
        _mean_rating("restaurants").alias("avg_rating"),
        truncated_ratio(F.sum("costs"), F.sum("priced")).alias("avg_cost_for_two"),
        F.sum("votes").alias("total_votes"),
        share_half_up(F.sum(online * F.col("restaurants")), F.sum(F.when(online.isNotNull(), F.col("restaurants"))), 3, 2).alias(
            "online_order_ratio"
        ),
    )


def market_gaps(
    restaurants: DataFrame,
    min_supply: int = 2,
    max_supply: int = 5,
    min_rating: float = 4.0,
    min_demand: int = 1000,
) -> DataFrame:
    """Locality and cuisine pairs that are highly rated, in demand and scarcely
    supplied: where a new restaurant could open.

    Over rated restaurants with a primary cuisine (``''`` kept): supply is the
    group's size (unrated competitors are not counted), demand the vote total.
    Bounds are inclusive and test the unrounded mean rating exactly
    (``sum >= min_rating * supply``).
    """
    scoped = _restaurants(restaurants).where(F.col("is_rated") & F.col("primary_cuisine").isNotNull())
    grouped = scoped.groupBy("location", "primary_cuisine").agg(
        F.sum("restaurants").alias("supply"),
        F.sum("ratings").alias("_rating_sum"),
        _mean_rating("restaurants").alias("avg_rating"),
        F.sum("votes").alias("demand_signal"),
    )
    threshold = F.lit(str(min_rating)).cast(DecimalType(10, 4)) * F.col("supply")
    kept = grouped.where(
        F.col("supply").between(min_supply, max_supply)
        & (F.col("_rating_sum") >= threshold)
        & (F.col("demand_signal") >= min_demand)
    )
    return kept.select(
        "location",
        "primary_cuisine",
        "supply",
        "avg_rating",
        "demand_signal",
        truncated_ratio(F.col("demand_signal"), F.col("supply")).alias("votes_per_restaurant"),
    )


def online_order_effect(restaurants: DataFrame) -> DataFrame:
    """Per price tier (``Unknown`` kept) and online flag, over rated
    restaurants: count, mean rating and truncated mean votes."""
    rated = _restaurants(restaurants).where("is_rated")
    return rated.groupBy("price_tier", "has_online_order").agg(
        F.sum("restaurants").alias("n"),
        _mean_rating("restaurants").alias("avg_rating"),
        truncated_ratio(F.sum("votes"), F.sum("voted")).alias("avg_votes"),
    )


def value_leaders(restaurants: DataFrame, min_n: int = 20, top: int = 100) -> DataFrame:
    """Localities ranked by rating per rupee.

    Over rated and priced restaurants, per location (NULL is a group) with at
    least ``min_n`` rows: 1000 times the unrounded mean rating over the
    unrounded mean cost, i.e. ``1000 * sum(rating) / sum(cost)``, rounded to
    three decimals and NULL on a zero mean cost.  Keeps the ``top`` locations
    by that index, NULLs last, ties by location.
    """
    scoped = _restaurants(restaurants).where("is_rated and is_priced")
    grouped = scoped.groupBy("location").agg(
        F.sum("restaurants").alias("n_restaurants"),
        _mean_rating("restaurants").alias("avg_rating"),
        truncated_ratio(F.sum("costs"), F.sum("priced")).alias("avg_cost"),
        F.sum("ratings").alias("_rating_sum"),
        F.sum("costs").alias("_cost_sum"),
    )
    index = F.round(
        F.try_divide(F.col("_rating_sum") * F.lit(1000), F.col("_cost_sum").cast(DecimalType(20, 0))), 3
    ).try_cast(DecimalType(6, 3))
    ranked = grouped.where(F.col("n_restaurants") >= min_n).select(
        "location", "n_restaurants", "avg_rating", "avg_cost", index.alias("rating_per_1000rs")
    )
    return ranked.orderBy(
        F.col("rating_per_1000rs").desc_nulls_last(), F.col("location").asc_nulls_last()
    ).limit(top)


def listing_type_effect(listings: DataFrame) -> DataFrame:
    """Per listing type, over rated listings (not restaurants: a restaurant
    counts once per listing, repeats included): count, mean rating, truncated
    mean cost and vote total."""
    rated = _listings(listings).where("is_rated")
    return rated.groupBy("listing_type").agg(
        F.sum("listings").alias("n"),
        _mean_rating("listings").alias("avg_rating"),
        truncated_ratio(F.sum("costs"), F.sum("priced")).alias("avg_cost"),
        F.sum("votes").alias("total_votes"),
    )
