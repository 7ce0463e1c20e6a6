"""Reports read from the gold tables: rankings, top-k lists and derived
comparisons.  Inputs are small aggregates; every sort has a full tie-break so
results are stable, and every top-k is a ``TakeOrderedAndProject`` that keeps
only ``k`` rows per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dinelytics.functions.numeric import share_half_up
from dinelytics.sources.listings import SOURCE_COLUMNS


def top_cuisines(city_cuisine: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` primary cuisines with the most restaurants over all listing
    areas; ties by cuisine name."""
    totals = city_cuisine.groupBy("primary_cuisine").agg(F.sum("restaurant_count").alias("total_restaurants"))
    return totals.orderBy(F.col("total_restaurants").desc(), F.col("primary_cuisine").asc_nulls_last()).limit(k)


def city_weighted_rating(city_cuisine: DataFrame, min_n: int = 50) -> DataFrame:
    """Listing areas with at least ``min_n`` restaurants ranked by the
    count-weighted average of their cuisine-level mean ratings.

    Weights are restaurant counts that include unrated restaurants, and a
    cuisine group without any rating adds to the divisor only.  This biases
    areas with many unrated restaurants downward; it is kept on purpose so the
    figure matches the published city ranking.
    """
    weighted = (F.col("avg_rating") * F.col("restaurant_count")).cast(DecimalType(20, 2))
    per_city = city_cuisine.groupBy("city").agg(
        F.sum("restaurant_count").alias("restaurants"),
        F.sum(weighted).alias("_weighted_sum"),
    )
    ranked = per_city.where(F.col("restaurants") >= min_n).select(
        "city",
        "restaurants",
        F.round(F.try_divide(F.col("_weighted_sum"), F.col("restaurants").cast(DecimalType(18, 0))), 2)
        .cast(DecimalType(3, 2))
        .alias("weighted_rating"),
    )
    return ranked.orderBy(F.col("weighted_rating").desc_nulls_last(), F.col("city").asc_nulls_last())


def top_market_gaps(gaps: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` market gaps with the most votes per existing restaurant."""
    return gaps.orderBy(
        F.col("votes_per_restaurant").desc_nulls_last(),
        F.col("location").asc_nulls_last(),
        F.col("primary_cuisine").asc_nulls_last(),
    ).limit(k)


def online_order_report(effect: DataFrame) -> DataFrame:
    """Online-order effect without the ``Unknown`` price tier, by tier name
    then flag."""
    known = effect.where(F.col("price_tier") != "Unknown")
    return known.orderBy(F.col("price_tier").asc(), F.col("has_online_order").asc())


def top_value_locations(leaders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` localities giving the most rating per rupee."""
    return leaders.orderBy(
        F.col("rating_per_1000rs").desc_nulls_last(), F.col("location").asc_nulls_last()
    ).limit(k)


def listing_type_ranking(effect: DataFrame) -> DataFrame:
    """Every listing type, highest mean rating first."""
    return effect.orderBy(F.col("avg_rating").desc_nulls_last(), F.col("listing_type").asc_nulls_last())


def online_order_lift(effect: DataFrame) -> DataFrame:
    """Per price tier: mean rating with and without online ordering, and the
    difference of the stored two-decimal means (NULL when a side is absent)."""
    flag = F.col("has_online_order")
    per_tier = effect.groupBy("price_tier").agg(
        F.max(F.when(flag == 0, F.col("avg_rating"))).alias("offline_rating"),
        F.max(F.when(flag == 1, F.col("avg_rating"))).alias("online_rating"),
    )
    return per_tier.select(
        "price_tier",
        "offline_rating",
        "online_rating",
        (F.col("online_rating") - F.col("offline_rating")).cast(DecimalType(4, 2)).alias("lift"),
    )


def online_order_adoption(effect: DataFrame) -> DataFrame:
    """Per price tier: the share of rated restaurants that take online orders,
    as a percentage with one decimal."""
    per_tier = effect.groupBy("price_tier").agg(
        F.sum("n").alias("rated"),
        F.coalesce(F.sum(F.when(F.col("has_online_order") == 1, F.col("n"))), F.lit(0)).cast("bigint").alias("online"),
    )
    return per_tier.select(
        "price_tier",
        "rated",
        "online",
        share_half_up(F.col("online"), F.col("rated"), 4, 1, factor=100).alias("adoption_pct"),
    )


def listing_type_gap(effect: DataFrame, base: str = "Delivery") -> DataFrame:
    """Each listing type's mean rating minus the base type's (0 on the base
    row, NULL everywhere when the base type is absent).  The base rating is a
    scalar subquery over the small effect table."""
    base_rating = effect.where(F.col("listing_type") == F.lit(base)).select(F.max("avg_rating")).scalar()
    return effect.select(
        "listing_type",
        "avg_rating",
        (F.col("avg_rating") - base_rating).cast(DecimalType(4, 2)).alias("gap_vs_base"),
    )


PREVIEW_COLUMNS = SOURCE_COLUMNS + ["source_file"]


def table_preview(bronze: DataFrame, n: int = 5) -> DataFrame:
    """A fixed handful of bronze rows: the first ``n`` when all rows are sorted
    by every column ascending, NULLs first, text by code point."""
    return bronze.select(*PREVIEW_COLUMNS).orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_COLUMNS]).limit(n)
