"""What a new restaurant would compete with: dishes that guests like, thinly
served prices, chains and direct rivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinelytics.functions.cleaning import match_key
from dinelytics.functions.numeric import decimal_mean, ratio_half_up, share_half_up, truncated_ratio


def listed_parts(text: Column | str) -> Column:
    """The different parts of a text between commas, trimmed and in small
    letters; empty ones drop, and NULL stays NULL."""
    parts = F.transform(F.split(text, ","), lambda part: F.lower(F.trim(part)))
    return F.array_distinct(F.filter(parts, lambda part: part != ""))


def liked_dishes(restaurants: DataFrame, min_n: int = 5) -> DataFrame:
    """Per primary cuisine, dishes liked at ``min_n`` rated restaurants or more,
    and how those are rated beside all rated restaurants of the cuisine."""
    served = restaurants.where("primary_cuisine <> ''")
    cuisines = served.groupBy("primary_cuisine").agg((F.sum("rating") / F.count("rating")).alias("usual"))
    dishes = served.select("primary_cuisine", "rating", F.explode(listed_parts("dish_liked")).alias("dish"))
    liked = dishes.groupBy("primary_cuisine", "dish").agg(
        F.count("*").alias("restaurants"),
        F.count("rating").alias("rated"),
        decimal_mean("rating", 3, 2).alias("avg_rating"),
        (F.sum("rating") / F.count("rating")).alias("mean"),
    )
    return (
        liked.where(F.col("rated") >= min_n)
        .join(cuisines, "primary_cuisine")
        .select(
            "primary_cuisine",
            "dish",
            "restaurants",
            "avg_rating",
            F.round(F.col("mean") - F.col("usual"), 2).cast("decimal(4,2)").alias("rating_vs_cuisine"),
        )
    )


def cuisine_price_gaps(restaurants: DataFrame, min_supply: int = 2, max_supply: int = 5, min_demand: int = 1000) -> DataFrame:
    """Price tiers of a locality's cuisine with demand but few restaurants.

    Unrated restaurants count, as they compete too.  ``cuisine_supply`` counts
    the cuisine's restaurants of all known prices there.
    """
    priced = restaurants.where("primary_cuisine <> '' and price_tier <> 'Unknown'")
    tiers = priced.groupBy("location", "primary_cuisine", "price_tier").agg(
        F.count("*").alias("supply"), F.sum("votes").alias("demand_signal")
    )
    everywhere = F.sum("supply").over(Window.partitionBy("location", "primary_cuisine"))
    thin = F.col("supply").between(min_supply, max_supply) & (F.col("demand_signal") >= min_demand)
    return (
        tiers.withColumn("cuisine_supply", everywhere)
        .where(thin)
        .select(
            "location",
            "primary_cuisine",
            "price_tier",
            "supply",
            "demand_signal",
            truncated_ratio(F.col("demand_signal"), F.col("supply")).cast("long").alias("votes_per_restaurant"),
            "cuisine_supply",
        )
    )


def chain_footprint(restaurants: DataFrame, listings: DataFrame, min_outlets: int = 2) -> DataFrame:
    """Names with ``min_outlets`` addresses or more: their outlets, localities,
    mean rating and share of all listings."""
    name = match_key("restaurant_name").alias("name_key")
    chains = (
        restaurants.where("address <> ''")
        .groupBy(name)
        .agg(
            F.min("restaurant_name").alias("restaurant_name"),
            F.count("*").alias("outlets"),
            F.array_sort(F.collect_set("location")).alias("localities"),
            decimal_mean("rating", 3, 2).alias("avg_rating"),
        )
        .where(F.col("outlets") >= min_outlets)
    )
    listed = listings.groupBy(name).agg(F.count("*").alias("listed"))
    total = listings.agg(F.count("*")).scalar()
    share = share_half_up(F.col("listed"), total, 6, 3, 100).alias("listing_share_pct")
    return chains.join(listed, "name_key").select("restaurant_name", "outlets", "localities", "avg_rating", share)


def restaurant_rivals(restaurants: DataFrame) -> DataFrame:
    """Each restaurant beside its rivals: others in its locality and price tier
    that share a cuisine.  One that shares several counts once.

    Restaurants are never paired.  Those with the same cuisines have the same
    competition, so only the different sets of cuisines that occur in a locality
    and tier meet, and bring how many restaurants they have with each rating.
    """
    place = ["location", "price_tier"]
    competing = restaurants.where("location is not null and price_tier <> 'Unknown'").select(
        "restaurant_name", "address", *place, "rating", F.array_sort(listed_parts("cuisines_all")).alias("menu")
    )
    competing = competing.where(F.size("menu") > 0)
    rated = competing.groupBy(*place, "menu", "rating").agg(F.count("*").alias("n"))
    own = rated.select(*place, "menu").distinct().select("*", F.explode("menu").alias("cuisine"))
    other = rated.select(*place, F.col("menu").alias("other"), "rating", "n", F.explode("menu").alias("cuisine"))
    once = F.array_min(F.array_intersect("menu", "other")) == F.col("cuisine")
    met = own.join(other, [*place, "cuisine"]).where(once).groupBy(*place, "menu", "rating").agg(F.sum("n").alias("n"))

    level = F.coalesce(F.col("rating").cast("string"), F.lit("unrated")).alias("level")
    everyone = Window.partitionBy(*place, "menu")
    higher = everyone.orderBy(F.col("rating").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    figures = met.select(
        *place,
        "menu",
        level,
        F.sum("n").over(everyone).alias("all"),
        F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("better"),
        F.sum(F.when(F.col("rating").isNotNull(), F.col("n"))).over(everyone).alias("rated"),
        F.sum(F.col("rating") * F.col("n")).over(everyone).alias("total"),
    )
    own_share = F.col("rating").isNotNull().cast("int")
    return competing.withColumn("level", level).join(figures, [*place, "menu", "level"]).select(
        "restaurant_name",
        "address",
        *place,
        "rating",
        (F.col("all") - 1).alias("rivals"),
        F.when(F.col("rating").isNotNull(), F.col("better")).alias("better_rated"),
        ratio_half_up(F.col("total") - F.coalesce("rating", F.lit(0)), F.col("rated") - own_share, 3, 2).alias("rivals_avg_rating"),
    )
