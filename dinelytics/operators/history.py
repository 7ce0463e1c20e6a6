"""Restaurants over time: their state on each scrape date, and the periods in
which it stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinelytics.operators import silver

#: What makes a restaurant's state a new one.
STATE = ["rating", "cost_for_two", "has_online_order", "has_table_booking"]


def with_scrape_date(listings: DataFrame, listing_files: DataFrame) -> DataFrame:
    """Landed listings with ``scrape_date``: the earliest date announced for
    their file, else the day it landed."""
    announced = listing_files.groupBy("source_file").agg(F.min("snapshot_date").alias("announced"))
    dated = listings.join(announced, "source_file", "left")
    return dated.withColumn("scrape_date", F.coalesce("announced", F.to_date("landed_at"))).drop("announced")


def dated_states(bronze: DataFrame) -> DataFrame:
    """Each restaurant's best listing of each ``scrape_date``."""
    rows = silver.cleaned_restaurant_rows(bronze, keep=["scrape_date"])
    return silver.keep_best_row(rows, [*silver.KEY_COLUMNS, "scrape_date"], silver.best_listing_order())


def restaurant_history(states: DataFrame) -> DataFrame:
    """One row per restaurant and unbroken run of equal states.

    Name and address come from the run's first state, votes from its last.  A
    run is valid until the restaurant's next one starts; the last has no end.
    Dates without the restaurant don't break a run, and values that change back
    start a new one.
    """
    by_date = Window.partitionBy(*silver.KEY_COLUMNS).orderBy("scrape_date")
    state = F.struct(*STATE)
    changed = ~state.eqNullSafe(F.lag(state).over(by_date))
    runs = states.withColumn("_changed", changed.cast("int")).withColumn("_run", F.sum("_changed").over(by_date))
    periods = runs.groupBy(*silver.KEY_COLUMNS, "_run").agg(
        F.min(F.struct("scrape_date", "restaurant_name", "address", *STATE)).alias("first"),
        F.max(F.struct("scrape_date", "votes")).alias("last"),
    )
    following = Window.partitionBy(*silver.KEY_COLUMNS).orderBy("_run")
    return periods.select(
        "first.restaurant_name",
        "first.address",
        *(f"first.{c}" for c in STATE),
        "last.votes",
        F.col("first.scrape_date").alias("valid_from"),
        F.lead("first.scrape_date").over(following).alias("valid_to"),
    )


def demand_growth(states: DataFrame, restaurants: DataFrame, min_n: int = 2) -> DataFrame:
    """Votes gained per locality and primary cuisine between scrapes, over
    restaurants with votes on two dates at least.

    ``restaurants`` are silver restaurants with their keys.  A restaurant's gain
    is between its first and last date; ``weekly_votes`` is the mean gain per
    restaurant and week.  Groups have ``min_n`` restaurants at least.
    """
    seen = F.struct("scrape_date", "votes")
    spans = (
        states.where("votes is not null")
        .groupBy(*silver.KEY_COLUMNS)
        .agg(F.min(seen).alias("first"), F.max(seen).alias("last"))
        .where("first.scrape_date < last.scrape_date")
    )
    places = restaurants.where("primary_cuisine <> ''").select(*silver.KEY_COLUMNS, "location", "primary_cuisine")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"p.{c}")) for c in silver.KEY_COLUMNS]
    gained = F.sum(F.col("last.votes") - F.col("first.votes"))
    days = F.sum(F.date_diff("last.scrape_date", "first.scrape_date"))
    return (
        spans.alias("s")
        .join(places.alias("p"), same)
        .groupBy("location", "primary_cuisine")
        .agg(
            F.count("*").alias("restaurants"),
            gained.alias("votes_gained"),
            F.round(gained.cast("decimal(20,0)") * 7 / days, 2).cast("decimal(20,2)").alias("weekly_votes"),
        )
        .where(F.col("restaurants") >= min_n)
    )
