"""Market jobs over a data folder of landed listings.

Each function takes a session and the folder holding ``listings_raw.parquet``
(and, where needed, ``listing_files.parquet``), builds the silver layer lazily
inside the same plan, and returns its result.  Gold tables and the silver
tables are also stored in the layered catalog (``sources.catalog.Layers``),
replacing the previous version, and the stored table is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinelytics.operators import audits, competition, gold, history, places, quality, reports, silver
from dinelytics.sources.catalog import Layers
from dinelytics.sources.checkpoints import settle
from dinelytics.sources.listings import as_bronze, read_bronze, read_table


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed listings viewed as the bronze table."""
    return read_bronze(spark, data_dir)


def restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restaurant dimension built from the landed listings (not stored)."""
    return silver.silver_restaurants(bronze(spark, data_dir))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing fact table built from the landed listings (not stored)."""
    return silver.silver_listings(bronze(spark, data_dir))


def _store(spark: SparkSession, df: DataFrame, layer: str, name: str, layers: Layers | None) -> DataFrame:
    return (layers or Layers(spark)).overwrite(df, layer, name)


# --- silver -----------------------------------------------------------------


def silver_listings(spark: SparkSession, data_dir: str, layers: Layers | None = None) -> DataFrame:
    """Store ``silver.restaurant_listings``, partitioned by source file, and
    return its other columns."""
    rows = silver.silver_listings(bronze(spark, data_dir), keep=["source_file"])
    stored = (layers or Layers(spark)).overwrite(rows, "silver", "restaurant_listings", ["source_file"])
    return stored.select(*silver.LISTING_COLUMNS)


def silver_restaurants(spark: SparkSession, data_dir: str, layers: Layers | None = None) -> DataFrame:
    """Store and return ``silver.restaurants``."""
    return _store(spark, restaurants(spark, data_dir), "silver", "restaurants", layers)


# --- gold -------------------------------------------------------------------


def kpi_summary(spark: SparkSession, data_dir: str, layers: Layers | None = None) -> DataFrame:
    """Store and return ``gold.kpi_summary``."""
    return _store(spark, gold.kpi_summary(restaurants(spark, data_dir)), "gold", "kpi_summary", layers)


def city_cuisine_performance(spark: SparkSession, data_dir: str, layers: Layers | None = None) -> DataFrame:
    """Store and return ``gold.city_cuisine_performance``."""
    df = gold.city_cuisine_performance(restaurants(spark, data_dir))
    return _store(spark, df, "gold", "city_cuisine_performance", layers)


def market_gaps(spark: SparkSession, data_dir: str, layers: Layers | None = None) -> DataFrame:
    """Store and return ``gold.market_gaps``."""
    return _store(spark, gold.market_gaps(restaurants(spark, data_dir)), "gold", "market_gaps", layers)


def online_order_effect(spark: SparkSession, data_dir: str, layers: Layers | None = None) -> DataFrame:
    """Store and return ``gold.online_order_effect``."""
    df = gold.online_order_effect(restaurants(spark, data_dir))
    return _store(spark, df, "gold", "online_order_effect", layers)


def value_leaders(spark: SparkSession, data_dir: str, layers: Layers | None = None) -> DataFrame:
    """Store and return ``gold.value_leaders``."""
    return _store(spark, gold.value_leaders(restaurants(spark, data_dir)), "gold", "value_leaders", layers)


def listing_type_effect(spark: SparkSession, data_dir: str, layers: Layers | None = None) -> DataFrame:
    """Store and return ``gold.listing_type_effect``."""
    df = gold.listing_type_effect(listings(spark, data_dir))
    return _store(spark, df, "gold", "listing_type_effect", layers)


# --- reports ----------------------------------------------------------------


def top_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common primary cuisines."""
    return reports.top_cuisines(gold.city_cuisine_performance(restaurants(spark, data_dir)))


def city_weighted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing areas ranked by count-weighted cuisine ratings."""
    return reports.city_weighted_rating(gold.city_cuisine_performance(restaurants(spark, data_dir)))


def top_market_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a new restaurant should open: the ten best market gaps."""
    return reports.top_market_gaps(gold.market_gaps(restaurants(spark, data_dir)))


def online_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online-order effect per known price tier."""
    return reports.online_order_report(gold.online_order_effect(restaurants(spark, data_dir)))


def top_value_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten localities with the most rating per rupee."""
    return reports.top_value_locations(gold.value_leaders(restaurants(spark, data_dir)))


def listing_type_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing types by mean rating."""
    return reports.listing_type_ranking(gold.listing_type_effect(listings(spark, data_dir)))


def online_order_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lift of online ordering per price tier."""
    return reports.online_order_lift(gold.online_order_effect(restaurants(spark, data_dir)))


def online_order_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rated restaurants taking online orders per price tier."""
    return reports.online_order_adoption(gold.online_order_effect(restaurants(spark, data_dir)))


def listing_type_gap(spark: SparkSession, data_dir: str, base: str = "Delivery") -> DataFrame:
    """Mean rating of each listing type relative to ``base``."""
    return reports.listing_type_gap(gold.listing_type_effect(listings(spark, data_dir)), base)


def table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A fixed handful of bronze rows."""
    return reports.table_preview(bronze(spark, data_dir), n)


# --- history and competition --------------------------------------------------


def _states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every restaurant's state on each scrape date."""
    dated = history.with_scrape_date(read_table(spark, data_dir, "listings_raw"), read_table(spark, data_dir, "listing_files"))
    return history.dated_states(as_bronze(dated, keep=["scrape_date"]))


def restaurant_history(spark: SparkSession, data_dir: str, layers: Layers | None = None) -> DataFrame:
    """Store and return ``silver.restaurant_history``: periods in which a
    restaurant's rating, cost and services stayed the same."""
    return _store(spark, history.restaurant_history(_states(spark, data_dir)), "silver", "restaurant_history", layers)


def demand_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Localities and cuisines by the votes that they gain each week."""
    keyed = silver.silver_restaurants(bronze(spark, data_dir), with_key=True)
    return history.demand_growth(_states(spark, data_dir), keyed)


def liked_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes that guests like at many restaurants of a cuisine."""
    return competition.liked_dishes(restaurants(spark, data_dir))


def cuisine_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """At what price a new place could open."""
    return competition.cuisine_price_gaps(restaurants(spark, data_dir))


def chain_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains with their outlets, localities and share of all listings."""
    return competition.chain_footprint(restaurants(spark, data_dir), listings(spark, data_dir))


def restaurant_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant beside its direct competition."""
    return competition.restaurant_rivals(restaurants(spark, data_dir))


def restaurant_identities(spark: SparkSession, data_dir: str, layers: Layers | None = None) -> DataFrame:
    """Store and return ``silver.places``: one row per place, however its
    listings spell it.  ``silver.place_urls`` tells the place of each page."""
    known = settle(places.known_listings(bronze(spark, data_dir)))
    urls = _store(spark, places.place_urls(known), "silver", "place_urls", layers)
    return _store(spark, places.places(known, urls), "silver", "places", layers)


# --- audits -----------------------------------------------------------------


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of bronze and both silver tables."""
    b = bronze(spark, data_dir)
    return audits.layer_row_counts(b, silver.silver_restaurants(b), silver.silver_listings(b))


def rating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw rating text is read."""
    return audits.rating_audit(bronze(spark, data_dir))


def cost_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw cost text is read."""
    return audits.cost_audit(bronze(spark, data_dir))


def flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw yes/no value is read."""
    return audits.flag_audit(bronze(spark, data_dir))


def cuisine_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw cuisines text yields a primary cuisine."""
    return audits.cuisine_audit(bronze(spark, data_dir))


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplication diagnostics."""
    return audits.dedup_audit(bronze(spark, data_dir))


def listing_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery completeness per file."""
    return audits.listing_file_reconciliation(
        read_table(spark, data_dir, "listings_raw"), read_table(spark, data_dir, "listing_files")
    )


def listing_quality_check(spark: SparkSession, data_dir: str, layers: Layers | None = None) -> DataFrame:
    """How many records of each delivered file fail each rule.  Stores the
    failing ones with their reasons as ``bronze.listings_quarantine``."""
    delivered = read_table(spark, data_dir, "listings_raw")
    failing = _store(spark, quality.failing_records(delivered), "bronze", "listings_quarantine", layers)
    return quality.quality_report(delivered, failing)
