"""Data-quality audits: how raw values are read, how deduplication behaves and
whether deliveries are complete.

Each audit aggregates first and derives afterwards: the raw value is grouped
(one partial aggregation per task, then a small shuffle) and the parse runs
once per distinct value instead of once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelytics.functions import cleaning as C
from dinelytics.functions.numeric import share_half_up
from dinelytics.sources.catalog import row_count_audit


def rating_audit(bronze: DataFrame) -> DataFrame:
    """Every distinct raw rating text (NULL included), its parsed rating and
    the number of listings carrying it."""
    counts = bronze.groupBy("rate").agg(F.count(F.lit(1)).alias("listings"))
    return counts.select("rate", C.parse_rating("rate").alias("rating"), "listings")


def cost_audit(bronze: DataFrame) -> DataFrame:
    """Every distinct raw cost-for-two text, its parsed cost, price tier and
    listing count."""
    counts = bronze.groupBy(F.col("approx_cost_for_two").alias("raw_cost")).agg(
        F.count(F.lit(1)).alias("listings")
    )
    cost = C.parse_cost("raw_cost")
    return counts.select("raw_cost", cost.alias("cost_for_two"), C.price_tier(cost).alias("price_tier"), "listings")


def flag_audit(bronze: DataFrame) -> DataFrame:
    """Per yes/no field and distinct raw value: the 0/1 flag it becomes and
    the number of listings carrying it.  Both fields go through one scan and
    one aggregation."""
    pairs = bronze.select(
        F.inline(
            F.array(
                F.struct(F.lit("online_order").alias("field"), F.col("online_order").alias("value")),
                F.struct(F.lit("book_table").alias("field"), F.col("book_table").alias("value")),
            )
        )
    )
    counts = pairs.groupBy("field", "value").agg(F.count(F.lit(1)).alias("listings"))
    return counts.select("field", "value", C.yes_no_flag("value").alias("flag"), "listings")


def cuisine_audit(bronze: DataFrame) -> DataFrame:
    """Every distinct raw cuisines text, the primary cuisine taken from it and
    the number of listings carrying it."""
    counts = bronze.groupBy("cuisines").agg(F.count(F.lit(1)).alias("listings"))
    return counts.select("cuisines", C.primary_cuisine("cuisines").alias("primary_cuisine"), "listings")


def dedup_audit(bronze: DataFrame) -> DataFrame:
    """One row diagnosing deduplication: raw rows, named rows, restaurants
    (case-folded keys), exact (name, address) pairs with NULL equal to NULL,
    and listings per restaurant.

    Computed in two aggregation levels: rows are first grouped by exact pair
    (map-side combined), then the pairs are counted and their case-folded keys
    counted distinct.
    """
    named = C.is_named("name")
    name = C.trim_and_cap("name", C.NAME_WIDTH)
    address = C.trim_and_cap("address", C.ADDRESS_WIDTH)
    pairs = (
        bronze.select(named.alias("_named"), name.alias("n"), address.alias("a"))
        .groupBy("_named", "n", "a")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    named_pairs = F.col("_named")
    key = F.struct(C.match_key("n"), C.match_key("a"))
    summary = pairs.agg(
        F.sum("rows").cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(named_pairs, F.col("rows"))), F.lit(0)).cast("bigint").alias("named_rows"),
        F.count_distinct(F.when(named_pairs, key)).alias("restaurants"),
        F.count(F.when(named_pairs, F.lit(1))).alias("exact_pairs"),
    )
    return summary.select(
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        "named_rows",
        "restaurants",
        "exact_pairs",
        share_half_up(F.col("named_rows"), F.col("restaurants"), 6, 2).alias("listings_per_restaurant"),
    )


def listing_file_reconciliation(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered or announced file: announcements, the largest claimed row
    count, rows actually landed, first landing time and a status of
    ``missing`` (announced, nothing landed), ``unannounced`` (landed, never
    announced), ``mismatch`` (claim differs from what landed) or ``ok``.

    Both sides are aggregated per file before the full outer join, so the join
    moves one row per file whatever the data size.
    """
    announced = files.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("announcements"),
        F.max("declared_rows").alias("declared_rows"),
        F.min("landed_at").alias("_announced_landing"),
    )
    loaded = listings.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.min("landed_at").alias("_loaded_landing"),
    )
    joined = announced.join(loaded, "source_file", "full_outer")
    announcements = F.coalesce(F.col("announcements"), F.lit(0)).cast("bigint")
    loaded_rows = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when((announcements > 0) & (loaded_rows == 0), "missing")
        .when((loaded_rows > 0) & (announcements == 0), "unannounced")
        .when(~F.col("declared_rows").eqNullSafe(loaded_rows), "mismatch")
        .otherwise("ok")
    )
    return joined.select(
        "source_file",
        announcements.alias("announcements"),
        F.col("declared_rows").cast("bigint").alias("declared_rows"),
        loaded_rows.alias("loaded_rows"),
        F.least("_announced_landing", "_loaded_landing").cast("timestamp_ntz").alias("landed_at"),
        status.alias("status"),
    )


def layer_row_counts(bronze: DataFrame, restaurants: DataFrame, listings: DataFrame) -> DataFrame:
    """Row counts of the bronze table and both silver tables, one labelled row
    each."""
    return row_count_audit(
        {
            "bronze.listings_raw": bronze,
            "silver.restaurants": restaurants,
            "silver.restaurant_listings": listings,
        }
    )

