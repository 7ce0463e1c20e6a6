"""Rerunnable layer builds, the CSV export and the whole market refresh.

Every stage reads what the stage before it stored, so a stage can be rerun on
its own, and every table is replaced on each run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelytics.operators import gold, segments as G, sentiment as S
from dinelytics.plans import segments as segment_plans, silver_store
from dinelytics.plans.progress import report
from dinelytics.sources.catalog import Layers, row_count_audit
from dinelytics.sources.export import write_csv
from dinelytics.sources.listings import bronze_from_csv, read_bronze, read_table

GOLD_TABLES = [
    "kpi_summary",
    "city_cuisine_performance",
    "market_gaps",
    "online_order_effect",
    "value_leaders",
    "listing_type_effect",
]


def ingest_bronze(
    spark: SparkSession, csv_paths: str | list[str], ingested_at: _dt.datetime, layers: Layers | None = None
) -> DataFrame:
    """Load delivered CSV files into ``bronze.listings_raw``, replacing it,
    and report the loaded row count.  Returns the stored table."""
    layers = layers or Layers(spark)
    stored = layers.overwrite(bronze_from_csv(spark, csv_paths, ingested_at), "bronze", "listings_raw")
    report("bronze.listings_raw: %d rows loaded", stored.count())
    return stored


def build_silver(bronze: DataFrame, layers: Layers) -> DataFrame:
    """Drop and recreate both silver tables from bronze; return their row
    counts (``tbl``, ``rows``).  Later files can be added to them."""
    restaurants, listings = silver_store.store_silver(bronze, layers)
    return row_count_audit({"silver.restaurants": restaurants, "silver.restaurant_listings": listings})


def build_gold(layers: Layers) -> DataFrame:
    """Drop and recreate the six gold aggregates from the stored silver
    tables; return each table's row count.  All of them come from one pass
    over each silver table, or from none where its sums are already stored."""
    restaurants = silver_store.restaurant_sums(layers)
    listings = silver_store.listing_sums(layers)
    built = {
        "kpi_summary": gold.kpi_summary(restaurants),
        "city_cuisine_performance": gold.city_cuisine_performance(restaurants),
        "market_gaps": gold.market_gaps(restaurants),
        "online_order_effect": gold.online_order_effect(restaurants),
        "value_leaders": gold.value_leaders(restaurants),
        "listing_type_effect": gold.listing_type_effect(listings),
    }
    stored = {name: layers.overwrite(df, "gold", name) for name, df in built.items()}
    return row_count_audit(stored)


def build_sentiment(bronze: DataFrame, lexicon: DataFrame, layers: Layers) -> DataFrame:
    """Replace ``gold.restaurant_sentiment`` from the bronze review lists and
    report its row count."""
    stored = layers.overwrite(S.restaurant_sentiment(bronze, lexicon), "gold", "restaurant_sentiment")
    report("gold.restaurant_sentiment: %d rows", stored.count())
    return stored


def publish_gap_view(layers: Layers, min_reviews: int = 5) -> DataFrame:
    """Publish ``gold.v_rating_sentiment_gap`` over the stored restaurants and
    sentiment; it is re-evaluated on every read."""
    sql = S.rating_sentiment_gap_view_sql(
        layers.qualified("silver", "restaurants"), layers.qualified("gold", "restaurant_sentiment"), min_reviews
    )
    return layers.publish_view(sql, "gold", "v_rating_sentiment_gap")


def build_segments(layers: Layers, n_init: int = 10, tell: bool = True) -> DataFrame:
    """Replace ``gold.restaurant_segments`` from the stored restaurants and
    sentiment."""
    candidates = G.cluster_candidates(layers.table("silver", "restaurants"), layers.table("gold", "restaurant_sentiment"))
    segment_plans.store_segments(candidates, layers, n_init=n_init, tell=tell)
    return layers.table("gold", "restaurant_segments")


def export_datasets(layers: Layers) -> dict[str, DataFrame]:
    """The nine exported datasets, each in its export order.  Sorted exports
    break ties by their other columns, ascending."""

    def ordered(df: DataFrame, *first: tuple[str, bool]) -> DataFrame:
        named = [c for c, _ in first]
        keys = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in first]
        rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in named]
        return df.orderBy(*keys, *rest)

    t = layers.table
    return {
        "kpi_summary": t("gold", "kpi_summary"),
        "city_cuisine_performance": t("gold", "city_cuisine_performance"),
        "market_gaps": ordered(t("gold", "market_gaps"), ("votes_per_restaurant", True)),
        "online_order_effect": ordered(t("gold", "online_order_effect"), ("price_tier", False), ("has_online_order", False)),
        "value_leaders": ordered(t("gold", "value_leaders"), ("rating_per_1000rs", True)),
        "listing_type_effect": ordered(t("gold", "listing_type_effect"), ("avg_rating", True)),
        "restaurant_sentiment": t("gold", "restaurant_sentiment"),
        "restaurant_segments": t("gold", "restaurant_segments"),
        "rating_sentiment_gap": t("gold", "v_rating_sentiment_gap").where(F.col("n_reviews_scored") >= 20),
    }


def export_gold(spark: SparkSession, layers: Layers, out_dir: str) -> DataFrame:
    """Write the nine datasets as ``<dataset>.csv`` in the folder ``out_dir``
    and return each file's number of data rows."""
    folder = out_dir.rstrip("/")
    counts = [(f"{name}.csv", write_csv(df, f"{folder}/{name}.csv")) for name, df in export_datasets(layers).items()]
    for name, rows in counts:
        report("%s: %d rows", name, rows)
    return spark.createDataFrame(counts, "file string, rows bigint")


def refresh(
    spark: SparkSession,
    csv_paths: str | list[str],
    lexicon: DataFrame,
    out_dir: str,
    ingested_at: _dt.datetime,
    layers: Layers | None = None,
    n_init: int = 10,
) -> DataFrame:
    """The whole market job from delivered CSV files to exports: bronze,
    silver, gold, sentiment, the gap view, segments and the nine CSV files.
    Every layer is created when missing and every table replaced, so a rerun
    over the same files gives the same tables.  Returns one row count per
    stored table or view."""
    layers = layers or Layers(spark)
    bronze = ingest_bronze(spark, csv_paths, ingested_at, layers)
    build_silver(bronze, layers)
    build_gold(layers)
    build_sentiment(layers.table("bronze", "listings_raw"), lexicon, layers)
    publish_gap_view(layers)
    build_segments(layers, n_init=n_init)
    export_gold(spark, layers, out_dir)
    names = (
        ["bronze.listings_raw", "silver.restaurants", "silver.restaurant_listings"]
        + [f"gold.{n}" for n in GOLD_TABLES]
        + ["gold.restaurant_sentiment", "gold.v_rating_sentiment_gap", "gold.restaurant_segments"]
    )
    return row_count_audit({n: layers.table(*n.split(".")) for n in names})


# --- jobs over a data folder of landed listings ------------------------------


def silver_build(spark: SparkSession, data_dir: str, layers: Layers | None = None) -> DataFrame:
    """Rebuild both silver tables from the landed listings and report their
    row counts."""
    return build_silver(read_bronze(spark, data_dir), layers or Layers(spark))


def gold_build(spark: SparkSession, data_dir: str, layers: Layers | None = None) -> DataFrame:
    """Rebuild silver, then the six gold tables from it, and report the gold
    row counts."""
    layers = layers or Layers(spark)
    build_silver(read_bronze(spark, data_dir), layers)
    return build_gold(layers)


def gold_export(spark: SparkSession, data_dir: str, out_dir: str | None = None, layers: Layers | None = None) -> DataFrame:
    """Build every exported dataset from the landed listings and write the
    nine CSV exports (by default under ``<layer root>/exports``)."""
    layers = layers or Layers(spark)
    bronze = read_bronze(spark, data_dir)
    build_silver(bronze, layers)
    build_gold(layers)
    build_sentiment(bronze, read_table(spark, data_dir, "sentiment_lexicon"), layers)
    publish_gap_view(layers)
    build_segments(layers, tell=False)
    return export_gold(spark, layers, out_dir or f"{layers.root}/exports")
