"""The table of current reviews, kept up to date as the dated feed arrives.

``silver.reviews`` is split into buckets by review.  Each micro-batch is merged
into the buckets of its reviews; the others are neither read nor written.  The
latest version of a review wins whenever it comes, so replaying a batch after a
restart, late edits and repeated deliveries change nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dinelytics.operators.dated_reviews import REVIEW_COLUMNS, current_reviews
from dinelytics.sources.catalog import Layers

#: Reviews a bucket should hold, so that one task can rewrite it.
BUCKET_ROWS = 250_000
FEED = "review_id long, url string, posted_at timestamp_ntz, updated_at timestamp_ntz, stars int, review_text string"


def merge_reviews(versions: DataFrame, layers: Layers) -> DataFrame:
    """Merge versions of reviews into ``silver.reviews`` and return the table.

    Once the table has twice the reviews that its buckets were meant for, it is
    dealt into new ones.
    """
    in_buckets = lambda rows, count: rows.withColumn("bucket", F.pmod(F.xxhash64("review_id"), F.lit(count)).cast("int"))
    batch, stored, count = current_reviews(versions).persist(), None, 0
    rows = batch.count()
    if layers.holds("silver", "reviews"):
        stored, count = layers.table("silver", "reviews"), int(layers.property("silver", "reviews", "buckets"))
        rows += stored.count()
    if rows > 2 * count * BUCKET_ROWS:
        count = max(1, math.ceil(rows / BUCKET_ROWS))
        merged = current_reviews(stored.select(REVIEW_COLUMNS).union(batch)) if stored else batch
        layers.overwrite(in_buckets(merged, count).repartition("bucket"), "silver", "reviews", ["bucket"], {"buckets": count})
    elif rows:
        touched = [r.bucket for r in in_buckets(batch, count).select("bucket").distinct().collect()]
        merged = current_reviews(stored.where(F.col("bucket").isin(touched)).select(REVIEW_COLUMNS).union(batch))
        layers.replace_partitions(in_buckets(merged, count).repartition("bucket"), "silver", "reviews", "bucket")
    batch.unpersist()
    return layers.table("silver", "reviews").select(REVIEW_COLUMNS)


def start_review_stream(spark: SparkSession, feed_dir: str, layers: Layers, checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start merging the Parquet files that have arrived in ``feed_dir``; stops
    when all are in (``availableNow``).

    Progress is kept in ``checkpoint_dir``.  The catalog must last as long, so a
    session that goes on with a checkpoint but lacks the table is refused.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id and not layers.holds("silver", "reviews"):
            raise ValueError("silver.reviews is gone, but the checkpoint says that reviews were merged into it")
        merge_reviews(batch, layers)

    feed = spark.readStream.schema(FEED).option("maxFilesPerTrigger", files_per_batch).parquet(feed_dir)
    return feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
