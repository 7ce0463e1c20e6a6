"""Review sentiment: from bronze review lists to per-list scores, and the gap
between star ratings and what the review text says.

Plan shape (one job, no Python workers):

- **List texts** are deduplicated by their SHA-256 before anything is parsed:
  ``dropDuplicates(list_id)`` combines copies inside every map task first, so
  even a list repeated across a third of all rows is shipped once per task and
  parsed and scored once.
- Parsing, cleaning and scoring are per-row expressions (``functions.reviews``
  and ``functions.sentiment``); the per-list aggregate runs on data already
  partitioned by ``list_id``, so it adds no shuffle.
- **Restaurant lists** (which restaurant carried which list) are small rows
  keyed by the hash; they meet the per-list figures in one equi-join on
  ``list_id``, and the wide text never crosses that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from dinelytics.functions import cleaning as C
from dinelytics.functions import reviews as R
from dinelytics.functions.numeric import double_half_up
from dinelytics.functions.sentiment import score_texts

POSITIVE_ABOVE = 0.05
MIN_CHARS = 5


def review_list_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows carrying a review list (neither NULL nor ``[]``), with the
    list's SHA-256 as ``list_id`` and the case-folded restaurant key."""
    rows = bronze.where(F.col("reviews_list").isNotNull() & (F.col("reviews_list") != "[]"))
    return rows.select(
        "name",
        "address",
        "reviews_list",
        F.sha2("reviews_list", 256).alias("list_id"),
        C.match_key("name").alias("name_key"),
        C.match_key("address").alias("address_key"),
    )


def restaurant_lists(bronze: DataFrame) -> DataFrame:
    """One row per distinct (name key, address key, list): the raw name and
    address of the group's first row by code point (NULLs first), and the
    list's ``list_id``.  Names are neither filtered nor trimmed.  The text is
    not carried: only its hash."""
    return first_spelling(review_list_rows(bronze), "list_id")


def first_spelling(rows: DataFrame, *more: str) -> DataFrame:
    """One row per restaurant key and the columns in ``more``, with the raw
    name and address of the first row by code point, NULLs first."""
    keys = ["name_key", "address_key"]
    grouped = rows.groupBy(*keys, *more).agg(F.min(F.struct("name", "address")).alias("_first"))
    return grouped.select("_first.name", "_first.address", *more, *keys)


def distinct_review_lists(bronze: DataFrame) -> DataFrame:
    """Each restaurant's distinct review-list texts, ready for parsing:
    ``name``, ``address`` (first raw values), ``list_id`` and ``reviews_list``."""
    texts = list_texts(bronze)
    return restaurant_lists(bronze).join(texts, "list_id").select("name", "address", "list_id", "reviews_list")


def list_texts(bronze: DataFrame) -> DataFrame:
    """Distinct review-list texts keyed by ``list_id``, deduplicated with a
    map-side combine before the shuffle."""
    return review_list_rows(bronze).select("list_id", "reviews_list").dropDuplicates(["list_id"])


def explode_reviews(lists: DataFrame) -> DataFrame:
    """One row per review of each list: ``pos`` is the item's 0-based place in
    the list and ``text`` the decoded review.  Items that are not reviews keep
    their place but give no row; a malformed list gives no rows."""
    keep = [c for c in lists.columns if c != "reviews_list"]
    # Decoded within the list: a filter on a column made after it is taken apart would decode it again.
    texts = F.transform(R.list_items("reviews_list"), R.review_of_item)
    items = lists.select(*keep, F.posexplode(texts).alias("pos", "text"))
    return items.select(*keep, F.col("pos").cast("int").alias("pos"), "text").where(F.col("text").isNotNull())


def clean_reviews(reviews: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Strip the ``RATED`` prefix and surrounding white space; drop reviews
    shorter than ``min_chars`` characters."""
    cleaned = reviews.withColumn("text", R.clean_review_text("text"))
    return cleaned.where(R.is_scorable("text", min_chars))


def score_reviews(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add each cleaned review's compound score in [-1, 1] as ``compound``
    (``decimal(5,4)``, so sums are exact and independent of row order).
    Reviews are identified by ``list_id`` and ``pos``; each is scored once,
    however many restaurants share its list, and the scores join back."""
    keys = ["list_id", "pos"]
    return reviews.join(score_texts(reviews.dropDuplicates(keys), lexicon, keys), keys)


def scored_list_reviews(bronze: DataFrame, lexicon: DataFrame, with_text_id: bool = False) -> DataFrame:
    """The score of every cleaned review of every distinct list text, each
    scored once: ``list_id``, ``pos`` (and ``text_id``, the review's SHA-256,
    when asked), ``compound``.  The texts never leave their task: only keys
    and scores come out."""
    reviews = clean_reviews(explode_reviews(list_texts(bronze)))
    keys = ["list_id", "pos"]
    if with_text_id:
        reviews = reviews.withColumn("text_id", F.sha2("text", 256))
        keys.append("text_id")
    return score_texts(reviews, lexicon, keys)


def sentiment_figures(n: Column, total: Column, positive: Column) -> list[Column]:
    """Mean compound score, number of reviews and share of positive ones."""
    return [
        double_half_up(F.try_divide(total, n), 3).alias("sentiment_compound"),
        n.alias("n_reviews_scored"),
        double_half_up(F.try_divide(positive.cast(DecimalType(20, 0)), n), 3).alias("pct_positive"),
    ]


def list_sentiment(scored: DataFrame) -> DataFrame:
    """Per list: scored reviews, exact score sum and count of scores above
    the positive threshold."""
    return scored.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("compound").alias("_total"),
        F.count_if(F.col("compound") > POSITIVE_ABOVE).alias("_positive"),
    )


def restaurant_sentiment(bronze: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentiment per distinct review list of each restaurant: mean compound
    score (3 decimals), number of cleaned reviews and share of positive scores.

    A restaurant carrying several versions of its list gets several rows;
    lists with no cleaned review, and malformed lists, give none.  Name is cut
    to 300 and address to 500 characters, untrimmed; NULL stays NULL.
    """
    return list_figures(restaurant_lists(bronze), score_lists(list_texts(bronze), lexicon))


SENTIMENT_COLUMNS = ["name", "address", "sentiment_compound", "n_reviews_scored", "pct_positive"]


def score_lists(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``list_sentiment`` of distinct lists (``list_id``, ``reviews_list``)."""
    return list_sentiment(score_texts(clean_reviews(explode_reviews(texts)), lexicon, ["list_id", "pos"]))


def list_figures(lists: DataFrame, scores: DataFrame) -> DataFrame:
    """Sentiment rows for restaurants' lists (``restaurant_lists``) with the
    scores of ``score_lists``."""
    return lists.join(scores, "list_id").select(
        C.cut("name", C.NAME_WIDTH).alias("name"),
        C.cut("address", C.ADDRESS_WIDTH).alias("address"),
        *sentiment_figures(F.col("_n"), F.col("_total"), F.col("_positive")),
    )


def restaurant_sentiment_pooled(bronze: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentiment per restaurant rather than per list version: the distinct
    cleaned review texts across all of a restaurant's lists, each counted
    once.  Reviews are scored once per list text and only their hashes and
    scores meet the restaurant keys."""
    scored = scored_list_reviews(bronze, lexicon, with_text_id=True).drop("pos")
    rows = review_list_rows(bronze)
    keys = ["name_key", "address_key"]
    distinct_texts = (
        rows.select(*keys, "list_id").distinct().join(scored, "list_id").groupBy(*keys, "text_id").agg(F.max("compound").alias("compound"))
    )
    pooled = distinct_texts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("compound").alias("_total"),
        F.count_if(F.col("compound") > POSITIVE_ABOVE).alias("_positive"),
    )
    names = first_spelling(rows).alias("r")
    same = [F.col(f"r.{key}").eqNullSafe(F.col(f"p.{key}")) for key in keys]
    return names.join(pooled.alias("p"), same).select(
        C.cut("name", C.NAME_WIDTH).alias("name"),
        C.cut("address", C.ADDRESS_WIDTH).alias("address"),
        *sentiment_figures(F.col("_n"), F.col("_total"), F.col("_positive")),
    )


# The rating-versus-sentiment join.  Restaurants and sentiment rows match on
# name and address lower-cased with trailing spaces ignored (leading spaces
# count; NULL addresses never match).  It is SQL so that the same text serves
# both the lazy DataFrame and the published view over stored tables.
RATING_SENTIMENT_GAP_SQL = """
SELECT r.restaurant_name, r.address, r.location, r.primary_cuisine, r.rating, r.votes,
       s.sentiment_compound, s.pct_positive, s.n_reviews_scored,
       try_cast((r.rating - 3) / 2 AS DECIMAL(4,3)) AS rating_norm,
       try_cast(round(CAST((r.rating - 3) / 2 AS DECIMAL(12,6))
                      - CAST(s.sentiment_compound AS DECIMAL(12,6)), 3) AS DECIMAL(4,3)) AS gap
FROM {restaurants} AS r
JOIN {sentiment} AS s
  ON lower(rtrim(r.restaurant_name)) = lower(rtrim(s.name))
 AND lower(rtrim(r.address)) = lower(rtrim(s.address))
WHERE r.rating IS NOT NULL AND s.n_reviews_scored >= {min_reviews}
"""


def rating_sentiment_gap(
    spark: SparkSession, restaurants: DataFrame, sentiment: DataFrame, min_reviews: int = 5
) -> DataFrame:
    """Each rated restaurant beside the sentiment of each of its lists with at
    least ``min_reviews`` scored reviews: ``rating_norm = (rating - 3) / 2``
    and ``gap = rating_norm - sentiment_compound``."""
    return spark.sql(
        RATING_SENTIMENT_GAP_SQL.format(restaurants="{restaurants}", sentiment="{sentiment}", min_reviews=int(min_reviews)),
        restaurants=restaurants,
        sentiment=sentiment,
    )


def rating_sentiment_gap_view_sql(restaurants_table: str, sentiment_table: str, min_reviews: int = 5) -> str:
    """The gap query over stored tables, for publishing as a view."""
    return RATING_SENTIMENT_GAP_SQL.format(
        restaurants=restaurants_table, sentiment=sentiment_table, min_reviews=int(min_reviews)
    )


OUTLIER_COLUMNS = [
    "restaurant_name",
    "location",
    "primary_cuisine",
    "rating",
    "sentiment_compound",
    "n_reviews_scored",
    "gap",
]


def _stable(order: list[Column]) -> list[Column]:
    rest = ["restaurant_name", "address", "location", "primary_cuisine", "votes", "pct_positive"]
    return order + [F.col(c).asc_nulls_last() for c in rest]


def inflation_suspects(
    gap: DataFrame, k: int = 10, min_rating: float = 4.0, max_sentiment: float = 0.3, min_reviews: int = 20
) -> DataFrame:
    """Highly rated restaurants whose review text is least warm: rating at
    least 4.0, sentiment below 0.3, at least 20 reviews; largest gap first."""
    scoped = gap.where(
        (F.col("rating") >= min_rating)
        & (F.col("sentiment_compound") < max_sentiment)
        & (F.col("n_reviews_scored") >= min_reviews)
    )
    order = _stable([F.col("gap").desc_nulls_last(), F.col("rating").desc(), F.col("sentiment_compound").asc()])
    return scoped.orderBy(*order).limit(k).select(*OUTLIER_COLUMNS)


def hidden_gems(
    gap: DataFrame, k: int = 10, max_rating: float = 3.2, min_sentiment: float = 0.5, min_reviews: int = 20
) -> DataFrame:
    """Low-rated restaurants with the warmest review text: rating at most 3.2,
    sentiment above 0.5, at least 20 reviews; most negative gap first."""
    scoped = gap.where(
        (F.col("rating") <= max_rating)
        & (F.col("sentiment_compound") > min_sentiment)
        & (F.col("n_reviews_scored") >= min_reviews)
    )
    order = _stable([F.col("gap").asc_nulls_last(), F.col("rating").asc(), F.col("sentiment_compound").desc()])
    return scoped.orderBy(*order).limit(k).select(*OUTLIER_COLUMNS)


def rating_sentiment_scatter(gap: DataFrame) -> DataFrame:
    """Stars against sentiment reduced to one point per rating: row count and
    mean sentiment (3 decimals), small at any scale."""
    per_rating = gap.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("sentiment_compound").cast(DecimalType(12, 6))).alias("_total"),
        F.count("sentiment_compound").alias("_scored"),
    )
    return per_rating.select(
        "rating", "n", double_half_up(F.try_divide(F.col("_total"), F.col("_scored")), 3).alias("avg_sentiment")
    )
