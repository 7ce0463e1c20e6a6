"""The feed of dated reviews: current versions, sentiment over time and the
languages that reviews are written in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinelytics.functions.numeric import double_half_up, ratio_half_up, share_half_up
from dinelytics.functions.sentiment import score_texts
from dinelytics.operators.sentiment import clean_reviews, sentiment_figures

#: Later versions win; equally late ones by the other columns, nulls lowest.
VERSION = ["updated_at", "url", "posted_at", "stars", "review_text"]
REVIEW_COLUMNS = ["review_id", "url", "posted_at", "updated_at", "stars", "review_text"]
SCRIPTS = ["Latin", "Kannada", "Devanagari", "Tamil", "Telugu", "Malayalam", "Bengali", "Arabic"]


def current_reviews(versions: DataFrame) -> DataFrame:
    """The latest version of each review.  Repeated rows, older versions and
    the order of rows don't matter."""
    latest = versions.groupBy("review_id").agg(F.max(F.struct(*VERSION)).alias("version"))
    return latest.select("review_id", "version.*").select(*REVIEW_COLUMNS)


def sentiment_trend(reviews: DataFrame, lexicon: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Sentiment per restaurant page and month of posting, with the change
    since the page's previous row.

    ``reviews`` are current ones.  Texts too short to score don't count, and a
    month needs ``min_reviews`` others.
    """
    month = F.trunc("posted_at", "month").alias("month")
    texts = clean_reviews(reviews.select("review_id", "url", month, "stars", F.col("review_text").alias("text")))
    scored = score_texts(texts, lexicon, ["review_id", "url", "month", "stars"])
    months = scored.groupBy("url", "month").agg(
        F.count("*").alias("n_reviews"),
        ratio_half_up(F.sum("stars"), F.count("stars"), 3, 2).alias("avg_stars"),
        F.sum("compound").alias("total"),
        F.count_if(F.col("compound") > 0.05).alias("positive"),
    )
    compound, _, positive = sentiment_figures(F.col("n_reviews"), F.col("total"), F.col("positive"))
    rows = months.where(F.col("n_reviews") >= min_reviews).select("url", "month", "n_reviews", "avg_stars", compound, positive)
    before = F.lag("sentiment_compound").over(Window.partitionBy("url").orderBy("month"))
    return rows.withColumn("change", double_half_up(F.col("sentiment_compound") - before, 3))


def script_of(text: Column) -> Column:
    """The script of most of a text's letters: one of ``SCRIPTS``, ``Other`` for
    all further ones together, ``None`` without letters.  Ties go to the first
    name alphabetically."""
    letters = lambda kind: F.length(text) - F.length(F.regexp_replace(text, kind, ""))
    found = {name: letters(rf"[\p{{L}}&&\p{{Is{name}}}]") for name in SCRIPTS}
    known = "".join(rf"\p{{Is{name}}}" for name in SCRIPTS)
    found["Other"] = letters(rf"[\p{{L}}&&[^{known}]]")
    most = F.least(*(F.struct((-n).alias("n"), F.lit(name).alias("name")) for name, n in found.items()))
    return F.when(most["n"] < 0, most["name"]).otherwise("None")


def page_locations(listings: DataFrame) -> DataFrame:
    """The locality that most listings of each page name; the first by code
    point of equally frequent ones."""
    named = listings.where("location is not null").groupBy("url", F.trim("location").alias("location")).agg(F.count("*").alias("n"))
    return named.groupBy("url").agg(F.min(F.struct(-F.col("n"), "location")).alias("most")).select("url", "most.location")


def language_mix(reviews: DataFrame, listings: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per locality and script: current reviews, their share of the locality's
    reviews, and the share that holds a word of the lexicon."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_text", F.lit(r"(\p{L}+)"), F.lit(1)), F.lower))
    described = reviews.select("review_id", "url", script_of(F.col("review_text")).alias("script"), words.alias("words"))
    tokens = lexicon.select(F.col("token").alias("word"), F.lit(1).alias("known")).distinct()
    scorable = (
        described.select("review_id", "url", "script", F.explode_outer("words").alias("word"))
        .join(tokens, "word", "left")
        .groupBy("review_id", "url", "script")
        .agg(F.count("known").alias("known"))
    )
    groups = (
        scorable.join(page_locations(listings), "url", "left")
        .groupBy("location", "script")
        .agg(F.count("*").alias("n_reviews"), F.count_if(F.col("known") > 0).alias("scorable"))
    )
    everywhere = F.sum("n_reviews").over(Window.partitionBy("location"))
    return groups.select(
        "location",
        "script",
        "n_reviews",
        share_half_up(F.col("n_reviews"), everywhere, 4, 1, 100).alias("share_pct"),
        share_half_up(F.col("scorable"), F.col("n_reviews"), 4, 1, 100).alias("scorable_pct"),
    )


def review_bursts(reviews: DataFrame, min_reviews: int = 5, factor: int = 3) -> DataFrame:
    """Weeks, from Monday on, in which a page got ``factor`` times as many
    reviews as in its other weeks on average, and ``min_reviews`` at least.

    All weeks between the first and last review of any page count, empty ones
    included.  Stars are compared with those of the page's other weeks.
    """
    weeks = (
        reviews.groupBy("url", F.trunc("posted_at", "week").alias("week"))
        .agg(F.count("*").alias("n_reviews"), F.sum("stars").alias("stars"), F.count("stars").alias("starred"))
    )
    others = reviews.agg((F.date_diff(F.trunc(F.max("posted_at"), "week"), F.trunc(F.min("posted_at"), "week")) / 7).cast("long")).scalar()
    page = Window.partitionBy("url")
    elsewhere = lambda c: F.sum(c).over(page) - F.col(c)
    rows = weeks.select(
        "url",
        "week",
        "n_reviews",
        elsewhere("n_reviews").alias("rest"),
        others.alias("others"),
        ratio_half_up(F.col("stars"), F.col("starred"), 3, 2).alias("avg_stars"),
        ratio_half_up(
            F.sum("stars").over(page) - F.coalesce("stars", F.lit(0)), elsewhere("starred"), 3, 2
        ).alias("other_avg_stars"),
    )
    usual = F.coalesce(ratio_half_up(F.col("rest"), F.col("others"), 12, 2), F.lit(0).cast("decimal(12,2)"))
    found = rows.where((F.col("n_reviews") >= min_reviews) & (F.col("n_reviews") * F.col("others") >= factor * F.col("rest")))
    return found.select("url", "week", "n_reviews", usual.alias("usual_reviews"), "avg_stars", "other_avg_stars")
