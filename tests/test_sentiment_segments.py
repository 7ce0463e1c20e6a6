"""Sentiment aggregation, the rating gap and segmentation."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from conftest import bronze_rows
from dinelytics.operators import sentiment as S


def _lexicon(spark):
    # Made-up lexicon for the test.
    return spark.createDataFrame([("great", 3.0), ("bad", -2.5)], "token string, valence double")


def test_list_versions_give_rows_and_pooling_merges_them(spark):
    first = "[" + ", ".join(f"('Rated 4.0', 'RATED\\n  great food {i}')" for i in range(5)) + "]"
    second = "[" + ", ".join(f"('Rated 4.0', 'RATED\\n  great food {i}')" for i in range(1, 6)) + "]"
    rows = [{"name": "A", "address": "x", "reviews_list": first}, {"name": "a ", "address": "X", "reviews_list": second}]
    bronze = bronze_rows(spark, rows)
    per_list = S.restaurant_sentiment(bronze, _lexicon(spark)).collect()
    assert len(per_list) == 2 and {r.n_reviews_scored for r in per_list} == {5}
    pooled = S.restaurant_sentiment_pooled(bronze, _lexicon(spark)).collect()
    assert len(pooled) == 1 and pooled[0].n_reviews_scored == 6 and pooled[0].name == "A"


def test_sentiment_figures(spark):
    scored = spark.createDataFrame(
        [("l", 0, Decimal("0.0500")), ("l", 1, Decimal("0.0600")), ("l", 2, Decimal("0.0000"))],
        "list_id string, pos int, compound decimal(5,4)",
    )
    lists = spark.createDataFrame([("A", "x", "l", "a", "x")], "name string, address string, list_id string, name_key string, address_key string")
    per_list = S.list_sentiment(scored)
    out = lists.join(per_list, "list_id").select(*S.sentiment_figures(F.col("_n"), F.col("_total"), F.col("_positive"))).first()
    assert (out.sentiment_compound, out.n_reviews_scored, out.pct_positive) == (0.037, 3, 0.333)


def test_rating_gap_values(spark):
    restaurants = spark.createDataFrame(
        [("A", "x", "L", "Thai", Decimal("4.0"), 10), ("B", None, "L", "Thai", Decimal("4.0"), 10)],
        "restaurant_name string, address string, location string, primary_cuisine string, rating decimal(3,1), votes bigint",
    )
    sentiment = spark.createDataFrame(
        [("a ", "X", 0.28, 6, 0.5), ("B", None, 0.1, 9, 0.5)],
        "name string, address string, sentiment_compound double, n_reviews_scored bigint, pct_positive double",
    )
    out = S.rating_sentiment_gap(spark, restaurants, sentiment).collect()
    assert [(r.rating_norm, r.gap) for r in out] == [(Decimal("0.500"), Decimal("0.220"))]
