"""Plan shape: no Python on the default paths, pruned scans, map-side limits."""

from __future__ import annotations

from dinelytics.operators import sentiment as S
from dinelytics.operators import silver
from dinelytics.plans import market


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sentiment_runs_without_python_workers(spark, sf001):
    lexicon = spark.read.parquet(f"{sf001}/sentiment_lexicon.parquet")
    plan = _plan(S.restaurant_sentiment(market.bronze(spark, sf001), lexicon))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert python_node not in plan


def test_silver_scan_prunes_review_text(spark, sf001):
    plan = _plan(silver.silver_restaurants(market.bronze(spark, sf001)))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("reviews_list" not in line for line in scans)


def test_best_row_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(silver.silver_restaurants(market.bronze(spark, sf001)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_do_not_decode_reviews_again(spark, sf001):
    plan = _plan(S.clean_reviews(S.explode_reviews(S.list_texts(market.bronze(spark, sf001)))))
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and all("from_json" not in line for line in filters)
