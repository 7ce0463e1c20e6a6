"""The stream of dated reviews, and the stars that their texts suggest."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from dinelytics.operators.dated_reviews import current_reviews
from dinelytics.operators.review_stars import expected_stars
from dinelytics.plans import reviews as jobs
from dinelytics.sources.catalog import Layers
from dinelytics.streaming import reviews as feed

DAY = dt.datetime(2026, 3, 2)


def versions(spark, rows):
    """Made-up versions of reviews: id, day of the edit, stars and text."""
    return spark.createDataFrame([(i, "p", DAY, DAY + dt.timedelta(day), stars, text) for i, day, stars, text in rows], feed.FEED)


@pytest.mark.parametrize("bucket_rows", [250_000, 5])
def test_order_restarts_and_repeats_do_not_matter(spark, tmp_path, monkeypatch, bucket_rows):
    monkeypatch.setattr(feed, "BUCKET_ROWS", bucket_rows)
    draw = random.Random(3)
    rows = [(i, day, draw.choice([None, 1, 5]), draw.choice([None, "", " ok", "fine"])) for i in range(40) for day in range(draw.randint(1, 3))]
    draw.shuffle(rows)
    rows += rows[:9]
    layers, folder = Layers(spark, root=str(tmp_path / "lake")), str(tmp_path / "feed")
    start = lambda: feed.start_review_stream(spark, folder, layers, str(tmp_path / "progress"))
    for at in range(0, len(rows), 30):
        versions(spark, rows[at : at + 30]).coalesce(1).write.mode("append").parquet(folder)
        if at == 30:
            start().stop()
        start().awaitTermination()
    found = layers.table("silver", "reviews").select(feed.REVIEW_COLUMNS)
    wanted = current_reviews(versions(spark, rows))
    assert found.count() == 40 and found.exceptAll(wanted).count() == 0
    again = feed.merge_reviews(versions(spark, rows[:5]), layers)
    assert again.count() == 40 and again.exceptAll(wanted).count() == 0


def test_a_batch_leaves_other_buckets_alone(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feed, "BUCKET_ROWS", 10)
    layers = Layers(spark, root=str(tmp_path))
    feed.merge_reviews(versions(spark, [(i, 0, 3, "x") for i in range(100)]), layers)
    files = lambda: set(layers.table("silver", "reviews").inputFiles())
    before = files()
    feed.merge_reviews(versions(spark, [(7, 1, 4, "y")]), layers)
    assert len(before - files()) == len(files() - before) == 1


def test_few_texts_are_judged_by_the_others(spark):
    rows = [(1, 0, 5, "good"), (2, 0, 5, "good"), (3, 0, 2, "bad"), (4, 0, None, "good"), (5, 0, 1, " \n"), (6, 0, 1, None)]
    stars = lambda rows: {r.review_id: r.expected_stars for r in expected_stars(versions(spark, rows)).collect()}
    assert stars(rows) == {1: 2, 2: 2, 3: 5, 4: 4, 5: None, 6: None}
    assert stars(rows[:2]) == {1: None, 2: None} and stars(rows[3:4]) == {4: None}


def test_stars_are_learnt_in_any_script(spark):
    draw = random.Random(4)
    worth = {"lovely": 5, "ಚೆನ್ನಾಗಿದೆ": 5, "😀": 5, "awful": 1, "ಕೆಟ್ಟದು": 1, "😡": 1}
    rows = [(i, 0, worth[word], f"{word} {draw.randrange(10**6)} {draw.choice('abcdefgh')}") for i, word in enumerate(list(worth) * 60)]
    rows += [(1000, 0, None, "ಚೆನ್ನಾಗಿದೆ"), (1001, 0, None, "неизвестно"), (1002, 0, None, "12")]
    found = {r.review_id: r for r in expected_stars(versions(spark, rows)).collect()}
    assert all((r.expected_stars > 3) == (r.stars > 3) for r in found.values() if r.stars)
    assert found[1000].expected_stars > 3.5 and 2 < found[1001].expected_stars < 4 and 2 < found[1002].expected_stars < 4


def test_texts_tell_stars(spark, data_root):
    found = jobs.stars_from_text(spark, f"{data_root}/sf0.1").toPandas()
    both = found.dropna()
    assert len(both) >= 5000 and both.expected_stars.between(1, 5).all()
    assert ((both.stars - both.expected_stars) ** 2).mean() ** 0.5 <= 0.95 * both.stars.std(ddof=0)
