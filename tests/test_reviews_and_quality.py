"""Review and quality reports against plain Python restatements."""

from __future__ import annotations

import ast
import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
import regex
from conftest import bronze_rows

from dinelytics.operators import dated_reviews as D, history, list_reviews as L, quality, silver
from dinelytics.plans import market, reviews
from dinelytics.plans.market import bronze

SPACE = re.compile(r"\s+")
DAY = dt.datetime(2026, 3, 2)


def rounded(value: Decimal, places: str = "0.01") -> Decimal:
    return Decimal(value).quantize(Decimal(places), ROUND_HALF_UP)


def items(text: str | None) -> list | None:
    """The value of a list literal; None for anything else."""
    try:
        found = ast.literal_eval((text or "").strip())
    except (ValueError, SyntaxError):
        return None
    return found if isinstance(found, list) else None


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def carried(spark, folder):
    """For each restaurant key with an address: its distinct review lists."""
    found = defaultdict(set)
    for r in bronze(spark, folder).where("address is not null and reviews_list is not null").collect():
        if r.name and r.name.strip(" "):
            key = tuple(x.strip(" ")[:cut].rstrip(" ").lower() for x, cut in ((r.name, 300), (r.address, 500)))
            found[key].add(r.reviews_list)
    return found


def texts_of(lists: set[str]) -> list[tuple]:
    return [(x[0], x[1]) for text in lists for x in items(text) or [] if isinstance(x, tuple) and len(x) > 1 and isinstance(x[1], str)]


def test_copied_reviews(spark, folder, carried):
    found = defaultdict(set)
    for key, lists in carried.items():
        for _, text in texts_of(lists):
            text = re.sub(r"^RATED\s*", "", text).strip()
            if len(text) >= 5:
                found[SPACE.sub(" ", text.lower())].add(key)
    expected = {text: (len(keys), len({k[0] for k in keys})) for text, keys in found.items() if len(keys) > 1}
    assert expected
    assert {r.review_text: (r.restaurants, r.names) for r in reviews.copied_reviews(spark, folder).collect()} == expected


def test_copies_within_a_chain_have_one_name(spark):
    made_up = "[('Rated 5.0', 'RATED\\n  Such good food')]"
    rows = [{"name": n, "address": a, "reviews_list": made_up} for n, a in [("Chain", "1"), ("chain ", "2"), ("Chain", "2"), ("Chain", None)]]
    assert [tuple(r) for r in L.copied_reviews(bronze_rows(spark, rows)).collect()] == [("such good food", 2, 1)]


def test_review_star_gap(spark, folder, carried):
    stars = {}
    for key, lists in carried.items():
        given = {(Decimal(first[6:]), text) for first, text in texts_of(lists) if re.fullmatch(r"Rated [0-9.]+", first or "") and 1 <= float(first[6:]) <= 5}
        stars[key] = (len(given), sum((s for s, _ in given), Decimal(0)))
    expected = []
    for r in market.restaurants(spark, folder).where("rating is not null and address is not null").collect():
        n, total = stars.get((r.restaurant_name.rstrip(" ").lower(), r.address.rstrip(" ").lower()), (0, 0))
        if n >= 20:
            expected.append((r.restaurant_name, r.address, r.location, r.rating, n, rounded(total / n), rounded(r.rating - total / n)))
    assert sorted(map(tuple, reviews.review_star_gap(spark, folder).collect()), key=str) == sorted(expected, key=str)


def current(rows) -> list:
    """The latest version of each review."""
    rank = lambda r: tuple((x is not None, x if x is not None else 0) for x in (r.updated_at, r.url, r.posted_at, r.stars, r.review_text))
    latest = {}
    for r in rows:
        if r.review_id not in latest or rank(r) > rank(latest[r.review_id]):
            latest[r.review_id] = r
    return list(latest.values())


def test_review_language_mix(spark, folder):
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    tokens = {r.token for r in read("sentiment_lexicon").collect()}
    places = defaultdict(Counter)
    for r in read("listings_raw").where("location is not null").collect():
        places[r.url][r.location.strip(" ")] += 1
    place = {url: min(found, key=lambda x: (-found[x], x)) for url, found in places.items()}
    groups, scorable = Counter(), Counter()
    for r in current(read("dated_reviews").collect()):
        letters = regex.findall(r"\p{L}", r.review_text or "")
        scripts = Counter(next((s for s in D.SCRIPTS if regex.match(rf"\p{{Script={s}}}", c)), "Other") for c in letters)
        key = (place.get(r.url), min(scripts, key=lambda s: (-scripts[s], s)) if scripts else "None")
        groups[key] += 1
        scorable[key] += any(w.lower() in tokens for w in regex.findall(r"\p{L}+", r.review_text or ""))
    everywhere = Counter()
    for (location, _), n in groups.items():
        everywhere[location] += n
    share = lambda part, whole: rounded(Decimal(100 * part) / whole, "0.1")
    expected = {(*key, n, share(n, everywhere[key[0]]), share(scorable[key], n)) for key, n in groups.items()}
    assert set(map(tuple, reviews.review_language_mix(spark, folder).collect())) == expected


def test_scripts(spark):
    made_up = {"ok ದೋಸೆ ತುಂಬಾ ಚೆನ್ನಾಗಿದೆ": "Kannada", "👍👍 !! 12": "None", "ab ёж": "Latin", "вкусно": "Other", "": "None", "é": "Latin"}
    df = spark.createDataFrame([*((t,) for t in made_up), (None,)], "t string")
    assert {r.t: r.s for r in df.select("t", D.script_of(df.t).alias("s")).collect()} == {**made_up, None: "None"}


def test_sentiment_trend(spark):
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "token string, valence double")
    month = lambda m: DAY.replace(month=m)
    rows = [(i, "p", month(3), month(3), 5, "good food here") for i in range(5)]
    rows += [(10 + i, "p", month(5), month(5), None, "bad food here") for i in range(5)]
    rows += [(20, "p", month(4), month(4), 1, "only one review"), (0, "p", month(3), DAY.replace(month=2), 1, "older, bad"), rows[1]]
    rows += [(21 + i, "p", month(3), month(3), 1, text) for i, text in enumerate([None, "  ok ", ""])]
    versions = spark.createDataFrame(rows, "review_id long, url string, posted_at timestamp_ntz, updated_at timestamp_ntz, stars int, review_text string")
    first, last = sorted(D.sentiment_trend(D.current_reviews(versions), lexicon).collect(), key=lambda r: r.month)
    assert (first.month, first.n_reviews, first.avg_stars, first.pct_positive, first.change) == (dt.date(2026, 3, 1), 5, 5, 1, None)
    assert (last.month, last.n_reviews, last.avg_stars, last.pct_positive) == (dt.date(2026, 5, 1), 5, None, 0)
    assert last.change == pytest.approx(last.sentiment_compound - first.sentiment_compound) and last.change < 0


def test_texts_without_words_still_count(spark):
    lexicon = spark.createDataFrame([("good", 2.0)], "token string, valence double")
    rows = [(i, "p", DAY, DAY, 3, text) for i, text in enumerate([".....", "👍👍👍👍👍", "!!!!!!", "12345", "- - - -"])]
    current_rows = spark.createDataFrame(rows, "review_id long, url string, posted_at timestamp_ntz, updated_at timestamp_ntz, stars int, review_text string")
    assert [r.n_reviews for r in D.sentiment_trend(current_rows, lexicon).collect()] == [5]


def test_listing_quality(spark, folder):
    delivered = spark.read.parquet(f"{folder}/listings_raw.parquet")
    checked, failed = Counter(), Counter()
    seen, quarantined = set(), Counter()
    number = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
    for r in delivered.collect():
        rate, cost = (r.rate or "").strip(" "), (r.approx_cost_for_two or "").strip(" ").replace(",", "")
        rules = {
            "blank_name": not (r.name or "").strip(" "),
            "no_address": not (r.address or "").strip(" "),
            "unreadable_rating": r.rate is not None and rate not in ("NEW", "-") and not number.fullmatch(rate.replace("/5", "").strip(" ")),
            "unreadable_cost": r.approx_cost_for_two is not None and not re.fullmatch(r"[+-]?[0-9]+", cost),
            "broken_reviews": r.reviews_list is not None and items(r.reviews_list) is None,
            "repeated_row": r in seen,
        }
        seen.add(r)
        for rule, fails in rules.items():
            checked[r.source_file, rule] += 1
            failed[r.source_file, rule] += fails
        if any(rules.values()):
            quarantined[r.source_file, tuple(rule for rule, fails in rules.items() if fails)] += 1
    expected = {(*key, n, failed[key]) for key, n in checked.items()}
    assert set(map(tuple, market.listing_quality_check(spark, folder).collect())) == expected
    stored = spark.table("bronze.listings_quarantine")
    assert Counter((r.source_file, tuple(r.failed_rules)) for r in stored.collect()) == quarantined


def test_copies_beyond_one_group(spark, monkeypatch):
    monkeypatch.setattr(quality, "COPIES", 7)
    rows = bronze_rows(spark, [{"name": "A", "address": "1", "source_file": "f"}] * 30 + [{"name": " ", "source_file": "f"}])
    failing = quality.failing_records(rows)
    assert Counter(tuple(r.failed_rules) for r in failing.collect()) == {("repeated_row",): 29, ("blank_name", "no_address"): 1}


def test_a_value_that_changes_back_starts_a_new_run(spark):
    rates = ["4.0/5", "4.0/5", "4.2/5", None, None, "4.0/5"]
    rows = [{"name": "A", "address": "1", "rate": r, "votes": 10 + i, "source_file": f"{i}.csv"} for i, r in enumerate(rates)]
    files = spark.createDataFrame([(f"{i}.csv", (DAY + dt.timedelta(7 * i)).date()) for i in range(5)], "source_file string, snapshot_date date")
    landed = bronze_rows(spark, rows).selectExpr("*", "timestamp_ntz'2026-12-01 10:00:00' as landed_at")
    runs = history.restaurant_history(history.dated_states(history.with_scrape_date(landed, files))).collect()
    day = lambda week: (DAY + dt.timedelta(7 * week)).date()
    assert [(r.rating and float(r.rating), r.votes, r.valid_from, r.valid_to) for r in sorted(runs, key=lambda r: r.valid_from)] == [
        (4.0, 11, day(0), day(2)), (4.2, 12, day(2), day(3)), (None, 14, day(3), dt.date(2026, 12, 1)), (4.0, 15, dt.date(2026, 12, 1), None)]
    assert silver.silver_restaurants(landed).count() == 1


def test_expected_ratings_beat_a_line_through_the_stars(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = {(r.restaurant_name, r.address): r for r in reviews.expected_ratings(spark, folder).collect()}
    assert len(found) == market.restaurants(spark, folder).count()
    assert all(1 <= r.expected_rating <= 5 for r in found.values())
    gaps = reviews.review_star_gap(spark, folder).toPandas()
    x, y = gaps.avg_stars.astype(float), gaps.rating.astype(float)
    slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
    line = ((y - y.mean() - slope * (x - x.mean())) ** 2).mean() ** 0.5
    ours = [found[key].expected_rating for key in zip(gaps.restaurant_name, gaps.address)]
    assert len(gaps) >= 500 and ((y - ours) ** 2).mean() ** 0.5 <= 1.1 * line


def test_few_rated_restaurants_are_judged_by_the_others(spark):
    from dinelytics.operators import expected

    rows = [{"name": n, "address": "1", "rate": r} for n, r in [("A", "4.0/5"), ("B", "3.0/5"), ("C", None)]]
    ratings = {}
    for listings in (rows, rows[1:], rows[2:]):
        landed = bronze_rows(spark, listings)
        features = expected.rating_features(silver.silver_restaurants(landed, with_key=True), L.star_sums(landed))
        ratings[len(listings)] = {r.restaurant_name: r.expected_rating for r in expected.expected_ratings(features).collect()}
    assert ratings == {3: {"A": 3, "B": 4, "C": 3.5}, 2: {"B": None, "C": 3}, 1: {"C": None}}
