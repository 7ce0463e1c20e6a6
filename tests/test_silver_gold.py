"""Silver and gold on hand-built rows: deduplication, thresholds, rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from conftest import bronze_rows
from dinelytics.operators import gold, reports, silver


def _listing(name, address="1 Main Rd", rate="4.0/5", votes=10, cost="500", cuisines="Thai", location="L1", city="C1",
             url="u", kind="Delivery", online="Yes"):
    return {"name": name, "address": address, "rate": rate, "votes": votes, "approx_cost_for_two": cost,
            "cuisines": cuisines, "location": location, "listed_in_city": city, "url": url,
            "listed_in_type": kind, "online_order": online, "book_table": "No"}


def test_keep_best_row_prefers_votes_then_rating(spark):
    rows = [_listing("A", rate=None, votes=10, url="a"), _listing("A", rate="3.0/5", votes=10, url="b"),
            _listing("A", rate="4.9/5", votes=9, url="c")]
    out = silver.silver_restaurants(bronze_rows(spark, rows)).collect()
    assert [(r.votes, r.rating) for r in out] == [(10, Decimal("3.0"))]


def test_case_and_trailing_space_fold_into_one_restaurant(spark):
    rows = [_listing("Cafe A"), _listing("cafe a "), _listing(" Cafe A", address="1 MAIN RD ")]
    assert silver.silver_restaurants(bronze_rows(spark, rows)).count() == 1


def test_names_differing_after_300_chars_are_one_restaurant(spark):
    base = "x" * 300
    rows = [_listing(base + "a"), _listing(base + "b")]
    assert silver.silver_restaurants(bronze_rows(spark, rows)).count() == 1


def test_blank_and_null_names_are_dropped(spark):
    rows = [_listing(None), _listing("   "), _listing("B")]
    bronze = bronze_rows(spark, rows)
    assert silver.silver_listings(bronze).count() == 1


def test_mean_rounds_once_from_exact_sum(spark):
    rows = [_listing(f"R{i}", rate="3.7/5") for i in range(2500)] + [
        _listing(f"S{i}", rate="3.6/5") for i in range(7501)
    ]
    kpi = gold.kpi_summary(silver.silver_restaurants(bronze_rows(spark, rows))).first()
    assert kpi.avg_rating == Decimal("3.62")


def test_half_up_rounding(spark):
    rows = [_listing(f"R{i}", rate=r) for i, r in enumerate(["4.2/5", "4.2/5", "4.2/5", "4.3/5"])]
    kpi = gold.kpi_summary(silver.silver_restaurants(bronze_rows(spark, rows))).first()
    assert kpi.avg_rating == Decimal("4.23")


def test_market_gap_bounds(spark):
    rows = []
    for loc, n, votes in [("one", 1, 2000), ("two", 2, 500), ("five", 5, 200), ("six", 6, 500), ("low", 3, 333)]:
        rows += [_listing(f"{loc}{i}", location=loc, votes=votes) for i in range(n)]
    gaps = gold.market_gaps(silver.silver_restaurants(bronze_rows(spark, rows)))
    assert sorted((r.location, r.supply, r.demand_signal) for r in gaps.collect()) == [
        ("five", 5, 1000),
        ("two", 2, 1000),
    ]


def test_value_leaders_floor_zero_cost_and_top(spark):
    rows = [_listing(f"a{i}", location="small") for i in range(19)]
    rows += [_listing(f"b{i}", location="zero", cost="0") for i in range(20)]
    out = gold.value_leaders(silver.silver_restaurants(bronze_rows(spark, rows))).collect()
    assert [(r.location, r.rating_per_1000rs) for r in out] == [("zero", None)]
    many = [_listing(f"{loc}-{i}", location=f"loc{loc:03d}", cost=str(100 + loc)) for loc in range(101) for i in range(20)]
    top = gold.value_leaders(silver.silver_restaurants(bronze_rows(spark, many)))
    assert top.count() == 100


def test_city_weighted_rating_counts_unrated(spark):
    rows = [_listing(f"r{i}", cuisines="Thai", rate="4.0/5") for i in range(40)]
    rows += [_listing(f"u{i}", cuisines="Cafe", rate=None) for i in range(10)]
    ccp = gold.city_cuisine_performance(silver.silver_restaurants(bronze_rows(spark, rows)))
    out = reports.city_weighted_rating(ccp).first()
    assert (out.restaurants, out.weighted_rating) == (50, Decimal("3.20"))


def test_listing_type_gap_and_lift(spark):
    effect = spark.createDataFrame(
        [("Delivery", 10, Decimal("3.65"), 500, 100), ("Pubs and bars", 5, Decimal("4.02"), 900, 50)],
        "listing_type string, n bigint, avg_rating decimal(3,2), avg_cost int, total_votes bigint",
    )
    got = {r.listing_type: r.gap_vs_base for r in reports.listing_type_gap(effect).collect()}
    assert got == {"Delivery": Decimal("0.00"), "Pubs and bars": Decimal("0.37")}
    missing = reports.listing_type_gap(effect, base="Buffet").collect()
    assert all(r.gap_vs_base is None for r in missing)


def test_laws_on_landed_data(spark, sf01):
    from dinelytics.plans import market

    restaurants = market.restaurants(spark, sf01)
    listings = market.listings(spark, sf01)
    kpi = gold.kpi_summary(restaurants).first()
    effect = gold.online_order_effect(restaurants)
    assert effect.agg(F.sum("n")).first()[0] == kpi.rated_restaurants
    rated_listings = listings.where(F.col("rating").isNotNull()).count()
    assert gold.listing_type_effect(listings).agg(F.sum("n")).first()[0] == rated_listings
    keys = restaurants.select(F.lower(F.rtrim("restaurant_name")), F.lower(F.rtrim("address")))
    assert keys.distinct().count() == restaurants.count()
