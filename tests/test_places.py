"""Places behind differently spelled listings, and direct rivals."""

from __future__ import annotations

from decimal import Decimal

import pytest
from conftest import bronze_rows

from dinelytics.operators import competition, places, silver
from dinelytics.plans import market


def brute_force(rows) -> set[tuple]:
    """Join pages one pair at a time, then describe each group."""
    group = {r.url: {r.url} for r in rows}
    cleaned, first = [], {}
    for r in rows:
        name, address = ((x.strip(" ")[:cut] if x is not None else None) for x, cut in ((r.name, 300), (r.address, 500)))
        key = (name.rstrip(" ").lower(), address and address.rstrip(" ").lower()) if name else None
        cleaned.append((r, name, address, key))
        if key and key[1]:
            one, other = group[r.url], group[first.setdefault(key, r.url)]
            if one is not other:
                one |= other
                group.update(dict.fromkeys(other, one))
    found = set()
    for place in {min(urls): urls for urls in group.values()}.items():
        members = [x for x in cleaned if x[0].url in place[1]]
        named = [x for x in members if x[3]]
        rating = lambda r: float(r.rate.replace("/5", "").strip(" ")) if r.rate and r.rate.replace("/5", "").strip(" ").replace(".", "").isdigit() else -1
        rank = lambda x: (not x[2], -(x[0].votes if x[0].votes is not None else -1), -rating(x[0]), x[1], x[2] is None, x[2] or "")
        best = min(named, key=rank) if named else (None, None, None)
        found.add((place[0], best[1], best[2], len(place[1]), len({x[3] for x in named}), len(members)))
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_places_equal_brute_force(spark, data_root, folder):
    found = {tuple(r) for r in market.restaurant_identities(spark, f"{data_root}/{folder}").collect()}
    assert found == brute_force(spark.read.parquet(f"{data_root}/{folder}/listings_raw.parquet").collect())
    stored = {r.url: r.place_id for r in spark.table("silver.place_urls").collect()}
    assert set(stored.values()) == {r[0] for r in found} and len(stored) == sum(r[3] for r in found)


def test_links_carry_on_and_missing_addresses_link_nothing(spark):
    listed = [("d", "Inn", "1"), ("c", "INN ", "1"), ("c", "Inn", "2"), ("b", "inn", "2 "), ("b", None, None), ("x", "Inn", None), ("y", "Inn", None), ("z", "Inn", ""), ("w", " ", "1")]
    rows = bronze_rows(spark, [{"url": u, "name": n, "address": a, "votes": i} for i, (u, n, a) in enumerate(listed)])
    known = places.known_listings(rows)
    found = sorted(tuple(r) for r in places.places(known, places.place_urls(known)).collect())
    assert found == [("b", "inn", "2", 3, 2, 5), ("w", None, None, 1, 0, 1), ("x", "Inn", None, 1, 1, 1), ("y", "Inn", None, 1, 1, 1), ("z", "Inn", "", 1, 1, 1)]


def test_rivals(spark):
    made_up = [
        ("A", "Thai, thai,Pizza", "4.0/5", "500"),
        ("B", "PIZZA, Thai", "4.5/5", "500"),
        ("C", "Pizza", None, "600"),
        ("D", "Thai", "3.0/5", "500"),
        ("E", "Thai", "3.0/5", "1000"),
        ("F", " , ", "3.0/5", "500"),
        ("G", "Sushi", "3.0/5", "500"),
    ]
    rows = [{"name": n, "address": "1", "location": "L", "cuisines": c, "rate": r, "approx_cost_for_two": cost} for n, c, r, cost in made_up]
    rows += [{**rows[0], "name": "H", "location": None}, rows[0]]
    found = competition.restaurant_rivals(silver.silver_restaurants(bronze_rows(spark, rows))).collect()
    assert {r.restaurant_name: (r.rivals, r.better_rated, r.rivals_avg_rating) for r in found} == {
        "A": (3, 1, Decimal("3.75")),
        "B": (3, 0, Decimal("3.50")),
        "C": (2, None, Decimal("4.25")),
        "D": (2, 2, Decimal("4.25")),
        "E": (0, 0, None),
        "G": (0, 0, None),
    }
