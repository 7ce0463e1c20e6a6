"""Exports are plain CSV files that other programs read."""

from __future__ import annotations

import csv

import pytest

from dinelytics.plans import jobs
from dinelytics.sources.catalog import Layers


def read(path) -> list[list[str]]:
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def test_nine_datasets(spark, sf001, tmp_path, capfd):
    layers = Layers(spark, str(tmp_path / "lake"))
    counts = {r.file: r.rows for r in jobs.gold_export(spark, sf001, f"{tmp_path}/out", layers).collect()}
    assert len(counts) == 9
    found = {name: read(tmp_path / "out" / name) for name in counts}
    assert {name: len(rows) - 1 for name, rows in found.items()} == counts
    for name, dataset in jobs.export_datasets(layers).items():
        assert found[f"{name}.csv"][0] == dataset.columns
    for name, column in (("market_gaps", "votes_per_restaurant"), ("value_leaders", "rating_per_1000rs"), ("listing_type_effect", "avg_rating")):
        header, *rows = found[f"{name}.csv"]
        values = [float(r[header.index(column)]) for r in rows]
        assert values == sorted(values, reverse=True)
    gap = found["rating_sentiment_gap.csv"]
    assert all(int(r[gap[0].index("n_reviews_scored")]) >= 20 for r in gap[1:])
    assert "gold.restaurant_sentiment: " in capfd.readouterr().err
