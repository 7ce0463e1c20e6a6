"""Stored tables and streams under rebuilds, merges and late files."""

from __future__ import annotations

import csv
import os
import time

from dinelytics.operators import sentiment
from dinelytics.sources.catalog import Layers


def listing(name, votes, **more):
    return {"name": name, "address": f"{name} street", "votes": votes, "rate": "4.0/5", "listed_in_type": "Delivery", **more}


def test_an_old_version_stays_readable_after_a_rebuild(spark, tmp_path):
    layers = Layers(spark, str(tmp_path))
    old = layers.overwrite(spark.range(5), "gold", "numbers")
    assert layers.overwrite(old.where("id > 2"), "gold", "numbers").count() == 2
    assert old.count() == 5


def test_stores_with_other_roots_are_apart(spark, tmp_path):
    one, two = Layers(spark, str(tmp_path / "one")), Layers(spark, str(tmp_path / "two"))
    one.overwrite(spark.range(5), "gold", "numbers")
    assert not two.holds("gold", "numbers")
    two.overwrite(spark.range(2), "gold", "numbers")
    assert one.table("gold", "numbers").count() == 5
    assert two.publish_view(f"SELECT max(id) AS most FROM {two.qualified('gold', 'numbers')}", "gold", "most").first().most == 1


def test_a_shared_review_list_is_scored_once(spark):
    # made-up reviews and lexicon
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "token string, valence double")
    one = spark.createDataFrame([("A", "l", 0, "good food"), ("A", "l", 1, "bad food")], "name string, list_id string, pos int, text string")
    both = one.union(one.selectExpr("'B'", "list_id", "pos", "text"))
    alone = {r.pos: r.compound for r in sentiment.score_reviews(one, lexicon).collect()}
    scored = sentiment.score_reviews(both, lexicon).collect()
    assert len(scored) == 4 and all(r.compound == alone[r.pos] for r in scored)
