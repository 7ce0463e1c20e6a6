"""Even random shards: exact sizes, whole rows and equal chances."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from dinelytics.llm.shuffling import draw, file_counts, shuffle_into_shards


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i % 10 else None, f"text {i % 7}" if i % 7 else None, "old", -1) for i in range(1003)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, shard string, slot int").repartition(6)


@pytest.mark.parametrize("block_rows", [10_000, 16])
def test_every_row_gets_one_place(docs, block_rows):
    found = shuffle_into_shards(docs, 7, block_rows=block_rows)
    assert dict(found.dtypes)["shard"] == "int"
    rows = found.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    sizes = Counter(r.shard for r in rows)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}


def test_few_rows_and_none(spark, docs):
    assert shuffle_into_shards(docs.where("doc_id < 0"), 5).count() == 0
    assert sorted(r.slot for r in shuffle_into_shards(docs.where("doc_id in (1, 2)"), 5).collect()) == [0, 0]


def test_every_place_is_equally_likely(spark):
    rows = spark.range(40).repartition(3).selectExpr("id as doc_id").persist()
    places = [{r.doc_id: r.shard for r in shuffle_into_shards(rows, 2, seed=seed).collect()} for seed in range(30)]
    together = np.mean([p[a] == p[b] for p in places for a in range(40) for b in range(a)])
    assert abs(together - 19 / 39) < 1e-9  # follows from exact sizes
    first = np.mean([[p[i] == 0 for i in range(40)] for p in places], axis=0)
    assert np.abs(first - 0.5).max() < 0.3


def test_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(5)
    counts = np.array([3, 0, 5, 12])
    found = np.array([draw(rng, counts, 8) for _ in range(20_000)])
    exact = rng.multivariate_hypergeometric(counts, 8, size=20_000)
    assert (found.sum(1) == 8).all() and (found <= counts).all()
    for kind in range(4):
        shares = [np.bincount(x[:, kind], minlength=13) / len(x) for x in (found, exact)]
        assert np.abs(shares[0] - shares[1]).max() < 0.02
    huge = draw(rng, np.array([10**14, 3 * 10**14]), 2 * 10**14)
    assert huge.sum() == 2 * 10**14 and abs(int(huge[0]) - 5 * 10**13) < 10**8


def test_file_counts_fill_files_and_blocks():
    ends, rooms = np.cumsum([0, 5, 0, 17, 300, 1]), np.array([100, 100, 100, 23])
    matrix = np.array([file_counts(ends, file, rooms, 9) for file in range(5)])
    assert (matrix.sum(1) == np.diff(ends)).all() and (matrix.sum(0) == rooms).all()
