"""Vector codes and whitening against plain restatements."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from dinelytics.llm import vector_codes, whitening
from dinelytics.llm.vectors import STEPS

DRAW = random.Random(11)
SCHEMA = "vec_id long, embedding array<float>, label int, error string, x string, codes int, n int"
NAN, INFINITE = float("nan"), float("inf")


def vector(size: int = 12) -> list[float]:
    return [DRAW.gauss(0, 0.2) for _ in range(size)]


#: Null vectors, null and non-finite components, repeated rows and null ids.
ODD = [None, [None] * 12, [NAN, *vector(11)], [-INFINITE, *vector(11)]]
GOOD = [vector() for _ in range(400)]


@pytest.fixture(scope="module")
def rows(spark):
    found = [(i, v, i % 3 or None, "clash", "clash", 1, 2) for i, v in enumerate(GOOD + ODD)]
    return spark.createDataFrame([*found, found[5], (None, GOOD[0], 7, None, None, None, None)], SCHEMA).repartition(5)


def kept_vectors() -> np.ndarray:
    """Steps of the usable vectors, in the order of their ids, null first."""
    kept = np.array([GOOD[0], *GOOD[:6], GOOD[5], *GOOD[6:]], np.float32)
    return np.floor(kept.astype(float) * STEPS).astype(int)


@pytest.mark.parametrize("size", [1, 3, 8, 12])
def test_transform_keeps_distances_and_orders_by_sign_changes(size):
    a, b = np.random.default_rng(1).integers(-999, 999, (2, 50, size))
    padded = vector_codes.transform(a).shape[1]
    assert (((vector_codes.transform(a) - vector_codes.transform(b)) ** 2).sum(1) == padded * ((a - b) ** 2).sum(1)).all()
    signs = vector_codes.transform(np.eye(padded, dtype=int)).T
    assert [(r[1:] != r[:-1]).sum() for r in signs] == list(range(padded))


def test_nearest_takes_the_first_of_equally_near_entries():
    draw = np.random.default_rng(2)
    parts, entries = draw.integers(-2, 3, (5000, 3)), draw.integers(-2, 3, (40, 3))
    all_distances = ((parts[:, None] - entries) ** 2).sum(2)
    index, distance = vector_codes.nearest(parts, entries)
    assert (index == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()


def test_codes_equal_plain_clustering(rows):
    vectors = kept_vectors()
    parts = vectors.reshape(len(vectors), 4, 3)
    books = parts[:16].swapaxes(0, 1).copy()

    def codes():
        return np.stack([((parts[:, at, None] - book) ** 2).sum(2).argmin(1) for at, book in enumerate(books)], 1)

    for _ in range(3):
        found = codes()
        for at in range(4):
            for entry in set(found[:, at]):
                mine = parts[found[:, at] == entry, at]
                books[at, entry] = [math.floor(int(s) / len(mine)) for s in mine.sum(0)]
    coded, fitted = vector_codes.compress(rows, entries=16, rounds=3)
    assert coded.columns == ["vec_id", "label", "codes", "error"]
    found = sorted(coded.collect(), key=lambda r: (r.vec_id is not None, r.vec_id))
    assert (fitted == books).all()
    assert [r.codes for r in found] == codes().tolist()
    apart = [int(((vector_codes.decode(r.codes, fitted) - v) ** 2).sum()) for r, v in zip(found, vectors, strict=True)]
    assert [r.error for r in found] == apart


def test_whitening_equals_plain_eigenvectors(rows):
    vectors = kept_vectors() + whitening.SHIFT
    values, directions = np.linalg.eigh(np.cov(vectors.T, bias=True))
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    expected = (vectors - vectors.mean(0)) @ directions / np.sqrt(values)
    found = sorted(whitening.whiten(rows, 5).collect(), key=lambda r: (r.vec_id is not None, r.vec_id))
    white = np.array([r.whitened for r in found])
    assert np.allclose(white * np.sign((white * expected).sum(0)), expected, atol=1e-9)
    assert found[0].n == len(vectors) and found[0].sums == vectors.sum(0).tolist()
    assert np.allclose(found[0].explained, values / np.trace(np.cov(vectors.T, bias=True)), rtol=1e-12)
    assert found[0].identity_error < 1e-9


@pytest.mark.parametrize(
    "values",
    [[5, 5, 5, 5], [1, 1 + 1e-9, 1 + 2e-9, 1e-6], [3, 3 - 1e-13, 2, 0], [0, 0, 0, 0], [1e12, 1, 1, 1e-3]],
)
def test_eigenvectors_of_clustered_values(values):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(3):  # towards exactly orthogonal columns
        turn = turn + turn @ (np.eye(size) - turn.T @ turn) / 2
    matrix = turn @ np.diag(np.array(values, np.longdouble)) @ turn.T
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.allclose(found.astype(float), sorted(values, reverse=True), rtol=1e-14, atol=1e-16 * max(values))
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-15 * max(*values, 1e-300)


def test_equal_vectors_have_no_white_components(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25]) for i in range(9)], "vec_id long, embedding array<double>")
    found = whitening.whiten(same).first()
    assert found.whitened == [None, None] and found.explained == [0, 0] and found.identity_error == 0


def test_empty_tables_and_unequal_lengths(rows, spark):
    for none in (rows.where("vec_id > 9999"), rows.where("embedding is null")):
        coded, books = vector_codes.compress(none)
        assert coded.count() == whitening.whiten(none).count() == 0 and books.size == 0
    uneven = spark.createDataFrame([(1, [0.5], 1), (2, [0.5, 0.5], 1)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(ValueError, match="same number"):
        vector_codes.compress(uneven)
