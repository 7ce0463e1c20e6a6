"""Whiten embeddings: turn them to their directions of largest spread, with a
variance of one along each and no correlation between them.

The covariance comes from exact whole-number sums over all vectors.  Its
eigenvectors are found in single precision and then corrected by matrix
products in higher precision (Ogita and Aishima's iteration); directions with
nearly equal spread are told apart by a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelytics.llm.tables import table
from dinelytics.llm.vectors import check_width, whole_vectors

#: Keeps whole components positive.
SHIFT = 100_000
#: Corrections below this size no longer change double-precision vectors.
SETTLED = 1e-15
#: An eigenvalue this small beside the largest one stands for no spread.
NO_SPREAD = 1e-14


def products(vectors: DataFrame, turn: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of each product of two components of ``turn(x)``.

    Tasks send one sum for each pair of components, not rows.  ``kind`` is
    ``long`` for exact sums and ``double`` for others.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in (b for b in batches if len(b)):
            turned = turn(np.stack(batch["x"]))
            total = turned.T @ turned + (0 if total is None else total)
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pd.DataFrame({"i": i, "j": j, "total": total[i, j]})

    added = vectors.select("x").mapInPandas(add_up, f"i int, j int, total {kind}")
    cells = added.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)" if kind == "long" else kind))).collect()
    size = max((j for _, j, _ in cells), default=-1) + 1
    out = np.zeros((size, size), np.longdouble)
    for i, j, total in cells:
        out[i, j] = out[j, i] = np.longdouble(str(total))
    return out


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit eigenvectors
    (columns), right to double precision."""
    matrix = matrix.astype(np.longdouble)
    scale = np.abs(matrix).max(initial=0) or 1
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(100):
        values, vectors, change = _corrected(matrix, vectors)
        if change < SETTLED:
            order = np.argsort(-values)
            vectors = vectors + vectors @ (np.eye(len(matrix)) - vectors.T @ vectors) / 2
            return values[order] * scale, vectors[:, order]
    raise ArithmeticError("the eigenvectors don't settle")


def _corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Eigenvalues, corrected vectors, and the size of the correction.

    The closer two eigenvalues are, the less exactly the matrix itself tells
    their vectors, so corrections between such count for less.
    """
    off_unit = np.eye(len(matrix)) - vectors.T @ vectors
    inner = vectors.T @ matrix @ vectors
    inner = (inner + inner.T) / 2
    values = np.diag(inner) / (1 - np.diag(off_unit))
    norm = lambda x: np.sqrt((x * x).sum())
    near = 2 * (norm(inner - np.diag(values)) + norm(matrix) * norm(off_unit))
    gaps = values - values[:, None]
    apart = np.abs(gaps) > near
    step = np.where(apart, (inner + values * off_unit) / np.where(apart, gaps, 1), off_unit / 2)
    weight = np.where(apart, np.minimum(np.abs(gaps) * 100, 1), 1)
    change = float((np.abs(step) * weight).max(initial=0))
    vectors = vectors + vectors @ step
    if change >= SETTLED:
        order = np.argsort(values)
        for cluster in np.split(order, np.nonzero(np.diff(values[order]) > near)[0] + 1):
            if len(cluster) > 1:
                vectors[:, cluster] = _told_apart(matrix, vectors[:, cluster], values[cluster].mean())
    return values, vectors, change


def _told_apart(matrix: np.ndarray, vectors: np.ndarray, middle: float) -> np.ndarray:
    """The vectors of nearly equal eigenvalues, turned within the space that
    they span.  Taking ``middle`` off first leaves only the differences, which
    double precision can tell apart."""
    small = vectors.T @ (matrix @ vectors - middle * vectors)
    return vectors @ np.linalg.eigh(((small + small.T) / 2).astype(float))[1]


def whiten(rows: DataFrame, components: int = 8) -> DataFrame:
    """``vec_id``, ``x`` (the vector ``embedding`` in whole steps) and
    ``whitened``, its first ``components`` white components (fewer for shorter
    vectors), with the same facts in every row: ``n``, the number of vectors;
    ``sums`` of ``x``; ``explained``, each component's share of all variance;
    and ``identity_error``, the largest difference between the covariance of
    ``whitened`` and the identity, as measured over all rows.

    Rows without a whole finite vector are left out and other columns are not
    read; repeated rows count each time.  A component along which all vectors
    agree is null and not part of ``identity_error``.  An empty table gives an
    empty one.
    """
    vectors = whole_vectors(rows, "embedding", F.col("vec_id"), shift=SHIFT)
    sizes = vectors.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x")), F.max(F.array_max(F.transform("x", F.abs)))).first()
    n, width = sizes[0], check_width(*sizes[1:])
    sums = [int(s or 0) for s in vectors.agg(*(F.sum(F.get("x", F.lit(i))) for i in range(width))).first()] if width else []
    middle = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.longdouble) / max(n, 1)
    covariance = products(vectors, lambda x: x - middle, "long") / max(n, 1) - np.outer(rest, rest)
    values, directions = eigenvectors(covariance)
    spread = values[:components] > NO_SPREAD * values.max(initial=0)
    scaled = (directions[:, :components][:, spread] / np.sqrt(values[:components][spread])).astype(float)
    centred = rest.astype(float)
    white = lambda x: (x - middle - centred) @ scaled
    error = float(np.abs(products(vectors, white, "double") / max(n, 1) - np.eye(spread.sum())).max(initial=0)) if n else None

    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b for b in batches if len(b)):
            found = np.full((len(batch), len(spread)), None)
            found[:, spread] = white(np.stack(batch["x"]))
            yield batch.assign(whitened=list(found))

    kind = vectors.schema["vec_id"].dataType.simpleString()
    explained = (values[:components] / (np.trace(covariance) or 1)).astype(float).tolist()
    return vectors.mapInPandas(turn, f"vec_id {kind}, x array<long>, whitened array<double>").select(
        "*",
        F.lit(n).cast("long").alias("n"),
        F.lit(sums).cast("array<long>").alias("sums"),
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight white components of every embedding, one in a row.
    ``deviation`` is null where it exceeds 64 bits."""
    away = F.zip_with("x", "sums", lambda x, total: F.col("n") * x - total)
    squares = F.aggregate(away, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    rows = whiten(table(spark, data_dir, "embeddings")).withColumn("deviation", squares)
    return rows.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.get("explained", "at").alias("explained"),
        "identity_error",
    )
