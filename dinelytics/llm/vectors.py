"""Embeddings as whole numbers, shared by the vector operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps per unit: a component x becomes floor(1024 * x).
STEPS = 1024
#: Sums of squares of smaller components stay exact in 64 bits.
LARGEST = 1 << 24


def whole_vectors(rows: DataFrame, vector: str, *others: Column, shift: int = 0) -> DataFrame:
    """``others`` and ``x``: the vector's components in steps, plus ``shift``.

    Rows whose vector is null or holds a null, NaN or infinite component are
    left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    steps = lambda x: F.floor(x.cast("double") * STEPS) + shift
    kept = rows.where(F.col(vector).isNotNull() & F.forall(vector, finite))
    return kept.select(*others, F.transform(vector, steps).alias("x"))


def check_width(least: int | None, most: int | None, largest: int | None) -> int:
    """The common length of all vectors (0 without vectors); an error where
    lengths differ or a component is too large for exact sums."""
    if least != most:
        raise ValueError(f"vectors have {least} to {most} components; all need the same number")
    if (largest or 0) >= LARGEST:
        raise ValueError(f"components must be below {LARGEST // STEPS} in size")
    return most or 0


def measured_width(vectors: DataFrame) -> int:
    """``check_width`` of the column ``x``."""
    largest = F.array_max(F.transform("x", F.abs))
    return check_width(*vectors.agg(F.min(F.size("x")), F.max(F.size("x")), F.max(largest)).first())
