"""Compress vectors to short codes: each part becomes the index of the nearest
entry in a codebook fitted to all parts in that position.

Distances are compared between Walsh-Hadamard transforms.  These gather most
of a difference in few coefficients, so most entries can be ruled out before
all coefficients are read.  All of it is whole-number arithmetic, so the codes
don't depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelytics.llm.tables import settle, table
from dinelytics.llm.vectors import measured_width, whole_vectors

#: Vectors compared at a time: this many by all entries are held in memory.
BLOCK = 512
#: Once so small a share of entries is left, they are followed one by one.
FEW = 0.1


def transform(parts: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, padded with zeros to a power
    of two, with coefficients in sequency order: by how often the sign changes.

    Squared distances grow by the factor of the padded length.
    """
    size = 1 << max(parts.shape[1] - 1, 0).bit_length()
    out = np.zeros((len(parts), size), np.int64)
    out[:, : parts.shape[1]] = parts
    half = 1
    while half < size:
        pairs = out.reshape(len(parts), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(parts), size)
        half *= 2
    at = np.arange(size)
    signs = np.bitwise_count(at[:, None] & at) % 2
    return out[:, np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, the index of the nearest row of ``entries``
    (the lowest of equally near ones) and the squared distance."""
    ours, theirs = transform(parts), transform(entries)
    size = ours.shape[1]
    found = [_nearest(ours[at : at + BLOCK], theirs) for at in range(0, len(ours), BLOCK)]
    index, distance = (np.concatenate(x) for x in zip(*found, strict=True))
    return index, distance // size


def _nearest(ours: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``nearest`` between transforms, with distances as they are there."""
    size = ours.shape[1]
    so_far = np.zeros((len(ours), len(theirs)), np.int64)
    limit = np.full(len(ours), np.iinfo(np.int64).max)
    for k in range(size):
        apart = ours[:, k, None] - theirs[:, k]
        so_far += apart * apart
        if k % max(size // 8, 1) == 0:
            guess = theirs[so_far.argmin(axis=1)]
            limit = np.minimum(limit, ((ours - guess) ** 2).sum(axis=1))
            if (so_far <= limit[:, None]).mean() < FEW:
                break
    row, entry = np.nonzero(so_far <= limit[:, None])
    distance = so_far[row, entry]
    for k in range(k + 1, size):
        distance += (ours[row, k] - theirs[entry, k]) ** 2
        left = distance <= limit[row]
        row, entry, distance = row[left], entry[left], distance[left]
    starts = np.searchsorted(row, np.arange(len(ours)))
    least = np.minimum.reduceat(distance, starts)
    ties = np.nonzero(distance == least[row])[0]
    return entry[ties[np.searchsorted(row[ties], np.arange(len(ours)))]], least


def _coded(batch: pd.DataFrame, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position: the parts, their codes and squared distances."""
    parts = np.stack(batch["x"]).reshape(len(batch), len(books), -1)
    for at, book in enumerate(books):
        yield parts[:, at], *nearest(parts[:, at], book)


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, component) for the column ``x`` of ``vectors``.

    They start as the vectors with the smallest ``vec_id``, ties broken by the
    vector.  In each round every part goes to its nearest entry, and each entry
    becomes the rounded-down mean of its parts; one without parts stays.  Only
    sums for each entry leave the tasks.  With fewer vectors than ``entries``
    the codebooks are shorter.
    """
    width = measured_width(vectors)
    if width % parts:
        raise ValueError(f"{width} components can't be cut into {parts} equal parts")
    first = vectors.select("vec_id", "x").orderBy("vec_id", "x").limit(entries).collect()
    books = np.array([r.x for r in first], np.int64).reshape(len(first), parts, width // parts).swapaxes(0, 1)
    for _ in range(rounds if width else 0):
        books = _moved(vectors, books)
    return books


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round over all vectors."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for at, (part, code, _) in enumerate(_coded(batch, books)):
                np.add.at(sums[at], code, part)
                counts[at] += np.bincount(code, minlength=entries)
        part, entry = np.nonzero(counts)
        yield pd.DataFrame({"part": part, "entry": entry, "rows": counts[part, entry], "sums": list(sums[part, entry])})

    added = vectors.select("x").mapInPandas(add_up, "part int, entry int, rows long, sums array<long>")
    totals = [F.sum(F.get("sums", F.lit(i))).alias(f"sum_{i}") for i in range(width)]
    moved = books.copy()
    for part, entry, rows, *sums in added.groupBy("part", "entry").agg(F.sum("rows"), *totals).collect():
        moved[part, entry] = [total // rows for total in sums]
    return moved


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """All columns of ``vectors`` but ``x``, with ``codes`` (the index of the
    nearest entry for each part) and ``error``, the squared distances added up
    over the parts."""
    kept = [f for f in vectors.schema.fields if f.name not in ("x", "codes", "error")]

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(codes, errors) for _, codes, errors in _coded(batch, books)] if len(batch) else []
            if found:
                codes, errors = zip(*found, strict=True)
                yield batch[[f.name for f in kept]].assign(codes=list(np.stack(codes, axis=1)), error=sum(errors))

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "codes array<int>, error long"])
    return vectors.select(*(f.name for f in kept), "x").mapInPandas(code, schema)


def decode(codes: list[int], books: np.ndarray) -> np.ndarray:
    """The vector, in steps, that a row's codes stand for."""
    return np.concatenate([book[code] for book, code in zip(books, codes, strict=True)])


def digest(books: np.ndarray) -> str:
    """The SHA-256 of all components as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of the column ``embedding`` (``vec_id``, ``label``, ``codes``,
    ``error``), and the codebooks that read them.

    Rows without a whole finite vector are left out; repeated rows are coded
    alike and each kept.  Other columns are not read.  An empty table gives an
    empty one and empty codebooks.
    """
    vectors = whole_vectors(rows, "embedding", F.col("vec_id"), F.col("label"))
    books = fit_codebooks(vectors, parts, entries, rounds)
    return encode(vectors, books), books


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, with its error and that of all embeddings
    with its label."""
    coded, books = compress(table(spark, data_dir, "embeddings"))
    coded = settle(coded)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256")
    )
