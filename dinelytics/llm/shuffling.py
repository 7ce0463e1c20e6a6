"""Shuffle a table evenly into shards of exact sizes, every order being
equally likely.

How many rows each stored file sends to each shard follows the multivariate
hypergeometric law.  Knowing its own counts, a file deals out its rows in
random order on its own; after the exchange each shard orders its rows at
random again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinelytics.llm.tables import store, table


def draw(rng: np.random.Generator, counts: np.ndarray, sample: int) -> np.ndarray:
    """How many of each kind are among ``sample`` things drawn without
    replacement from ``counts`` things of each kind.

    Each thing is first taken on its own with about the right chance.  What
    is missing is then drawn from the rest, or what is too much from those
    taken.  That is exact, and works for counts of any size.
    """
    if not sample:
        return np.zeros_like(counts)
    taken = rng.binomial(counts, min(1.0, sample / int(counts.sum())))
    more = sample - int(taken.sum())
    return taken + draw(rng, counts - taken, more) if more >= 0 else taken - draw(rng, taken, -more)


def file_counts(ends: np.ndarray, file: int, rooms: np.ndarray, seed: int) -> np.ndarray:
    """How many rows of a file go to each block: its row of the matrix of all
    files and blocks.

    ``ends`` holds the number of rows before each file and after the last,
    ``rooms`` how many rows each block takes.  Files are halved until one is
    left, and the blocks' room is split between the halves each time, so every
    task finds its own row and nobody holds the matrix.
    """
    low, high = 0, len(ends) - 1
    while high - low > 1:
        middle = (low + high) // 2
        left = draw(np.random.default_rng([seed, low, high]), rooms, int(ends[middle] - ends[low]))
        low, high, rooms = (low, middle, left) if file < middle else (middle, high, rooms - left)
    return rooms


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, block_rows: int = 10_000) -> DataFrame:
    """``rows`` in random order: all columns, with ``shard`` (from 0) and
    ``slot``, the place there (from 0, without gaps).

    Shards differ by one row at most.  Large ones are ordered in blocks of up
    to ``block_rows`` rows, so no task needs a whole shard.  Nulls and repeated
    rows are rows like any other.  Columns named ``shard`` or ``slot`` are
    replaced.  An empty table stays empty.
    """
    stored = store(rows.select(F.struct("*").alias("row")))
    placed = stored.select("row", F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("at"))
    files = sorted((r.path, r.rows) for r in placed.groupBy("path").agg(F.count("*").alias("rows")).collect())
    ends = np.cumsum([0, *(n for _, n in files)])
    sizes = ends[-1] // shards + (np.arange(shards) < ends[-1] % shards)
    blocks = max(1, -(-int(sizes.max()) // block_rows))
    rooms = np.clip(sizes[:, None] - np.arange(blocks) * block_rows, 0, block_rows).ravel()
    number = {path: i for i, (path, _) in enumerate(files)}

    @F.pandas_udf("long")
    def block_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last, dealt = None, np.empty(0, np.int64)
        for paths, at in batches:
            found = pd.Series(0, index=at.index)
            for path, part in at.groupby(paths):
                if path != last:
                    counts = file_counts(ends, number[path], rooms, seed)
                    dealt = np.random.default_rng([seed, number[path]]).permutation(np.repeat(np.arange(len(rooms)), counts))
                    last = path
                found[part.index] = dealt[part.to_numpy()]
            yield found

    turn = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), "path", "at"), "path", "at")
    ordered = placed.withColumn("block", block_of("path", "at")).withColumn("turn", F.row_number().over(turn))
    return ordered.select(
        *(F.col("row").getField(c).alias(c) for c in rows.columns if c not in ("shard", "slot")),
        F.floor(F.col("block") / blocks).cast("int").alias("shard"),
        (F.col("block") % blocks * block_rows + F.col("turn") - 1).alias("slot"),
    )


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """The shard and place of every document, with its text's size in bytes
    (plus 16 for its other fields) and checksum."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(table(spark, data_dir, "documents").select("doc_id", "text"), shards).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
