"""Encode documents into pieces and back, and count their tokens.

Each operator keeps all columns and rows of its input and adds its own, in
place of columns of the same names.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelytics.llm.pieces import codec
from dinelytics.llm.tables import model_file, table

PIECES = "piece_bpe_32k.model"


def encode_texts(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``ids`` (begin, pieces and end, as little-endian unsigned 32-bit
    integers) and ``decoded``, the text that these ids decode to.

    An empty text has the begin and end ids alone and decodes to an empty one.
    """

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = codec(model)
        begin, end = pieces.begin.to_bytes(4, "little"), pieces.end.to_bytes(4, "little")
        for batch in batches:
            ids = [begin + pieces.encode(x) + end for x in batch]
            yield pd.DataFrame({"ids": ids, "decoded": [pieces.decode(memoryview(x).cast("I").tolist()) for x in ids]})

    encoding = F.pandas_udf(encode, "ids binary, decoded string")
    out = docs.withColumn("ids", encoding(text))
    return out.withColumns({"decoded": F.col("ids.decoded"), "ids": F.col("ids.ids")})


def count_tokens(docs: DataFrame, model: bytes, budget: int, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, and ``fitting_chars``: how many characters the longest
    prefix of at most ``budget`` tokens has (all of them within the budget).

    Both are read from the token counts of all prefixes; nothing is encoded
    again to cut a text to size.
    """

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = codec(model)
        for batch in batches:
            yield pd.DataFrame([pieces.count(x, budget) for x in batch], columns=["n_tokens", "fitting_chars"])

    counting = F.pandas_udf(count, "n_tokens long, fitting_chars long")
    out = docs.withColumn("n_tokens", counting(text))
    return out.withColumns({"fitting_chars": F.col("n_tokens.fitting_chars"), "n_tokens": F.col("n_tokens.n_tokens")})


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, Path(model_file(PIECES)).read_bytes())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and where one over ``limit`` tokens
    would have to be cut."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_tokens(docs, Path(model_file(PIECES)).read_bytes(), limit)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")
