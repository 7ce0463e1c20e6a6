"""Fingerprints of documents as sums over their paragraphs.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of these vectors modulo powers of two.  So the order of paragraphs doesn't
matter, and a paragraph can be added to or taken from a fingerprint without
the rest of the text.  All of it runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelytics.llm.columns import let
from dinelytics.llm.tables import settle, table

#: A paragraph is a line; sentences within it count as paragraphs of their own.
PARAGRAPH_END = r"\n|(?<=[.!?]) "
#: Each long of a sum holds three counters of 20 bits: how many paragraphs have
#: bits s, s + 20 and s + 40 of their hash set.
COUNTERS = (0, 20, 40)
COUNTER_MAX = (1 << 20) - 1
ONES = sum(1 << at for at in COUNTERS)
SUM_MAX = (1 << 60) - 1


def _vector(paragraph: Column) -> Column:
    """21 longs: a second hash, then the hash's bits spread over counters."""
    spread = lambda bits: F.array(
        F.xxhash64(paragraph, F.lit(1)).bitwiseAND(SUM_MAX), *[F.shiftright(bits, s).bitwiseAND(ONES) for s in range(20)]
    )
    return let(F.xxhash64(paragraph), spread)


def add(sums: Column, more: Column) -> Column:
    """The fingerprint of two texts' paragraphs together."""
    return F.zip_with(sums, more, lambda a, b: (a + b).bitwiseAND(SUM_MAX))


def subtract(sums: Column, less: Column) -> Column:
    """The fingerprint without the paragraphs of ``less``."""
    return F.zip_with(sums, less, lambda a, b: (a - b).bitwiseAND(SUM_MAX))


def fingerprint(text: Column) -> Column:
    """The sums of a text: its number of paragraphs, then 21 longs.  A text
    that is null, empty or blank has all zeros."""
    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: F.trim(p) != "")
    nothing = F.array_repeat(F.lit(0).cast("long"), 22)
    one = F.array(F.lit(1).cast("long"))
    return F.aggregate(paragraphs, nothing, lambda sums, p: add(sums, F.concat(one, _vector(p))))


def likeness(a: Column, b: Column) -> Column:
    """About which share of the paragraphs of two fingerprints is common: 1
    for equal ones, else estimated from the squared differences of counters."""
    count = lambda sums, at: F.shiftright(sums, at).bitwiseAND(COUNTER_MAX)
    more = F.get(a, F.lit(0)) - F.get(b, F.lit(0))

    def squares(x: Column, y: Column) -> Column:
        terms = [F.pow(more - 2 * (count(x, at) - count(y, at)), F.lit(2)) for at in COUNTERS]
        return terms[0] + terms[1] + terms[2]

    apart = F.aggregate(F.zip_with(F.slice(a, 3, 20), F.slice(b, 3, 20), squares), F.lit(0.0), lambda total, x: total + x) / 60
    both = F.get(a, F.lit(0)) + F.get(b, F.lit(0))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), let(apart, lambda d: (both - d) / (both + d))))


def as_text(sums: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.lower(F.array_join(F.transform(sums, lambda x: F.lpad(F.hex(x), 15, "0")), ""))


def following(keys: DataFrame) -> DataFrame:
    """Each row of distinct ``doc_id``, ``text_key`` as ``this``, with the next
    in ascending order as ``next`` (the first one after the last).

    Rows are dealt out by ranges; only the first of each range is compared
    across ranges.
    """
    this = F.struct("doc_id", "text_key", "n_chars")
    ranges = settle(keys.repartitionByRange("doc_id", "text_key").select(this.alias("this"), F.spark_partition_id().alias("part")))
    firsts = ranges.groupBy("part").agg(F.min("this").alias("first"))
    ends = firsts.selectExpr("part", "coalesce(lead(first) over (order by part), first(first) over (order by part)) as after")
    return (
        ranges.join(ends, "part")
        .selectExpr("this", "coalesce(lead(this) over (partition by part order by this), after) as next")
    )


def compare_edited(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars``, the document's fingerprint, and that of its
    edited text, whose last quarter comes from the start of the next document
    (``edited``); ``near_edited`` and ``near_next`` say how alike it is to the
    edited text and the next document.

    Documents are ordered by id, then by a hash of the text.  Rows that repeat
    both share one place in the order and get the same result; null ids come
    first and null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    n_chars = F.length("text").cast("long").alias("n_chars")
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    pairs = settle(following(keyed.select("doc_id", "text_key", n_chars).distinct()))
    # both joins below need the same columns of it, so its texts are shuffled once
    printed = keyed.withColumn("fingerprint", fingerprint(F.col("text")))
    same = lambda at: F.col("doc_id").eqNullSafe(F.col(f"{at}.doc_id")) & (F.col("text_key") == F.col(f"{at}.text_key"))
    starts = (
        printed.join(pairs, same("next"))
        .select(
            "this",
            F.left("text", F.floor(F.col("this.n_chars") / 4).cast("int")).alias("start"),
            F.col("fingerprint").alias("next_fingerprint"),
        )
        .dropDuplicates(["this"])
        .select(F.col("this.doc_id").alias("_id"), F.col("this.text_key").alias("_key"), "start", "next_fingerprint")
    )
    kept = F.left("text", (n_chars - F.floor(n_chars / 4)).cast("int"))
    edited = printed.join(starts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))).select(
        "doc_id", n_chars, "fingerprint", "next_fingerprint", F.concat(kept, "start").alias("edited")
    )
    edited = edited.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return edited.withColumns(
        {
            "near_edited": likeness(F.col("fingerprint"), F.col("edited_fingerprint")),
            "near_next": likeness(F.col("fingerprint"), F.col("next_fingerprint")),
        }
    )


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of its edited text."""
    compared = compare_edited(table(spark, data_dir, "documents").select("doc_id", "text"))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
