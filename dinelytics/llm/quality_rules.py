"""Reject junk documents by measured rules whose false rejections are bounded.

Fixed rules catch texts that are too short or repeat themselves.  Further
cutoffs, one per measure and stratum, come from labelled documents: a cutoff is
used only if an exact binomial test shows that it rejects no more than a given
share of good documents.  All of it runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelytics.llm.columns import let
from dinelytics.llm.tables import settle, table

BLANKS = " \t\n\x0b\x0c\r"
WORD_END = r"[\x20\x09-\x0D]+"
WINDOW = 5
#: Cutoffs tried for each measure, from the mildest to the strictest.
CUTOFFS = {
    "symbol_share": (0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03),
    "capital_share": (0.95, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2),
    "repeat_share": (0.18, 0.15, 0.12, 0.1, 0.08, 0.05),
    "duplicate_line_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2),
}
#: Thresholds are sent to all tasks up to so many strata, and joined beyond.
SMALL = 10_000


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of five words that the text has twice or
    more, the first time included."""

    def count(hashes: Column) -> Column:
        windows = F.transform(
            F.when(F.size(hashes) >= WINDOW, F.sequence(F.lit(0), F.size(hashes) - WINDOW)).otherwise(F.array().cast("array<int>")),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]),
        )
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), let(_sorted(w), covered)).otherwise(0))

    def _sorted(windows: Column) -> Column:
        return F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

    def covered(windows: Column) -> Column:
        """The union of the repeated windows; ``windows`` are sorted by hash."""
        near = lambda x, j: F.coalesce(F.get(windows, j)["w"] == x["w"], F.lit(False))
        starts = F.transform(F.filter(windows, lambda x, j: near(x, j - 1) | near(x, j + 1)), lambda x: x["i"])
        return F.aggregate(
            F.sort_array(starts),
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
            lambda a, i: F.struct((i + WINDOW).alias("end"), (a["total"] + F.least(F.lit(WINDOW), i + WINDOW - a["end"])).alias("total")),
            lambda a: a["total"],
        )

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and the shares in ``CUTOFFS`` to every document, in
    place of columns of these names.

    Null and empty texts have zeros throughout.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_END))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    only = lambda characters: F.length(F.regexp_replace(whole, f"[^{characters}]+", ""))
    counts = F.struct(
        let(words, lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), repeated_words(w).alias("n_repeat_words"))).alias("words"),
        let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("lines"),
        only(r"#*$%&|<>").alias("n_symbols"),
        only(r"\p{Lu}").alias("n_capitals"),
    )
    names = {"n_words": "words.n_words", "word_chars": "words.word_chars", "n_symbols": "n_symbols", "n_dup_lines": "lines.n_dup_lines", "n_repeat_words": "words.n_repeat_words"}
    share = lambda part, of: F.coalesce(F.try_divide(F.col(f"_counts.{part}"), F.col(f"_counts.{of}")), F.lit(0.0))
    return (
        docs.withColumn("_counts", counts)
        .withColumns({name: F.col(f"_counts.{path}").cast("long") for name, path in names.items()})
        .withColumns(
            {
                "symbol_share": share("n_symbols", "words.word_chars"),
                "capital_share": share("n_capitals", "words.word_chars"),
                "repeat_share": share("words.n_repeat_words", "words.n_words"),
                "duplicate_line_share": share("lines.n_dup_lines", "lines.n_lines"),
            }
        )
        .drop("_counts")
    )


def binomial_tail(hits: Column, trials: Column, rate: float) -> Column:
    """The chance of at most ``hits`` in ``trials`` at ``rate``, for hits below
    the expected number; from there on 1, as no test can pass."""
    first = trials * F.log(F.lit(1 - rate))
    step = lambda i: F.log((trials - i + 1) / i * F.lit(rate / (1 - rate)))
    total = F.aggregate(
        F.when(hits > 0, F.sequence(F.lit(1).cast("long"), hits)).otherwise(F.array().cast("array<bigint>")),
        F.struct(first.alias("log"), F.exp(first).alias("sum")),
        lambda a, i: F.struct((a["log"] + step(i)).alias("log"), (a["sum"] + F.exp(a["log"] + step(i))).alias("sum")),
        lambda a: a["sum"],
    )
    return F.when(hits < trials * rate, total).otherwise(1.0)


def learn_cutoffs(good: DataFrame, stratum: str, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """The strictest proven cutoff of each measure per stratum of ``good``,
    measured documents that should be kept.

    With probability 1 - ``error``, all cutoffs together reject at most a share
    ``risk`` of the good documents of every stratum.  A measure's cutoffs are
    tested from the mildest on until one fails, which needs no correction;
    measures and strata share ``error`` equally, and measures share ``risk``.
    A stratum with too few documents gets null cutoffs, which reject nothing.
    """
    tried = [(measure, cutoff) for measure, cutoffs in CUTOFFS.items() for cutoff in cutoffs]
    rejected = [F.count_if(F.col(m) > c).alias(f"r{i}") for i, (m, c) in enumerate(tried)]
    counted = good.groupBy(F.coalesce(stratum, F.lit("")).alias("stratum")).agg(F.count("*").alias("n"), *rejected)
    counted = settle(counted)
    allowed = error / (len(CUTOFFS) * max(1, counted.count()))
    passed = lambda i: binomial_tail(F.col(f"r{i}"), F.col("n"), risk / len(CUTOFFS)) <= allowed
    chosen = []
    for measure_name, cutoffs in CUTOFFS.items():
        at = tried.index((measure_name, cutoffs[0]))
        proven, best = F.lit(True), F.lit(None).cast("double")
        for i, cutoff in enumerate(cutoffs, at):
            proven = proven & F.col(f"p{i}")
            best = F.when(proven, cutoff).otherwise(best)
        chosen.append(best.alias(f"most_{measure_name}"))
    return counted.select("stratum", *[passed(i).alias(f"p{i}") for i in range(len(tried))]).select("stratum", *chosen)


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``base_failed`` (under ten words, or over a fifth of them repeated)
    and ``kept`` to measured documents."""
    cutoffs = settle(cutoffs)
    if cutoffs.count() <= SMALL:
        cutoffs = F.broadcast(cutoffs)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    over = [F.coalesce(F.col(m) > F.col(f"most_{m}"), F.lit(False)) for m in CUTOFFS]
    kept = ~(failed | over[0] | over[1] | over[2] | over[3])
    judged = measured.withColumn("_stratum", F.coalesce(stratum, F.lit(""))).join(
        cutoffs.withColumnRenamed("stratum", "_stratum"), "_stratum", "left"
    )
    return judged.withColumns({"base_failed": failed, "kept": kept}).drop("_stratum", *[f"most_{m}" for m in CUTOFFS])


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``labels`` calls good, for calibration."""
    return docs.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The documents that pass all rules, with their columns unchanged.

    Null and empty texts fail; repeated rows are judged alike.  Labels meet
    the measures, not the texts, which so stay where they are.
    """
    measured = settle(measure(docs.select("doc_id", stratum, "text")).drop("text"))
    cutoffs = learn_cutoffs(good_documents(measured, labels), stratum)
    own = docs.select(F.struct("*").alias("_row"), stratum, "text")
    return judge(measure(own), cutoffs, stratum).where("kept").select("_row.*")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document and whether it is kept."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    measured = settle(measure(docs).drop("text"))
    cutoffs = learn_cutoffs(good_documents(measured, table(spark, data_dir, "labels")), "lang")
    return judge(measured, cutoffs, "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
