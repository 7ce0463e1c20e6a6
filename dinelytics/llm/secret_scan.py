"""Find passwords, keys and tokens in texts, and take them out.

Patterns catch secrets of known form.  Others are told from ordinary names by
two Markov models of characters, one of random strings and one of ordinary
identifiers: a string is a secret if the first makes it much likelier.  All of
it runs as Spark expressions.
"""

from __future__ import annotations

import functools
import math
import operator
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelytics.llm.columns import let
from dinelytics.llm.tables import table

#: Known forms by kind: pattern, group whose length counts, and its least length.
#: Runs of characters are matched from their start only, which is much faster.
FORMS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
#: What a text must contain, in lower case, for a form to be worth a search.
HINTS = {"assign": ("passw", "secret", "token", "apikey", "api_key"), "access": ("akia",)}
KINDS = [*FORMS, "random"]
CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][A-Za-z0-9_]{7,}"
#: Values of the assign form that look drawn at random: long, with digits apart.
DRAWN = "^(?=.*[0-9][^0-9]+[0-9])[A-Za-z0-9+/=]{16,}$"
_LOWER, _UPPER, _DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits
#: What keys are drawn from, whether or not a corpus has keys of each kind.
ALPHABETS = [
    _DIGITS + "abcdef",
    _DIGITS + "ABCDEF",
    _DIGITS + _LOWER,
    _DIGITS + _UPPER,
    _DIGITS + string.ascii_letters,
    _DIGITS + string.ascii_letters + "+/",
    _DIGITS + string.ascii_letters + "-_",
]
#: Least mean log-likelihood ratios of strings in one case and in both.  At these,
#: 97 % or more of held-out random strings of 20 characters from each alphabet are
#: found.  Names in both cases, as in program code, are the more easily mistaken.
ONE_CASE, BOTH_CASES = 1.6, 2.6
SPAN = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """The spans of all leftmost, non-overlapping matches, in code points.

    Their places follow from the lengths of the matches and of the text
    between them.
    """
    regex = F.lit(pattern)
    number = KINDS.index(kind)

    def placed(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        sized = F.arrays_zip(F.transform(found, F.length).alias("size"), F.transform(between, F.length).alias("gap"), F.transform(F.regexp_extract_all(text, regex, F.lit(group)), F.length).alias("counted"))
        return F.aggregate(
            F.slice(sized, 1, F.size(found)),
            F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")),
            lambda a, m: F.struct(
                (a["at"] + m["gap"] + m["size"]).alias("at"),
                F.when(
                    m["counted"] >= least,
                    F.concat(a["spans"], F.array(F.struct((a["at"] + m["gap"]).alias("start"), F.lit(number).alias("kind"), (a["at"] + m["gap"] + m["size"]).alias("end")))),
                ).otherwise(a["spans"]).alias("spans"),
            ),
            lambda a: a["spans"],
        )

    return let(F.regexp_extract_all(text, regex, F.lit(0)), lambda found: F.when(F.size(found) == 0, F.array().cast(SPAN)).otherwise(placed(found)))


def known_secrets(text: Column) -> Column:
    """The spans of secrets of known form, by start, then kind."""

    def search(kind: str, lower: Column) -> Column:
        found = _matches(text, kind, *FORMS[kind])
        hinted = [F.contains(lower, F.lit(hint)) for hint in HINTS.get(kind, ())]
        return F.when(functools.reduce(operator.or_, hinted), found).otherwise(F.array().cast(SPAN)) if hinted else found

    return let(F.lower(text), lambda lower: F.sort_array(F.concat(*[search(kind, lower) for kind in FORMS])))


def labelled_strings(docs: DataFrame, text: str = "text") -> DataFrame:
    """Strings to learn from, as ``value`` and ``random``: the secrets of known
    form, if they look random, and the longer ordinary names of all documents."""
    whole = F.coalesce(text, F.lit(""))
    pattern, group, _ = FORMS["assign"]

    def labelled(known: Column) -> Column:
        keys = F.transform(F.filter(known, lambda s: s["kind"] > 0), lambda s: F.substring(whole, s["start"] + 1, s["end"] - s["start"]))
        assigned = F.when(F.exists(known, lambda s: s["kind"] == 0), F.regexp_extract_all(whole, F.lit(pattern), F.lit(group))).otherwise(F.array().cast("array<string>"))
        names = F.filter(F.regexp_extract_all(whole, F.lit(IDENTIFIER), F.lit(0)), lambda x: ~x.rlike("[0-9]"))
        return F.concat(
            F.transform(F.concat(keys, F.filter(assigned, lambda x: x.rlike(DRAWN))), lambda x: F.struct(x.alias("value"), F.lit(True).alias("random"))),
            F.transform(names, lambda x: F.struct(x.alias("value"), F.lit(False).alias("random"))),
        )

    return docs.select(F.explode(let(known_secrets(whole), labelled)).alias("s")).select("s.*")


def learn_characters(samples: DataFrame) -> list[float]:
    """For each pair of ``CHARACTERS``, the logarithm of how much likelier the
    second follows the first in random strings than in ordinary names.

    ``samples`` have ``value`` and ``random``.  Only counts of pairs come to the
    driver, at most two for each.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, F.lit(2)))
    counted = samples.where("length(value) > 1").select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count()
    counts: dict[bool, dict[str, int]] = {True: {}, False: {}}
    for random, pair, n in counted.where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).collect():
        counts[random][pair] = n
    return compare_pairs(counts[True], counts[False])


def compare_pairs(random: dict[str, int], ordinary: dict[str, int]) -> list[float]:
    """The logarithms of ``learn_characters`` from counts of pairs.

    Random strings seen count as much as one more of ``ALPHABETS``, so many keys of
    one kind do not hide the others.  Ordinary names count in capitals too.  A
    small share of each character's pairs is left to those not seen.
    """
    ratios = []
    for a in CHARACTERS:
        seen = [random.get(a + b, 0) for b in CHARACTERS]
        drawn = [n / max(1000, sum(seen)) + sum(1 / len(x) for x in ALPHABETS if a in x and b in x) + 1e-3 for n, b in zip(seen, CHARACTERS, strict=True)]
        names = [ordinary.get(a + b, 0) for b in CHARACTERS]
        if not a.islower():
            lower = a.lower()
            names = [n + (0 if b.islower() else ordinary.get(lower + b.lower(), 0)) for n, b in zip(names, CHARACTERS, strict=True)]
        unseen = 0.5 + 5e-6 * sum(names)
        total = sum(names) + unseen * len(names)
        ratios += [math.log(x / sum(drawn)) - math.log((n + unseen) / total) for x, n in zip(drawn, names, strict=True)]
    return ratios


def randomness(value: Column, model: list[float]) -> Column:
    """The log-likelihood ratio of a string per pair of characters: above 0
    where it is likelier a random one than an ordinary name."""
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    place = lambda i: F.instr(F.lit(CHARACTERS), F.substring(value, i, F.lit(1))) - 1
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), lambda total, i: total + F.get(ratios, place(i) * len(CHARACTERS) + place(i + 1))
    )
    return total / (F.length(value) - 1)


def find_secrets(docs: DataFrame, model: list[float], text: str = "text", least: float | None = None, spans: str = "secrets") -> DataFrame:
    """Add ``spans``, the places (``start``, ``kind`` as a place in ``KINDS``,
    exclusive ``end``; in code points) of all secrets by start, then kind.

    Beside those of known form, these are the strings of 20 or more characters,
    apart from them, whose mean log-likelihood ratio is ``least`` or more (by default
    ``ONE_CASE`` or ``BOTH_CASES``).  Null and empty texts have none.
    """
    whole = F.coalesce(text, F.lit(""))
    cutoff = lambda x: F.lit(least) if least is not None else F.when(x.rlike("[a-z]") & x.rlike("[A-Z]"), BOTH_CASES).otherwise(ONE_CASE)
    likely = lambda s: let(F.substring(whole, s["start"] + 1, s["end"] - s["start"]), lambda x: randomness(x, model) >= cutoff(x))

    def with_random(known: Column) -> Column:
        apart = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        return F.sort_array(F.concat(known, F.filter(F.filter(_matches(whole, "random", CANDIDATE), apart), likely)))

    return docs.withColumn(spans, let(known_secrets(whole), with_random))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with each run of overlapping secrets replaced by ``mark``."""
    cleaned = F.aggregate(
        secrets,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when((s["start"] < a["at"]) & (a["at"] > 0), a["text"])
            .otherwise(F.concat(a["text"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mark)))
            .alias("text"),
        ),
        lambda a: F.concat(a["text"], F.substring(text, a["at"] + 1, F.length(text))),
    )
    return F.when(F.size(secrets) > 0, cleaned).otherwise(text)


def remove_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a mark in the place of every secret in ``text``, and
    ``n_chars`` counted anew; all rows stay."""
    found = find_secrets(docs.select("*", F.col("text").alias("_text")), learn_characters(labelled_strings(docs)), "_text", spans="_secrets")
    cleaned = found.withColumn("text", redact(F.col("_text"), F.col("_secrets")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def listed(secrets: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def scanned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, learn_characters(labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = listed(F.filter("secrets", lambda s: s["kind"] < len(FORMS)))
    return found.select("doc_id", *map(count, FORMS), F.sha2(base.cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
