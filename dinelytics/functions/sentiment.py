"""Lexicon-and-rule sentiment of reviews, as a Spark plan.

The scorer follows the published heuristics of rule-based valence scoring
(Hutto and Gilbert, ICWSM 2014): each word's lexicon valence is adjusted for
capitals, preceding degree words and negation, weighed around "but", summed,
emphasised by exclamation and question marks and normalised into [-1, 1].

It runs at token level with ordinary, code-generated expressions: each review
becomes one row per token carrying its three predecessors (zipped from shifted
arrays, so no window is needed), tokens meet the lexicon in an equi-join that
Spark broadcasts when the lexicon's size allows and shuffles otherwise, and
the token values are summed back per review.  All tokens of a review are
produced in the same task, so the sum is combined before any shuffle.

Tokens are the white-space separated pieces of the text with leading and
trailing punctuation removed; a piece made only of punctuation (an emoticon
such as ``:)``) is kept whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weights of the heuristics, as published with the method.
BOOST = 0.293  # a degree word before a sentiment word
CAPS_BOOST = 0.733  # a sentiment word in capitals within mixed-case text
NEGATION_SCALE = -0.74  # a negation among the three preceding words
BUT_BEFORE = 0.5  # words before "but"
BUT_AFTER = 1.5  # words after "but"
EXCLAMATION_STEP = 0.292  # per "!", up to four
QUESTION_STEP = 0.18  # per "?" when there are two or three
QUESTION_CAP = 0.96  # when there are more than three "?"
NORMALISER = 15.0  # s / sqrt(s*s + NORMALISER)
# Dampening of a degree word two and three words before the sentiment word.
DISTANCE_DAMPING = [1.0, 0.95, 0.9]

# Words that raise the intensity of the next sentiment word.
INCREASING = [
    "absolutely",
    "amazingly",
    "completely",
    "deeply",
    "especially",
    "extremely",
    "highly",
    "hugely",
    "incredibly",
    "most",
    "more",
    "particularly",
    "purely",
    "quite",
    "really",
    "so",
    "super",
    "too",
    "totally",
    "truly",
    "utterly",
    "very",
]
# Words that lower the intensity of the next sentiment word.
DECREASING = [
    "almost",
    "barely",
    "hardly",
    "kind",
    "kinda",
    "less",
    "little",
    "marginally",
    "occasionally",
    "partly",
    "scarcely",
    "slightly",
    "somewhat",
    "sort",
    "sorta",
]
# Words that invert the sentiment of what follows.
NEGATIONS = [
    "not",
    "no",
    "never",
    "none",
    "nothing",
    "nobody",
    "nowhere",
    "neither",
    "nor",
    "cannot",
    "without",
    "aint",
    "dont",
    "doesnt",
    "didnt",
    "isnt",
    "wasnt",
    "arent",
    "werent",
    "wont",
    "wouldnt",
    "cant",
    "couldnt",
    "shouldnt",
    "hasnt",
    "havent",
    "hadnt",
]

# Punctuation at the edge of a word (not a whole piece of punctuation): removed
# before splitting, so tokens need no per-token clean-up.
_EDGE_PUNCTUATION = r"(?U)(?=\p{Punct})(?:(?<!\S)\p{Punct}+(?=[^\s\p{Punct}])|(?<=[^\s\p{Punct}])\p{Punct}+(?!\S))"
# A piece with a capital and no lower-case letter, and a piece that is not so.
_CAPS_PIECE = r"(?U)(?:^|\s)[^\p{Ll}\s]*\p{Lu}[^\p{Ll}\s]*(?=\s|$)"
_PLAIN_PIECE = r"(?U)(?:^|\s)(?:\S*\p{Ll}\S*|[^\p{Lu}\s]+)(?=\s|$)"
_SPLIT = r"(?U)\s+"
_LOOKBACK = 3


def _sign(x: Column) -> Column:
    return F.when(x > 0, F.lit(1.0)).when(x < 0, F.lit(-1.0)).otherwise(F.lit(0.0))


def _is_caps(word: Column) -> Column:
    return (F.upper(word) == word) & (F.lower(word) != word)


def _shift(arr: Column, k: int) -> Column:
    """The array moved right by ``k`` places, padded with NULLs, same length."""
    padded = F.concat(F.array_repeat(F.lit(None).cast("string"), k), arr)
    return F.slice(padded, 1, F.size(arr))


def lexicon_table(lexicon: DataFrame) -> DataFrame:
    """Lexicon rows keyed by lower-case token (one valence per token)."""
    return lexicon.groupBy(F.lower("token").alias("_token")).agg(F.avg("valence").alias("_valence"))


def degree_words(lexicon: DataFrame) -> dict[str, float]:
    """Degree words and their step, leaving out any the lexicon itself scores
    (a scored word is a sentiment word, not an intensifier).  Only the few
    degree words are looked up, so this is a bounded collect."""
    words = INCREASING + DECREASING
    scored = {r[0] for r in lexicon.where(F.lower("token").isin(words)).select(F.lower("token")).distinct().collect()}
    steps = {w: BOOST for w in INCREASING}
    steps.update({w: -BOOST for w in DECREASING})
    return {w: v for w, v in steps.items() if w not in scored}


def _degree_step(word: Column, steps: dict[str, float]) -> Column:
    up = [w for w, v in steps.items() if v > 0]
    down = [w for w, v in steps.items() if v < 0]
    out = F.lit(None).cast("double")
    if up:
        out = F.when(word.isin(up), F.lit(BOOST)).otherwise(out)
    if down:
        out = F.when(word.isin(down), F.lit(-BOOST)).otherwise(out)
    return out


def _is_negation(word: Column) -> Column:
    return F.coalesce(word.isin(NEGATIONS) | word.endswith("n't"), F.lit(False))


def score_texts(reviews: DataFrame, lexicon: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Compound score of every review: ``keys`` plus ``compound``
    (``decimal(5,4)`` in [-1, 1], four decimals).

    ``keys`` must identify a review.  A review without any lexicon word
    scores 0.  ``lexicon`` has ``token`` and ``valence`` columns.
    """
    steps = degree_words(lexicon)
    t = F.col(text)
    tidy = F.regexp_replace(t, _EDGE_PUNCTUATION, "")
    bangs = F.least(F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit(""))), F.lit(4))
    questions = F.length(t) - F.length(F.replace(t, F.lit("?"), F.lit("")))
    emphasis = bangs * EXCLAMATION_STEP + (
        F.when(questions > 3, QUESTION_CAP).when(questions > 1, questions * QUESTION_STEP).otherwise(0.0)
    )
    prepared = reviews.select(
        *keys,
        F.split(tidy, _SPLIT).alias("_words"),
        F.split(F.lower(tidy), _SPLIT).alias("_lower"),
        (t.rlike(_CAPS_PIECE) & t.rlike(_PLAIN_PIECE)).alias("_mixed"),
        emphasis.alias("_emphasis"),
    ).withColumn("_but", F.array_position("_lower", "but"))
    shifted = {"w": F.col("_words"), "l": F.col("_lower")}
    for k in range(1, _LOOKBACK + 1):
        shifted[f"w{k}"] = _shift(F.col("_words"), k)
        shifted[f"l{k}"] = _shift(F.col("_lower"), k)
    zipped = F.arrays_zip(*[v.alias(n) for n, v in shifted.items()])
    tokens = prepared.select(*keys, "_mixed", "_emphasis", "_but", F.posexplode(zipped).alias("_i", "_t")).where(
        F.col("_t.w") != ""
    )
    looked_up = tokens.join(lexicon_table(lexicon), F.col("_t.l") == F.col("_token"), "left")

    word = F.col("_t.l")
    mixed = F.col("_mixed")
    base = F.when(_degree_step(word, steps).isNull(), F.col("_valence"))
    sign = _sign(base)
    caps = F.when(_is_caps(F.col("_t.w")) & mixed, sign * CAPS_BOOST).otherwise(0.0)
    degree = F.lit(0.0)
    negated = F.lit(False)
    for k, damping in enumerate(DISTANCE_DAMPING, start=1):
        step = _degree_step(F.col(f"_t.l{k}"), steps)
        step = step + F.when(_is_caps(F.col(f"_t.w{k}")) & mixed, _sign(step) * CAPS_BOOST).otherwise(0.0)
        degree = degree + F.coalesce(step, F.lit(0.0)) * damping
        negated = negated | _is_negation(F.col(f"_t.l{k}"))
    position = F.col("_i") + 1
    but = F.col("_but")
    weight = F.when(but == 0, 1.0).when(position < but, BUT_BEFORE).when(position > but, BUT_AFTER).otherwise(1.0)
    negation = F.when(negated, NEGATION_SCALE).otherwise(1.0)
    value = F.when(base.isNull(), F.lit(0.0)).otherwise((base + caps + sign * degree) * negation * weight)

    summed = looked_up.groupBy(*keys).agg(F.sum(value).alias("_sum"), F.max("_emphasis").alias("_emphasis"))
    total = F.col("_sum") + _sign(F.col("_sum")) * F.col("_emphasis")
    normalised = total / F.sqrt(total * total + F.lit(NORMALISER))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), normalised))
    return summed.select(*keys, F.round(bounded.cast("decimal(20,10)"), 4).cast("decimal(5,4)").alias("compound"))
