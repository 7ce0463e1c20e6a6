"""Review-list parsing, cleaning and scoring."""

from __future__ import annotations

import ast

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dinelytics.functions import reviews as R
from dinelytics.functions.sentiment import score_texts


def _parse(spark, lists):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lists)], "id int, t string")
    out = df.select("id", F.posexplode(R.list_items("t")).alias("pos", "item")).select(
        "id", "pos", R.review_of_item("item").alias("text")
    )
    got = {}
    for r in out.where("text is not null").collect():
        got.setdefault(r.id, []).append((r.pos, r.text))
    return [sorted(got.get(i, [])) for i in range(len(lists))]


def _expected(s):
    try:
        v = ast.literal_eval(s)
    except (ValueError, SyntaxError):
        return []
    if not isinstance(v, list):
        return []
    return [(i, x[1]) for i, x in enumerate(v) if isinstance(x, tuple) and len(x) >= 2 and isinstance(x[1], str)]


def test_malformed_and_non_review_items(spark):
    lists = ["[]", "[(broken", "[('a',), 'b']", "[('a', 'b'), ('c', 5), 'x', (None, 'h'), ('e', 'f', 'g')]"]
    assert _parse(spark, lists) == [[], [], [], [(0, "b"), (3, "h"), (4, "f")]]


def test_sets_and_grouped_digits_keep_the_list(spark):
    lists = ["[({1, 2}, 'set'), ('a', 'next')]", "[(1_000, 'number'), (-2_0.5_0e1_0, 'more')]", "[(1__0, 'malformed')]", "[({1, 2, 'cut')]"]
    found = _parse(spark, lists)
    assert found == [_expected(s) for s in lists]
    assert [len(x) for x in found] == [2, 2, 0, 0]


def test_deep_lists_and_adjacent_literals_keep_their_reviews(spark):
    deep = "[(((('a', [{'b': (1, [2, [3, (4,)]])}]),),), 'first'), ('Rated 4.0', 'second', [[[[[[]]]]]]), (None, 'third')]"
    lists = [deep, deep[:-1], "[('Rated' ' 4.0', 'two ' \"parts\"\n  u'!'), 'x' 'y', ('a' 'b', 'c')]", "[" * 40 + "]" * 40, "[(1 'a', 'b')]"]
    found = _parse(spark, lists)
    assert found == [_expected(s) for s in lists]
    assert [len(x) for x in found] == [3, 0, 2, 0, 0]


def test_stars(spark):
    items = {"('Rated 4.0', 'x')": 4, "('Rated' ' 3.5', 'x')": 3.5, "('Rated 5.5', 'x')": None, "(None, 'Rated 4.0')": None,
             "('rated 4.0', 'x')": None, "('Rated 4.0 ', 'x')": None, "('Rated 1', 'x')": 1, "'Rated 4.0'": None, "('Rated 4.0\\n', 'x')": None}
    df = spark.createDataFrame([(i,) for i in items], "item string")
    assert {r.item: r.stars and float(r.stars) for r in df.select("item", R.stars_of_item("item").alias("stars")).collect()} == items


def test_escapes_decode(spark):
    lists = ["[('Rated 4.0', 'RATED\\n  It\\'s \"great\" \\\\ \\xe9 \\u00e9\\t')]", '[(None, "say \\"hi\\" \'x\'")]']
    assert _parse(spark, lists) == [_expected(s) for s in lists]


texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


nested = st.recursive(st.one_of(st.none(), texts, st.integers(-9, 9)), lambda x: st.one_of(st.tuples(x, x), st.lists(x, max_size=3)), max_leaves=12)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.tuples(nested, nested), max_size=4), min_size=8, max_size=8))
def test_parse_recovers_nested_lists(spark, lists):
    literals = [repr(items) for items in lists]
    assert _parse(spark, literals) == [_expected(s) for s in literals]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.tuples(st.one_of(st.none(), texts), texts), texts, st.tuples(texts)), max_size=6))
def test_parse_recovers_python_repr(spark, items):
    literal = repr(items)
    assert _parse(spark, [literal]) == [_expected(literal)]


def test_clean_review_text(spark):
    df = spark.createDataFrame([("RATED\n  good",), ("RATED\n  tasty",), (None,), ("  fine food  ",)], "t string")
    cleaned = [r[0] for r in df.select(R.clean_review_text("t")).collect()]
    assert cleaned == ["good", "tasty", None, "fine food"]
    keep = df.select(R.clean_review_text("t").alias("t")).where(R.is_scorable("t"))
    assert [r.t for r in keep.collect()] == ["tasty", "fine food"]


def test_heuristics_order_scores(spark):
    # Made-up two-word lexicon for the test.
    lexicon = spark.createDataFrame([("great", 3.0), ("bad", -2.5)], "token string, valence double")
    reviews = ["great food", "very great food", "GREAT food", "great food!", "not great food", "we had lunch"]
    df = spark.createDataFrame(list(enumerate(reviews)), "id int, text string")
    scores = {r.id: float(r.compound) for r in score_texts(df, lexicon, ["id"]).collect()}
    base = scores[0]
    assert scores[1] > base and scores[2] > base and scores[3] > base
    assert scores[4] < 0
    assert scores[5] == 0.0
    assert all(-1 <= v <= 1 for v in scores.values())
