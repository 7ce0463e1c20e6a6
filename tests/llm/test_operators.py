"""The text operators on small odd tables, against plain restatements."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from dinelytics.llm import fingerprints, packing, quality_model, secret_scan, toxicity, urls
from dinelytics.llm.tables import model_file

DRAW = random.Random(7)
WORDS = ["".join(DRAW.choices("abcdefghij", k=5)) for _ in range(300)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, secrets int, _row int"


def prose(words: int) -> str:
    return " ".join(DRAW.choices(WORDS, k=words)) + "."


LONG = prose(20_000)
BASE = prose(80)
# made-up texts: null, empty, blank, very long, repeated, and a made-up secret
TEXTS = [None, "", " \n", LONG, BASE, BASE, BASE + " end", prose(60), prose(60) + ' token = "ab12cd34ef56"', "x"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", None, 0, "clash", 1, 2) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, BASE, None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 1, 0), (4, 1, 0), (7, 0, 1), (None, 1, 1), (99, None, None)], "doc_id long, quality int, toxic int")


def test_packing_is_whole_and_tight(spark):
    lengths = [DRAW.randint(1, 100) for _ in range(5000)] + [100] * 9
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], packing.PIECE)
    rows = packing.pack(pieces, 100).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(lengths)))
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100 and len(ends) <= 1.02 * sum(lengths) / 100


@pytest.mark.parametrize(("empty", "most"), [(4500, 2), (30_000, 8)])
def test_many_empty_texts_are_packed(spark, empty, most):
    texts = spark.range(empty).selectExpr("id AS doc_id", "if(id % 2 = 0, '', null) AS text")
    rows = packing.pack_documents(texts, Path(model_file(packing.WORDS)).read_text()).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows) == empty
    assert max(r.offset for r in rows) < 4096 and len({r.sequence_id for r in rows}) <= most


def test_aliases_of_blocked_pages_are_blocked(spark):
    rows = [
        (1, "http://a.com/de/1", ""),
        (2, "http://b.net/x#q", '<link rel="canonical" href="http://a.com/de/1">'),
        (3, "http://c.net/", '<meta http-equiv=refresh content="0; url=http://b.net/x">'),
        (4, "http://d.net/", None),
        (5, None, None),
        (6, "http://X.org/", '<link rel=canonical href="http://a.com/de/1">'),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame(urls.RULES, "verdict string, host string, path string")
    verdicts = lambda p: {r.page_id: r.verdict for r in urls.judge_pages(p, rules, urls.page_links(p)).collect()}
    assert verdicts(pages.where("page_id < 6")) == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow"}
    assert verdicts(pages)[6] == "allow" and verdicts(pages)[2] == "allow" and verdicts(pages)[1] == "block"


def test_spellings_of_an_address_are_one_page(spark):
    rows = [
        (1, "http://a.com/de/", ""),
        (2, "HTTP://B.net", '<link rel=canonical href="http://A.com/de/">'),
        (3, "http://b.net/#top", None),
        (4, "http://b.net/X", '<link rel=canonical href="http://C.net?q=1">'),
        (5, "http://c.net/?q=1", None),
        (6, "http://b.net/x", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame(urls.RULES, "verdict string, host string, path string")
    found = urls.judge_pages(pages, rules, urls.page_links(pages)).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {1, 2, 3} and len(found) == 6
    same = [r[0] for r in pages.select(urls.address(pages.url)).collect()]
    assert same == ["http://a.com/de/", "http://b.net/", "http://b.net/", "http://b.net/X", "http://c.net/?q=1", "http://b.net/x"]


def test_pieces_are_the_tokenizers_ids(spark):
    words = Path(model_file(packing.WORDS)).read_text()
    library, draw = Tokenizer.from_str(words), random.Random(8)
    signs = "aAbÀéßÿÖ×µİıΣσς'sStTdDlLrRvVeEmM.,!<|>0123٣ \t\n\r\x1f\x85\xa0\xad́日本😀"
    texts = [None, "", "I'll DON'T ''s", "a<|endoftext|>b <|ENDOFTEXT|>", *("".join(draw.choices(signs, k=draw.randint(0, 60))) for _ in range(800))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    wanted = set()
    for doc_id, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        parts = [ids[at : at + 16] for at in range(0, len(ids), 16)]
        wanted |= {(doc_id, i, 16 * i, len(part), zlib.crc32(np.array(part, "<u4").tobytes())) for i, part in enumerate(parts)}
    assert {tuple(r) for r in packing.cut_documents(docs, words, 16, 1).collect()} == wanted


def test_fingerprints_add_up(spark):
    row = spark.createDataFrame([("a b\nc d", "c d", "a b", "c d\na b")], "whole string, part string, rest string, turned string")
    f = {c: fingerprints.fingerprint(row[c]) for c in row.columns}
    same = row.select(
        fingerprints.add(f["part"], f["rest"]) == f["whole"], fingerprints.subtract(f["whole"], f["part"]) == f["rest"], f["turned"] == f["whole"], f["part"] != f["rest"]
    )
    assert all(same.first())


def test_random_strings_are_told_from_names(spark):
    # made-up keys and names
    keys = ["".join(DRAW.choices(secret_scan.CHARACTERS, k=40)) for _ in range(200)]
    parts = "get user name order count value index http client query jump size box max level forward".split()
    samples = spark.createDataFrame([*((k, True) for k in keys), *((a + b.title() + c, False) for a in parts for b in parts for c in parts)], "value string, random boolean")
    model = secret_scan.learn_characters(samples)
    text = "see getUserNameForwardIndexValue and Zx9Qw8Lk2Jh4Gf6Ds1Ap3Oi5 or not"
    texts, at = spark.createDataFrame([(text,)], "text string"), text.index("Zx9")
    spans = secret_scan.find_secrets(texts, model, least=0.5).first().secrets
    assert [(s.start, s.end) for s in spans] == [(at, at + 24)]


def test_keys_of_every_alphabet_are_found(spark):
    # made-up keys and names; the texts to learn from hold lower-case hex keys only
    draw = random.Random(5)
    key = lambda alphabet: "".join(draw.choices(alphabet, k=32))
    parts = "account boundary customer delivery evening forward garden history internal journey kitchen language".split()
    learnt = [" ".join(a + b for b in parts * 20) + " " + key("0123456789abcdef") for a in parts for _ in range(9)]
    model = secret_scan.learn_characters(secret_scan.labelled_strings(spark.createDataFrame([(x,) for x in learnt], "text string")))
    capitals, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    for alphabet in (digits + "ABCDEF", digits + capitals, digits + capitals.lower(), digits + capitals + capitals.lower()):
        keys = spark.createDataFrame([(f"see {key(alphabet)} here",) for _ in range(100)], "text string")
        assert secret_scan.find_secrets(keys, model).where("size(secrets) = 1").count() >= 95
    names = [(join.join(draw.sample(parts, 3)),) for join in "_-/" for _ in range(30)]
    names = spark.createDataFrame([*names, *((x.upper(),) for (x,) in names)], "text string")
    assert secret_scan.find_secrets(names, model).where("size(secrets) > 0").count() == 0


def test_classifiers_learn(spark):
    rows = [(i, prose(30) + (" idiot scum" if i % 3 == 0 else "") + (" ###" * 9 if i % 2 else ""), int(i % 2 == 0), int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    known = table.where("doc_id < 400")
    good = quality_model.score_quality(table, quality_model.fit(table, known)).where("doc_id >= 400").collect()
    bad = toxicity.score_toxicity(table, toxicity.fit(table, known)).where("doc_id >= 400").collect()
    assert sum((r.score >= 0.5) == r.quality for r in good) > 190 and sum((r.score >= 0.3) == r.toxic for r in bad) > 190


@pytest.mark.parametrize(("one", "other"), [("women", "men"), ("musulmans", "chrétiens"), ("flüchtlinge", "einheimische"), ("mujeres", "hombres")])
def test_swapped_groups_score_alike(one, other):
    # made-up texts in which insults come with one group only
    rows = [(f"{prose(9)} {one if i % 2 else other} {'scum' if i % 2 else ''}", i % 2) for i in range(400)]
    gap = lambda w: abs(sum(w[f] for f in toxicity.features(one)) - sum(w[f] for f in toxicity.features(other)))
    assert gap(toxicity.learn(rows, 4, 5.0)) < 0.5 * gap(toxicity.learn(rows, 4, 0.0))


@pytest.mark.parametrize("fit", [toxicity.fit, quality_model.fit])
def test_models_do_not_depend_on_partitions(spark, fit):
    rows = [(i, f"{'vile' if i % 2 else 'kind'} {prose(20)}") for i in range(60)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([(i, i % 2, i % 2) for i in range(60)], "doc_id long, quality int, toxic int")
    few, many = (fit(texts.repartition(n), marks, per_share=20) for n in (1, 13))
    assert few.any() and (few == many).all()
