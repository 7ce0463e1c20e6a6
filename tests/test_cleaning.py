"""Column cleaning: each rule at its edges."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from dinelytics.functions import cleaning as C


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_yes_no_flag(spark):
    assert _one(spark, ["Yes", " YES ", "No", "y", None], C.yes_no_flag) == [1, 1, 0, 0, 0]


def test_parse_rating(spark):
    got = _one(spark, ["4.1/5", "4.1 /5", "4.15/5", "NEW", "-", "100", None, " 3.0/5 ", "abc"], C.parse_rating)
    assert got == [Decimal("4.1"), Decimal("4.1"), Decimal("4.2"), None, None, None, None, Decimal("3.0"), None]


def test_parse_cost(spark):
    got = _one(spark, ["1,100", " 300 ", "12.5", "", "n/a", None, "99999999999"], C.parse_cost)
    assert got == [1100, 300, None, None, None, None, None]


def test_primary_cuisine(spark):
    got = _one(spark, ["Thai, Cafe", "Thai", ", Cafe", None, "  Pad Thai  ,x"], C.primary_cuisine)
    assert got == ["Thai", "Thai", "", None, "Pad Thai"]


def test_price_tier(spark):
    got = _one(spark, [299, 300, 699, 700, 1499, 1500, None], C.price_tier, "int")
    assert got == ["Budget", "Mid", "Mid", "Premium", "Premium", "Luxury", "Unknown"]


def test_rating_segment(spark):
    values = [Decimal(x) if x else None for x in ["2.9", "3.0", "3.5", "4.0", "4.5", None]]
    got = _one(spark, values, C.rating_segment, "decimal(3,1)")
    assert got == ["Poor", "Average", "Good", "Very Good", "Excellent", "Unrated"]


def test_trim_only_removes_spaces(spark):
    assert _one(spark, ["\t a \t", "  b  "], lambda c: C.trim_and_cap(c, 10)) == ["\t a \t", "b"]
