"""Cleaning and derivation of listing columns.

Every function maps ``Column -> Column`` with built-in expressions, so a whole
cleaning projection compiles into one whole-stage-codegen span next to the scan.

"Trim" throughout means removing leading and trailing ASCII spaces (U+0020)
only, which is exactly what Spark's ``trim``/``rtrim`` do; tabs and other white
space are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Column widths of the cleaned layers, in characters.
NAME_WIDTH = 300
ADDRESS_WIDTH = 500
LOCATION_WIDTH = 200
CITY_WIDTH = 100
LISTING_TYPE_WIDTH = 100
RESTAURANT_TYPE_WIDTH = 200
CUISINES_WIDTH = 500
PRIMARY_CUISINE_WIDTH = 100
DISH_LIKED_WIDTH = 1000
SEGMENT_WIDTH = 50

# An integer, optionally signed: the only cost text that reads as a number.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A plain decimal number, optionally signed; exponents and words are rejected.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cut(c: Column | str, width: int) -> Column:
    """First ``width`` characters of a string; NULL stays NULL."""
    return F.substring(_col(c), 1, width)


def trim_and_cap(c: Column | str, width: int, trim: bool = True) -> Column:
    """Trim spaces, then cut to ``width`` characters.  With ``trim=False`` only
    cut, as the review and segment outputs do."""
    c = _col(c)
    return cut(F.trim(c) if trim else c, width)


def yes_no_flag(c: Column | str) -> Column:
    """1 when the value, trimmed and lower-cased, is ``yes``; otherwise 0,
    NULL included."""
    return F.when(F.lower(F.trim(_col(c))) == "yes", F.lit(1)).otherwise(F.lit(0))


def parse_rating(c: Column | str) -> Column:
    """Read a rating such as ``4.1/5`` or ``4.1 /5`` as ``decimal(3,1)``.

    ``/5`` is removed and spaces around the number ignored; the value is rounded
    half up to one decimal (``4.15`` gives 4.2).  ``NEW``, ``-``, NULL, any other
    text and values too wide for ``decimal(3,1)`` give NULL, never 0.  There is
    no range check.
    """
    text = F.trim(F.replace(_col(c), F.lit("/5"), F.lit("")))
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(DecimalType(3, 1)))


def parse_cost(c: Column | str) -> Column:
    """Read a cost for two such as ``1,200`` as an ``int``.

    The text is trimmed and every comma removed; anything that is not then a
    plain integer (``12.5``, empty, ``n/a``) or overflows gives NULL.
    """
    text = F.replace(F.trim(_col(c)), F.lit(","), F.lit(""))
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def primary_cuisine(c: Column | str) -> Column:
    """Text before the first comma (the whole value when there is none),
    trimmed and cut to 100 characters.  A leading comma gives ``''``; NULL
    stays NULL."""
    return trim_and_cap(F.substring_index(_col(c), ",", 1), PRIMARY_CUISINE_WIDTH)


def price_tier(cost: Column | str) -> Column:
    """Price band of a cost for two: NULL ``Unknown``, under 300 ``Budget``,
    under 700 ``Mid``, under 1500 ``Premium``, else ``Luxury``."""
    cost = _col(cost)
    return (
        F.when(cost.isNull(), "Unknown")
        .when(cost < 300, "Budget")
        .when(cost < 700, "Mid")
        .when(cost < 1500, "Premium")
        .otherwise("Luxury")
    )


def rating_segment(rating: Column | str) -> Column:
    """Rating band: NULL ``Unrated``, from 4.5 ``Excellent``, from 4.0
    ``Very Good``, from 3.5 ``Good``, from 3.0 ``Average``, else ``Poor``."""
    r = _col(rating)
    return (
        F.when(r.isNull(), "Unrated")
        .when(r >= 4.5, "Excellent")
        .when(r >= 4.0, "Very Good")
        .when(r >= 3.5, "Good")
        .when(r >= 3.0, "Average")
        .otherwise("Poor")
    )


def is_named(name: Column | str) -> Column:
    """True when a name is neither NULL nor blank (only spaces)."""
    return F.coalesce(F.trim(_col(name)) != "", F.lit(False))


def match_key(c: Column | str) -> Column:
    """Case-folded comparison key: lower-cased, trailing spaces ignored.

    Leading spaces still count, and NULL stays NULL (so NULL keys group
    together but never satisfy an equi-join)."""
    return F.lower(F.rtrim(_col(c)))
