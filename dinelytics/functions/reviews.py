"""Review lists stored as Python-literal text, parsed inside the JVM.

A review list looks like ``[('Rated 4.0', 'RATED\\n  Great food'), (None, "...")]``:
a list literal of tuples whose second item is the review.  It is not JSON
(quote styles mix, ``None`` appears, ``\\xNN`` escapes occur), so it is read in
three steps made only of regular expressions and ``from_json``:

1. **Validate** the whole literal.  Every string literal is replaced by ``S``
   and every other atom (``None``, ``True``, ``False``, numbers) by ``A``;
   white space is removed, and the remaining skeleton such as ``[(S,S),(A,S)]``
   must reduce to one value when the innermost containers are folded again and
   again.  A cut-off or malformed list therefore fails as a whole.
2. **Split** the list into its top-level items with ``regexp_extract_all``;
   each match is one item, so its index is the item's position.  An item counts
   as a review when it is a tuple whose second element is a string literal.
3. **Decode** that string literal: its escapes are rewritten into JSON escapes
   and the text is decoded by ``from_json`` (``\\n``, ``\\t``, ``\\'``,
   ``\\"``, ``\\\\``, ``\\xNN``, ``\\uNNNN``).

Every escape Python's ``repr`` writes is decoded, ``\\UXXXXXXXX`` included, and
adjacent literals count as one string.  Containers may nest to any depth: the
usual few levels have fixed patterns, deeper lists get longer ones made for
them.  String prefixes other than ``u`` are not accepted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StringType

# One Python string literal: optional u prefix, single or double quotes, with
# backslash escapes; raw line breaks are not allowed inside.
STRING_LITERAL = (
    r"""[uU]?(?:'(?:[^'\\\r\n]++|\\[\s\S])*+'|"(?:[^"\\\r\n]++|\\[\s\S])*+")"""
)
# Literals with nothing but white space between them are one string.
_STRING = STRING_LITERAL + r"(?:\s*+" + STRING_LITERAL + ")*+"
# Any other atom a literal list may hold.
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"
_NUMBER = rf"[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
_ATOM = r"(?:None|True|False|" + _NUMBER + r")"

# In a list known to be well-formed, only strings and brackets need telling
# apart to find a container's end.  The pattern for containers of some depth is
# so many times _OPEN, then _NOTHING, then as often _CLOSE.
_OPEN = r"[(\[{](?:" + STRING_LITERAL + r"""|[^'"()\[\]{}]++|"""
_NOTHING = "(?!)"
_CLOSE = r")*+[)\]}]"

# Skeleton folding: innermost tuple, list or dict of values becomes one value.
_SKELETON_VALUE = "[SAV]"
_FOLD = (
    r"\((?:{v}(?:,{v})*+,?)?\)|\[(?:{v}(?:,{v})*+,?)?\]|\{{(?:{v}:{v}(?:,{v}:{v})*+,?)?\}}|\{{{v}(?:,{v})*+,?\}}".format(v=_SKELETON_VALUE)
)
# Lists of reviews need two folds; a few have tuples inside their tuples.
_USUAL_DEPTH = 3

_JSON_OPTIONS = {"allowBackslashEscapingAnyCharacter": "true", "allowUnquotedControlChars": "true"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fold(skeleton: Column) -> Column:
    return F.regexp_replace(skeleton, _FOLD, "V")


def _folded(literal: Column) -> Column:
    """The skeleton of a literal, folded as often as lists usually need."""
    text = F.regexp_replace(literal, "[SAV]", "!")
    skeleton = F.regexp_replace(text, _STRING, "S")
    skeleton = F.regexp_replace(skeleton, r"(?<![A-Za-z0-9_.])" + _ATOM + r"(?![A-Za-z0-9_.])", "A")
    skeleton = F.regexp_replace(skeleton, r"\s+", "")
    for _ in range(_USUAL_DEPTH):
        skeleton = _fold(skeleton)
    return skeleton


def _brackets(text: Column) -> Column:
    """How many containers open in a text without strings."""
    return F.length(F.regexp_replace(text, r"[^(\[{]", ""))


def _is_one_value(folded: Column) -> Column:
    """Whether a skeleton with containers left reduces to one value; each fold
    closes one at least."""
    turns = F.sequence(F.lit(1), F.greatest(_brackets(folded), F.lit(1)))
    return F.aggregate(turns, folded, lambda left, _: _fold(left)) == "V"


def _is_list(literal: Column) -> Column:
    return literal.rlike(r"^\s*\[")


def is_wellformed_list(literal: Column | str) -> Column:
    """True when the text is one complete list literal (cut-off, unbalanced or
    otherwise malformed text gives false; NULL gives NULL)."""
    literal = _col(literal)
    folded = _folded(literal)
    return _is_list(literal) & F.when(folded == "V", True).otherwise(_is_one_value(folded))


def _value(depth: Column) -> Column:
    """The pattern of one value whose containers nest up to ``depth`` deep."""
    container = [F.repeat(F.lit(_OPEN), depth), F.lit(_NOTHING), F.repeat(F.lit(_CLOSE), depth)]
    return F.concat(F.lit("(?:"), *container, F.lit(rf"|{_STRING}|{_ATOM})"))


def list_items(literal: Column | str) -> Column:
    """The top-level items of a well-formed list literal, in order, as their
    literal text; an empty array for a malformed one."""
    literal = _col(literal)
    folded = _folded(literal)
    inner = F.regexp_extract(literal, r"(?s)^\s*\[(.*)\]\s*$", 1)
    items = lambda depth: F.regexp_extract_all(inner, _value(depth), F.lit(0))
    return (
        F.when(_is_list(literal) & (folded == "V"), items(F.lit(_USUAL_DEPTH)))
        .when(_is_list(literal) & _is_one_value(folded), items(_USUAL_DEPTH + _brackets(folded)))
        .otherwise(F.array().cast(ArrayType(StringType())))
    )


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def decode_string_literal(literal: Column | str) -> Column:
    """The value of a Python string (with its quotes), escapes decoded;
    adjacent literals are put together."""
    return _bound(_col(literal), lambda v: _bound(_plainly_decoded(v), lambda text: F.coalesce(text, _fully_decoded(v))))


def _plainly_decoded(literal: Column) -> Column:
    """The value of one string literal whose only escapes are line breaks and
    quotes, as nearly all are; NULL for any other text."""
    quote, body = F.left(literal, F.lit(1)), F.substring(literal, 2, F.length(literal) - 2)
    unescaped = F.replace(F.replace(body, F.lit("\\'"), F.lit("")), F.lit('\\"'), F.lit(""))
    text = F.replace(F.replace(F.replace(body, F.lit("\\n"), F.lit("\n")), F.lit("\\'"), F.lit("'")), F.lit('\\"'), F.lit('"'))
    usual = quote.isin("'", '"') & ~body.contains("\\\\") & ~F.contains(unescaped, quote)
    return F.when(usual, _bound(text, lambda t: F.when(~t.contains("\\"), t)))


def _fully_decoded(literal: Column) -> Column:
    parts = F.transform(F.regexp_extract_all(literal, F.lit(STRING_LITERAL), F.lit(0)), _decoded)
    return F.when(literal.rlike(f"^{STRING_LITERAL}$"), _decoded(literal)).otherwise(F.array_join(parts, ""))


def _decoded(literal: Column) -> Column:
    """The value of one string literal.  Escaped backslashes are taken out first so every remaining
    backslash starts an escape; ``\\xNN`` becomes ``\\u00NN``; a
    backslash-newline continuation is dropped; bare double quotes are escaped;
    the result is decoded as a JSON string."""
    lit = F.regexp_replace(literal, r"^[uU]", "")
    body = F.substring(lit, 2, F.length(lit) - 2)
    body = F.regexp_replace(body, r"\\\\", r"\\u005c")
    body = F.regexp_replace(body, r"\\\r?\n", "")
    body = F.regexp_replace(body, r"\\x", r"\\u00")
    body = F.when(body.contains("\\U"), _astral_escapes_to_utf16(body)).otherwise(body)
    body = F.regexp_replace(body, r'(?<!\\)"', r'\\"')
    decoded = F.from_json(F.concat(F.lit('["'), body, F.lit('"]')), ArrayType(StringType()), _JSON_OPTIONS)
    return F.get(decoded, 0)


def _astral_escapes_to_utf16(body: Column) -> Column:
    """Rewrite each ``\\UXXXXXXXX`` escape as the ``\\uXXXX`` escape(s) of its
    UTF-16 form (a surrogate pair above U+FFFF), which JSON can decode."""
    pieces = F.split(body, r"(?=\\U[0-9a-fA-F]{8})|(?<=\\U[0-9a-fA-F]{8})")

    def as_escape(v: Column) -> Column:
        return F.concat(F.lit("\\u"), F.lpad(F.hex(v), 4, "0"))

    def convert(p: Column) -> Column:
        cp = F.conv(F.substring(p, 3, 8), 16, 10).cast("long")
        high = F.lit(0xD800) + F.shiftright(cp - F.lit(0x10000), 10)
        low = F.lit(0xDC00) + ((cp - F.lit(0x10000)) % F.lit(1024))
        utf16 = F.when(cp > 0xFFFF, F.concat(as_escape(high), as_escape(low))).otherwise(as_escape(cp))
        return F.when(p.rlike(r"^\\U[0-9a-fA-F]{8}$"), utf16).otherwise(p)

    return F.array_join(F.transform(pieces, convert), "")


def _second_string(item: Column, depth: Column) -> Column:
    """The literal of a tuple's second element; NULL unless that is a string."""
    pattern = F.concat(F.lit(r"^\(\s*"), _value(depth), F.lit(rf"\s*,\s*({_STRING})\s*[,)]"))
    return F.get(F.regexp_extract_all(item, pattern, F.lit(1)), F.lit(0))


def review_of_item(item: Column | str) -> Column:
    """The review text of one top-level item: the decoded second element of a
    tuple whose second element is a string; NULL for any other item."""
    item = _col(item)
    depth = _brackets(F.regexp_replace(item, STRING_LITERAL, ""))
    deep = F.when(depth > _USUAL_DEPTH, _second_string(item, depth))
    found = _bound(_second_string(item, F.lit(_USUAL_DEPTH)), lambda usual: F.coalesce(usual, deep))
    return decode_string_literal(found)


def stars_of_item(item: Column | str) -> Column:
    """The number of stars of one top-level item: a tuple whose first element
    is exactly ``Rated`` and a number from 1 to 5; NULL for any other."""
    first = F.regexp_extract(_col(item), rf"^\(\s*({_STRING})\s*,", 1)
    number = F.regexp_extract(F.when(first != "", decode_string_literal(first)), r"^Rated ([0-9]+(?:\.[0-9]+)?)\z", 1)
    stars = number.try_cast(DecimalType(20, 10))
    return F.when(stars.between(1, 5), stars)


def clean_review_text(text: Column | str) -> Column:
    """Strip a leading ``RATED`` (capitals only) with the white space after it,
    then leading and trailing white space (Unicode white space and line breaks
    included)."""
    t = F.regexp_replace(_col(text), r"(?U)^RATED[\s\x1c-\x1f]*", "")
    return F.regexp_replace(t, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def is_scorable(text: Column | str, min_chars: int = 5) -> Column:
    """True when a cleaned review has at least ``min_chars`` characters."""
    return F.length(_col(text)) >= min_chars
