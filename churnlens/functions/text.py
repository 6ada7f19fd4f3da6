"""Text rules of the web layer, as Spark expressions.

The serving code trims with the JavaScript notion of white space and reads
counts with ``parseInt``; these builders reproduce both on whole columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript white space: ASCII space and controls \t \n \v \f \r, every
# Unicode separator (space, line, paragraph) and the byte-order mark U+FEFF.
JS_SPACE = r"[\s\p{Z}\x{FEFF}]"
# Space separators only (no line or paragraph separators), plus U+FEFF.
SPACE_ONLY = r"[\s\p{Zs}\x{FEFF}]"

# The recommendation sentence: prefix, genres, middle, devices.
RECOMMENDATION_PREFIX = "We recommend more "
RECOMMENDATION_MIDDLE = " content on your "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recommendation_text(genres, devices) -> Column:
    """``We recommend more <genres> content on your <devices>``.

    ``concat`` returns NULL when either input is NULL, which is the rule:
    no sentence without both parts.  Texts are used untrimmed.
    """
    return F.concat(F.lit(RECOMMENDATION_PREFIX), _col(genres),
                    F.lit(RECOMMENDATION_MIDDLE), _col(devices))


def leading_integer(text, cast: str = "bigint") -> Column:
    """``parseInt(text, 10)`` as a column: leading white space, an optional
    sign, then the longest run of ASCII digits.  NULL when there are no
    digits (``parseInt`` gives NaN).  ``'12abc'`` is 12, ``'3.9'`` 3,
    ``'1e3'`` 1, ``' 42'`` 42, ``'-0'`` 0."""
    digits = F.regexp_extract(_col(text), "^" + JS_SPACE + r"*([+-]?[0-9]+)", 1)
    return digits.try_cast(cast)


def starts_with_integer(text) -> Column:
    """True when ``leading_integer`` finds digits."""
    return _col(text).rlike("^" + JS_SPACE + r"*[+-]?[0-9]")


def strip_spaces(text) -> Column:
    """Remove leading and trailing JavaScript white space (``String.trim``)."""
    return F.regexp_replace(_col(text), "^" + JS_SPACE + "+|" + JS_SPACE + r"+\z", "")


def is_blank(text) -> Column:
    """NULL or the empty string: what a form handler treats as missing."""
    c = _col(text)
    return c.isNull() | (c == F.lit(""))
