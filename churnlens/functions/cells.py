"""Codecs for profile-store cells.

Cells hold UTF-8 text bytes.  The serving layer decodes them leniently
(invalid sequences become U+FFFD) and trims JavaScript white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.text import SPACE_ONLY, strip_spaces


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_cell(value) -> Column:
    """Text cell bytes for any column: integers as unpadded decimal text,
    strings unchanged, NULL stays NULL (a NULL field writes no cell)."""
    return F.encode(_col(value).cast("string"), "UTF-8")


def decode_cell(value) -> Column:
    """Cell bytes to served text: lenient UTF-8 decode, then trim."""
    return strip_spaces(F.make_valid_utf8(_col(value).cast("string")))


def is_valid_text(value) -> Column:
    """True when the cell bytes are valid UTF-8."""
    return F.is_valid_utf8(_col(value).cast("string"))


def is_padded(text) -> Column:
    """True when text starts or ends with a space character."""
    return _col(text).rlike("^" + SPACE_ONLY + "|" + SPACE_ONLY + "$")
