"""JSON risk messages: ``{"risk_level":TEXT,"count":INT,"timestamp":TEXT}``.

Decoding follows the speed layer's object mapper:

* one JSON object, leading white space allowed, anything after its closing
  brace ignored;
* keys only among ``risk_level``, ``count`` and ``timestamp``;
* ``risk_level`` / ``timestamp``: a string (escapes decoded), a number or
  boolean (its text) or null;
* ``count``: a 32-bit integer, a number with a fraction (truncated toward
  zero), a string holding an optionally signed decimal integer, or null,
  blank text, ``"null"`` or absent, which read as 0; white space around a
  string's text is ignored;
* of a repeated key every value must be valid, and the last one counts;
* anything else (nested objects or arrays, out-of-range counts, a count of
  ``true``, ``"abc"`` or ``"3.9"``, invalid JSON) fails.

An object without nested values is a regular text, so patterns check it and
cut it into its members, and everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The only keys a risk message may carry.
MESSAGE_KEYS = ("risk_level", "count", "timestamp")

# JSON values that hold no others.  Possessive runs keep the matcher linear.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_SCALAR = _STRING + r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null"
_SPACE = r"[ \t\n\r]*+"
_MEMBER = f"({_STRING}){_SPACE}:{_SPACE}({_SCALAR})"
_FLAT_MEMBER = f"{_STRING}{_SPACE}:{_SPACE}(?:{_SCALAR})"
# The object at the start of the text, if all its values are such.
_OBJECT = f"^{_SPACE}(\\{{{_SPACE}(?:{_FLAT_MEMBER}(?:{_SPACE},{_SPACE}{_FLAT_MEMBER})*+)?+{_SPACE}\\}})"

_INT_MIN, _INT_MAX = -2147483648, 2147483647


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _json_text(raw: Column) -> Column:
    """A scalar's text: a string's with its escapes decoded, NULL for null, else as written."""
    plain = F.substring(raw, F.lit(2), F.length(raw) - 2)
    decoded = F.when(raw.contains("\\"), F.try_variant_get(F.try_parse_json(raw), "$", "string")).otherwise(plain)
    return F.when(raw.startswith('"'), decoded).when(raw != "null", raw)


def _json_count(raw: Column) -> Column:
    """A scalar as a count; NULL if it is none."""
    text = F.regexp_replace(_json_text(raw), r"^[\t-\r ]+|[\t-\r ]+\z", "")
    number = raw.try_cast("double")
    in_range = (number >= F.lit(float(_INT_MIN))) & (number <= F.lit(float(_INT_MAX)))
    return (F.when((raw == "null") | (raw.startswith('"') & text.isin("", "null")), F.lit(0))
            .when(raw.startswith('"') | raw.rlike(r"^-?[0-9]+\z"), F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int")))
            .when(in_range, number.cast("int")))


# The exact shape the submit form writes: string level and timestamp with no
# escapes or control characters, and a count of at most nine digits without
# leading zeros (always a valid JSON number and a 32-bit integer).
_CANONICAL = (r'^\{"risk_level":"([^"\\\x00-\x1f]*+)","count":(-?(?:0|[1-9][0-9]{0,8})),'
              r'"timestamp":"([^"\\\x00-\x1f]*+)"\}$')


def with_decoded_message(df: DataFrame, value: str = "value", out: str = "message") -> DataFrame:
    """Add a struct column ``out`` = (parsed, risk_level, count, timestamp).

    The three fields are NULL when the message does not parse.  Messages in
    the exact shape the form writes are recognised by one anchored pattern
    and cut apart with substring searches.  Any other text is checked as a
    whole and then read member by member.
    """
    text = _col(value)
    canonical = F.coalesce(text.rlike(_CANONICAL), F.lit(False))
    obj = F.when(~F.col("__canon"), F.nullif(F.regexp_extract(text, _OBJECT, 1), F.lit("")))
    values = F.regexp_extract_all("__obj", F.lit(_MEMBER), F.lit(2))
    members = F.transform(F.regexp_extract_all("__obj", F.lit(_MEMBER), F.lit(1)),
                          lambda key, k: F.struct(_json_text(key).alias("key"), F.get(values, k).alias("raw")))
    staged = df.withColumn("__canon", canonical).withColumn("__obj", obj).withColumn("__members", members)

    def valid(member: Column) -> Column:
        return member.key.isin(*MESSAGE_KEYS) & ((member.key != "count") | _json_count(member.raw).isNotNull())

    def last(key: str) -> Column:
        return F.try_element_at(F.filter("__members", lambda member: member.key == key), F.lit(-1)).raw

    decided = staged.withColumn("__parsed", F.coalesce(F.forall("__members", valid), F.lit(False)))
    p, c = F.col("__parsed"), F.col("__canon")
    # Canonical fields hold no quote, so each inner delimiter occurs once
    # and plain substring searches cut the fields out.
    head = F.substring_index(text, '","count":', 1)
    rest = F.substring_index(text, '","count":', -1)
    tail = F.substring_index(rest, ',"timestamp":"', -1)
    decoded = F.struct(
        (c | p).alias("parsed"),
        F.when(c, F.substring(head, 16, 1 << 30)).when(p, _json_text(last("risk_level"))).alias("risk_level"),
        F.when(c, F.substring_index(rest, ',"timestamp":"', 1).cast("int"))
        .when(p, F.coalesce(_json_count(last("count")), F.lit(0))).alias("count"),
        F.when(c, F.substring_index(tail, '"}', 1)).when(p, _json_text(last("timestamp"))).alias("timestamp"))
    return decided.withColumn(out, decoded).drop("__canon", "__obj", "__members", "__parsed")


# JSON string escapes for the characters below U+0020 that have a short form.
_SHORT_ESCAPES = {"\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def json_string(text) -> Column:
    """``text`` as a JSON string literal, as ``JSON.stringify`` writes it:
    only ``"``, ``\\`` and characters below U+0020 are escaped (short forms
    where they exist, else lower-case ``\\u00xx``); all else is literal."""
    c = _col(text)
    esc = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    controls = esc
    for code in range(0x20):
        ch = chr(code)
        rep = _SHORT_ESCAPES.get(ch, "\\u%04x" % code)
        controls = F.replace(controls, F.lit(ch), F.lit(rep))
    body = F.when(c.rlike(r"[\x00-\x1f]"), controls).otherwise(esc)
    return F.concat(F.lit('"'), body, F.lit('"'))


def _utc_millis(at: Column) -> Column:
    """The timestamp's own wall-clock text in ISO form with milliseconds."""
    text = at.cast("timestamp_ntz").cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."),
                    F.rpad(F.substring(text, 21, 3), 3, "0"), F.lit("Z"))


def encode_message(risk_level, count, at) -> Column:
    """The JSON message the submit form publishes.

    ``count`` is an integer column or integer text (NULL writes ``null``,
    as NaN does in ``JSON.stringify``); ``at`` a timestamp written as UTC
    milliseconds.
    """
    count_text = F.coalesce(_col(count).cast("string"), F.lit("null"))
    return F.concat(F.lit('{"risk_level":'), json_string(risk_level),
                    F.lit(',"count":'), count_text,
                    F.lit(',"timestamp":"'), _utc_millis(_col(at)),
                    F.lit('"}'))
