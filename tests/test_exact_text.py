"""Texts, times and restarts that must come through unchanged."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.functions.messages import encode_message, with_decoded_message
from churnlens.sources.delimited import read_field


@pytest.mark.parametrize("value, expected", [
    ('{"risk_level":1.50,"count":4.0,"timestamp":1e3}', (True, "1.50", 4, "1e3")),
    ('{"risk_level":"a","count":1,"count":2,"timestamp":"t"}', (True, "a", 2, "t")),
    ('{"risk_level":"a","count":"7\\n","timestamp":"t"}', (True, "a", 7, "t")),
    ('{"risk_level":true,"count":" +7 ","timestamp":false}', (True, "true", 7, "false")),
    ('{"risk_level":"a","count":"  ","timestamp":null}', (True, "a", 0, None)),
    ('{"risk_level":"a","count":"null","timestamp":-0.0} and more', (True, "a", 0, "-0.0")),
    ('{"risk_level":"a","count":"abc","count":3,"timestamp":"t"}', (False, None, None, None)),
    ('{"risk_level":"a","count":true,"timestamp":"t"}', (False, None, None, None)),
    ('{"risk_level":"a","count":"3.9","timestamp":"t"}', (False, None, None, None)),
    ('{"risk_level":"a","count":2147483648,"timestamp":"t"}', (False, None, None, None)),
    ('{"risk_level":"a","count":-3.9,"timestamp":"t"}', (True, "a", -3, "t")),
    ('{"risk_level":"a","count":1,"timestamp":"t",}', (False, None, None, None)),
    ('{"risk_level":"a","count":01,"timestamp":"t"}', (False, None, None, None)),
    ('{"risk_level":["a"],"count":1,"timestamp":"t"}', (False, None, None, None)),
    (r'{"risk\u005flevel":"\u0041\n\"","timestamp":"t"}', (True, 'A\n"', 0, "t")),
    ("{}", (True, None, 0, None)),
    (None, (False, None, None, None)),
    ('{"risk_level": "count", "count": 3, "timestamp": "x\\"count\\": 9"}', (True, "count", 3, 'x"count": 9')),
])
def test_decoded_text_is_as_written(spark, value, expected):
    df = with_decoded_message(spark.createDataFrame([(value,)], "value string"))
    assert tuple(df.select("message.*").first()) == expected


def test_message_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00.12' at UNION ALL SELECT TIMESTAMP_NTZ'2024-11-03 01:30:00'")
        found = [r[0][-26:-2] for r in times.select(encode_message(F.lit("x"), F.lit("1"), "at")).collect()]
        assert found == ["2024-03-10T02:30:00.120Z", "2024-11-03T01:30:00.000Z"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_numbers_with_trailing_characters_do_not_read(spark):
    rows = spark.createDataFrame([("3",), ("3.7",), ("3.",), ("3\r",), ("3\n",)], "x string")
    assert [r[0] for r in rows.select(read_field(F.col("x"), "bigint")).collect()] == [3, 3, None, None, None]
