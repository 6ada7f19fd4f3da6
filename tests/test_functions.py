import datetime as dt

from pyspark.sql import functions as F

from churnlens.functions.cells import decode_cell, is_padded
from churnlens.functions.messages import encode_message, with_decoded_message
from churnlens.functions.text import leading_integer, recommendation_text, starts_with_integer, strip_spaces
from churnlens.functions.tiers import days_to_expiry, risk_tier, tier_predicate


def test_tiers_on_boundaries(spark):
    as_of = dt.date(2024, 1, 1)
    rows = [(dt.date(2023, 12, 31), -1, "High Risk"), (dt.date(2024, 1, 1), 0, "High Risk"),
            (dt.date(2024, 1, 31), 30, "High Risk"), (dt.date(2024, 2, 1), 31, "Medium Risk"),
            (dt.date(2024, 3, 31), 90, "Medium Risk"), (dt.date(2024, 4, 1), 91, "Low Risk"),
            (None, None, "Low Risk")]
    df = spark.createDataFrame([(r[0],) for r in rows], "end date")
    got = df.select(days_to_expiry("end", as_of).alias("d"),
                    risk_tier(days_to_expiry("end", as_of)).alias("t"),
                    *[tier_predicate("end", t, as_of).alias(t) for t in ("High Risk", "Medium Risk", "Low Risk")]).collect()
    for (end, days, tier), r in zip(rows, got):
        assert r.d == days and r.t == tier
        # The date-bound form of the tier test agrees with the label.
        assert [r["High Risk"], r["Medium Risk"], r["Low Risk"]].count(True) == 1
        assert r[tier] is True


def test_leading_integer_follows_parse_int(spark):
    cases = {"12abc": 12, "3.9": 3, "1e3": 1, "007": 7, " 42": 42, "+7": 7, "-4": -4, "-0": 0,
             "abc": None, "": None, None: None, "98765432101": 98765432101, " ﻿ 5": 5,
             "+-5": None, "-x": None, "   ": None, "\t\n12": 12}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.n for r in df.select("t", leading_integer("t").alias("n")).collect()}
    assert got == cases
    flags = {r.t: r.s for r in df.select("t", starts_with_integer("t").alias("s")).collect()}
    assert flags["abc"] is False and flags[" 42"] is True and flags["-x"] is False


def test_recommendation_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Drama", "TV "), (None, "TV"), ("", "Phone"), ("Drama", None)], "g string, d string")
    got = [r.s for r in df.select(recommendation_text("g", "d").alias("s")).collect()]
    assert got == ["We recommend more Drama content on your TV ", None,
                   "We recommend more  content on your Phone", None]


def test_strip_and_decode_cells(spark):
    df = spark.createDataFrame([(bytearray(b" \xc2\xa0Tablet\t"),), (bytearray(b"ab\xffc"),), (bytearray(b""),)], "v binary")
    got = [r.s for r in df.select(decode_cell("v").alias("s")).collect()]
    assert got == ["Tablet", "ab�c", ""]
    pad = spark.createDataFrame([(" x",), ("x ",), ("x",), ("a b",)], "t string")
    assert [r.p for r in pad.select(is_padded("t").alias("p")).collect()] == [True, True, False, False]
    assert spark.range(1).select(strip_spaces(F.lit("  x ﻿")).alias("s")).first().s == "x"


def test_decode_messages_lenient_but_strict(spark):
    # Made-up payloads, many deliberately malformed.
    cases = [
        ('{"risk_level":"High Risk","count":5,"timestamp":"2024-01-02T00:00:00.000Z"}', (True, "High Risk", 5, "2024-01-02T00:00:00.000Z")),
        ('{"risk_level":"High Risk","count":9}', (True, "High Risk", 9, None)),
        ('{"risk_level":"High Risk","count":9,"timestamp":"t","extra":1}', (False, None, None, None)),
        ("not json", (False, None, None, None)),
        ('{"risk_level":"Medium Risk","count":"7","timestamp":"t"}', (True, "Medium Risk", 7, "t")),
        ('{"risk_level":"Medium Risk","count":null,"timestamp":"t"}', (True, "Medium Risk", 0, "t")),
        ('{"risk_level":"x","count":"","timestamp":"t"}', (True, "x", 0, "t")),
        ('{"risk_level":"x","count":3.9,"timestamp":"t"}', (True, "x", 3, "t")),
        ('{"risk_level":"x","count":-3.9,"timestamp":"t"}', (True, "x", -3, "t")),
        ('{"risk_level":"x","count":"3.9","timestamp":"t"}', (False, None, None, None)),
        ('{"risk_level":"x","count":"abc","timestamp":"t"}', (False, None, None, None)),
        ('{"risk_level":"x","count":true,"timestamp":"t"}', (False, None, None, None)),
        ('{"risk_level":"x","count":4294967296,"timestamp":"t"}', (False, None, None, None)),
        ('{"risk_level":{"n":"x"},"count":1,"timestamp":"t"}', (False, None, None, None)),
        ('{"risk_level":4,"count":1,"timestamp":"t"}', (True, "4", 1, "t")),
        ('{"risk_level":"High\\u0020Risk","count":1,"timestamp":"t"} trailing', (True, "High Risk", 1, "t")),
        ('{ "timestamp" : "t", "count" : 2, "risk_level" : "Low Risk" }', (True, "Low Risk", 2, "t")),
        ("[]", (False, None, None, None)), ("null", (False, None, None, None)),
        ("", (False, None, None, None)), (None, (False, None, None, None)),
        ('{"risk_level":"x","count":1,"timestamp":"t"', (False, None, None, None)),
    ]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, value string")
    got = {r.i: tuple(r.m) for r in with_decoded_message(df, "value", "m").collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, cases[i][0]


def test_encode_then_decode_round_trips(spark):
    levels = ["High Risk", 'quote " and \\ slash', "tab\tnew\nline\u0001", "élevé ☃", "", " "]
    rows = [(lv, c, dt.datetime(2024, 11, 1, 3, 4, 5, 678912)) for lv in levels for c in (5, None, -3)]
    df = spark.createDataFrame(rows, "r string, c bigint, at timestamp_ntz")
    enc = df.select("r", "c", encode_message(F.col("r"), F.col("c"), F.col("at")).alias("value"))
    out = with_decoded_message(enc, "value", "m").collect()
    for row in out:
        assert row.m.parsed is True
        assert row.m.risk_level == row.r
        assert row.m["count"] == (row.c if row.c is not None else 0)
        assert row.m.timestamp == "2024-11-01T03:04:05.678Z"
    sample = enc.where(F.col("r") == "tab\tnew\nline\u0001").first().value
    assert '"tab\\tnew\\nline\\u0001"' in sample and " " not in sample.replace("tab\\tnew\\nline", "")


def test_invalid_json_numbers_and_raw_controls_fail(spark):
    # Made-up payloads that are not valid JSON.
    bad = ['{"risk_level":"A","count":007,"timestamp":"t"}',
           '{"risk_level":"A\tB","count":7,"timestamp":"t"}']
    good = ['{"risk_level":"A","count":-0,"timestamp":"t"}', '{"risk_level":"A","count":0,"timestamp":"t"}']
    df = spark.createDataFrame([(v,) for v in bad + good], "value string")
    got = [r.m.parsed for r in with_decoded_message(df, "value", "m").collect()]
    assert got == [False, False, True, True]
