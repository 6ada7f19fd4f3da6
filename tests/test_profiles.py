import datetime as dt

from pyspark.sql import functions as F

from churnlens.operators.analysis import subscriber_analysis
from churnlens.operators.profiles import (cell_anomalies, current_cells, encode_cells, profile_records,
                                          profile_report, upsert_cells)

T = dt.datetime(2024, 10, 1)
# Made-up profile cells: versions, a stray family, padding and a bad byte.
CELLS = [
    ("7", "info", "name", b"Old Name", T),
    ("7", "info", "name", b" Ann\xc2\xa0", T + dt.timedelta(hours=1)),
    ("7", "legacy", "name", b"Legacy Ann", T),
    ("7", "subscription", "days_to_expiry", b"0", T),
    ("7", "preferences", "devices_used", b"Tablet ", T),
    ("7", "preferences", "personalized_recommendation", b"  ", T),
    ("007", "info", "name", b"Zero", T),
    ("8", "info", "email_address", b"b\xffx", T),
    ("9", "metrics", "renew_count", b"-5", T),
]


def cells(spark):
    return spark.createDataFrame(CELLS, "row_key string, family string, qualifier string, value binary, cell_ts timestamp_ntz")


def test_current_versions(spark):
    cur = {(r.row_key, r.family, r.qualifier): bytes(r.value) for r in current_cells(cells(spark)).collect()}
    assert cur[("7", "info", "name")] == b" Ann\xc2\xa0" and len(cur) == 8


def test_records_fold_trim_and_family_order(spark):
    recs = {r.user_id: r for r in profile_records(cells(spark)).collect()}
    assert set(recs) == {"7", "007", "8", "9"}
    assert recs["7"].name == "Legacy Ann"          # greatest family wins a qualifier clash
    assert recs["7"].devices_used == "Tablet" and recs["7"].personalized_recommendation == ""
    assert recs["7"].days_to_expiry == "0" and recs["7"].location is None
    assert recs["8"].email_address == "b�x"
    report = {r.user_id: r for r in profile_report(profile_records(cells(spark))).collect()}
    assert report["7"].days_to_expiry == "0" and report["7"].location == "-"
    assert report["7"].personalized_recommendation == "-" and report["9"].renew_count == "-5"


def test_anomalies(spark):
    got = {(r.row_key, r.family, r.qualifier): r.anomaly for r in cell_anomalies(cells(spark)).collect()}
    assert got == {("7", "info", "name"): "padded", ("7", "preferences", "devices_used"): "padded",
                   ("7", "preferences", "personalized_recommendation"): "padded",
                   ("8", "info", "email_address"): "invalid_utf8", ("7", "legacy", "name"): "unknown_family"}


def _subscribers(spark, rows):
    schema = ("user_id bigint, name string, email_address string, location string, subscription_plan string, "
              "usage_frequency string, favorite_genres string, devices_used string, renewal_status string, "
              "membership_end_date date")
    return spark.createDataFrame(rows, schema)


def test_upsert_keeps_null_fields_and_absent_keys(spark):
    subs = _subscribers(spark, [
        (7, "New Ann", None, None, "Basic", "Daily", None, "TV", "Renewed", dt.date(2025, 1, 10)),
        (None, "Nobody", None, None, "Basic", None, None, None, "Canceled", None),
        (10, "Eve", "e@x", "", None, None, "Drama", "TV", None, None),
    ])
    view = subscriber_analysis(subs, dt.date(2025, 1, 1))
    new = encode_cells(view)
    assert new.where(F.col("row_key").isNull()).count() == 0
    got = {(r.row_key, r.qualifier): r.value for r in new.collect()}
    assert got[("7", "renew_count")] == "1" and got[("7", "risk_level")] == "High Risk"
    assert got[("7", "days_to_expiry")] == "9" and ("7", "location") not in got and got[("10", "location")] == ""
    cur = current_cells(cells(spark)).select("row_key", "family", "qualifier", "value")
    store = upsert_cells(cur, new)
    s = {(r.row_key, r.family, r.qualifier): bytes(r.value) for r in store.collect()}
    assert s[("7", "info", "name")] == b"New Ann"
    assert s[("7", "preferences", "devices_used")] == b"TV"
    assert s[("7", "subscription", "days_to_expiry")] == b"9"
    assert s[("9", "metrics", "renew_count")] == b"-5"                # absent key survives
    again = upsert_cells(store, new)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, store.collect()))


def test_audit_takes_any_expected_value_and_keeps_odd_cells(spark):
    from churnlens.operators.profiles import audit_store
    # Made-up cells: an id on many rows, a padded key, an older version, a missing key and a missing value.
    new = spark.createDataFrame([("1", "info", "name", f"Name {i}") for i in range(40)] + [("2", "info", "name", "Bo"), ("2", "info", "name", "Bo"),
                                ("3", "info", "name", "Cy"), ("4", "info", "name", "Di")], "row_key string, family string, qualifier string, value string")
    at = dt.datetime(2024, 1, 1)
    stored = [("1", "info", "name", b"Name 7", at), ("2", "info", "name", b"Bo ", at), ("2", "info", "name", b"Bo", at - dt.timedelta(1)),
              ("03", "info", "name", b"Cy", at), (None, "info", "name", b"x", at), ("4", "info", "name", None, at), ("1", "odd", "name", b"Name 7", at)]
    store = spark.createDataFrame([(k, f, q, v and bytearray(v), t) for k, f, q, v, t in stored],
                                  "row_key string, family string, qualifier string, value binary, cell_ts timestamp_ntz")
    assert sorted(map(tuple, audit_store(store, new).collect())) == [("info", "name", 1, 2, 1, 2), ("odd", "name", 0, 0, 0, 1)]
