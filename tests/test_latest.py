import datetime as dt

from pyspark.sql import functions as F

from churnlens.operators.latest import (intake_counts, latest_at, merge_latest, merged_totals,
                                        message_rejects, rebuild_latest, resume_latest, stored_view, as_cells)

T0 = dt.datetime(2024, 11, 1)
# Made-up topic records covering the overwrite, reject and ordering rules.
MESSAGES = [
    (0, 0, '{"risk_level":"High Risk","count":5,"timestamp":"2024-01-02T00:00:00.000Z"}'),
    (0, 1, '{"risk_level":"High Risk","count":3,"timestamp":"2024-01-01T00:00:00.000Z"}'),
    (0, 2, '{"risk_level":"High Risk","count":9}'),
    (0, 3, '{"risk_level":"High Risk","count":9,"timestamp":"t","extra":1}'),
    (0, 4, "not json"),
    (0, 5, '{"risk_level":"Medium Risk","count":"7","timestamp":"t"}'),
    (0, 6, '{"risk_level":"Medium Risk","count":null,"timestamp":"t"}'),
    (0, 7, '{"risk_level":"high risk","count":-2,"timestamp":"t"}'),
    (0, 8, '{"risk_level":"","count":4,"timestamp":"t"}'),
]


def topic(spark, rows=MESSAGES):
    data = [(p, o, T0 + dt.timedelta(minutes=o), None, v) for p, o, v in rows]
    return spark.createDataFrame(data, "msg_partition int, msg_offset bigint, msg_time timestamp_ntz, msg_key string, value string")


def test_last_written_wins_and_rejects_are_skipped(spark):
    got = {r.risk_level: (r["count"], r.timestamp) for r in rebuild_latest(topic(spark)).collect()}
    assert got == {"High Risk": (3, "2024-01-01T00:00:00.000Z"), "Medium Risk": (0, "t"), "high risk": (-2, "t")}


def test_write_time_beats_offset_and_payload_time(spark):
    rows = [(0, 10, '{"risk_level":"A","count":1,"timestamp":"z"}'), (1, 2, '{"risk_level":"A","count":2,"timestamp":"a"}')]
    df = topic(spark, rows).withColumn("msg_time", F.when(F.col("msg_partition") == 1, F.lit(T0 + dt.timedelta(days=1)))
                                       .otherwise(F.col("msg_time")))
    assert rebuild_latest(df).first()["count"] == 2
    # Same write time: the greater partition wins.
    same = topic(spark, rows).withColumn("msg_time", F.lit(T0))
    assert rebuild_latest(same).first()["count"] == 2


def test_rejects_and_intake(spark):
    reasons = {r.msg_offset: r.reject_reason for r in message_rejects(topic(spark)).collect()}
    assert reasons == {2: "missing_timestamp", 3: "parse_failure", 4: "parse_failure", 8: "missing_risk_level"}
    r = intake_counts(topic(spark)).first()
    assert (r.received, r.parsed, r.storable) == (9, 7, 5)


def test_view_at_time(spark):
    cut = T0 + dt.timedelta(minutes=1)
    assert {r.risk_level: r["count"] for r in latest_at(topic(spark), cut).collect()} == {"High Risk": 5}


def test_resume_and_totals(spark):
    stored = spark.createDataFrame([("High Risk", "41", "old"), ("Low Risk", " 12 ", None), ("Paused", "", "x"),
                                    ("Legacy", "19x", "y"), ("Dormant", None, "z")],
                                   "risk_level string, count string, timestamp string")
    resumed = resume_latest(stored, topic(spark))
    got = {r.risk_level: (r["count"], r.timestamp) for r in resumed.collect()}
    assert got["High Risk"] == ("3", "2024-01-01T00:00:00.000Z")
    assert got["Low Risk"] == (" 12 ", None) and got["Paused"] == ("", "x") and got["Medium Risk"] == ("0", "t")
    # Replaying the same log again changes nothing.
    again = merge_latest(resumed, as_cells(rebuild_latest(topic(spark))))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, resumed.collect()))
    summary = spark.createDataFrame([("High Risk", 3), ("Medium Risk", 2), ("Low Risk", 2)], "risk_level string, count bigint")
    totals = {r.risk_level: (r.batch_count, r.latest_count, r.total_count) for r in merged_totals(summary, resumed).collect()}
    assert totals["High Risk"] == (3, 3, 6) and totals["Medium Risk"] == (2, 0, 2)
    assert totals["Low Risk"] == (2, 12, 14) and totals["high risk"] == (0, -2, -2)
    assert totals["Paused"] == (0, None, None) and totals["Legacy"] == (0, 19, 19) and totals["Dormant"] == (0, 0, 0)


def test_empty_view_merge(spark):
    empty = stored_view(spark.createDataFrame([], "risk_level string, count string, timestamp string"))
    merged = merge_latest(empty, as_cells(rebuild_latest(topic(spark))))
    assert merged.count() == 3
