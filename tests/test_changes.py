"""Histories, live profile updates, erasure and alerts in steps, on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from churnlens.operators.alerts import risk_spikes
from churnlens.operators.drift import column_drift
from churnlens.operators.erasure import cleared_requests, departed_keys, without_keys
from churnlens.operators.history import extend_history, subscriber_history
from churnlens.sources.delimited import ingest_export
from churnlens.sources.tables import save_named
from churnlens.streaming.profile_updates import key_bucket, read_store, run_profile_updates, write_base

DRAIN = {"availableNow": True}
LINES = "file_name string, line_no long, line string"


def line(user, name, plan="Basic", location="Rome"):
    return f"{user},{name},a@b,u,1990-01-01,F,{location},2024-01-01,2025-02-01,{plan},Card,Renewed,Daily,x,Drama,TV,5,4.5,1"


def export(spark, **files):
    rows = [(name, k + 1, text) for name, texts in files.items() for k, text in enumerate(["header", *texts])]
    return spark.createDataFrame(rows, LINES)


def test_history_opens_versions_only_for_changes(spark, tmp_path):
    files = {"f1": [line(1, "Ann"), line(1, "Anna"), line(2, "Bo")], "f2": [line(1, "Anna"), line(3, "Cy")],
             "f3": [line(1, "Anna", "Premium"), line(2, "Bo")], "f4": [line(1, "Anna"), line("", "Nobody")]}
    rows = ingest_export(export(spark, **files))
    columns = ["user_id", "version", "valid_from", "valid_to", "name", "subscription_plan"]
    want = [(1, 1, "f1", "f3", "Anna", "Basic"), (1, 2, "f3", "f4", "Anna", "Premium"), (1, 3, "f4", None, "Anna", "Basic"),
            (2, 1, "f1", None, "Bo", "Basic"), (3, 1, "f2", None, "Cy", "Basic")]
    whole = subscriber_history(rows)
    assert sorted(map(tuple, whole.select(columns).collect())) == want
    grown = subscriber_history(rows.where("file_name = 'f1'"))
    for name in ("f2", "f3", "f4"):
        grown = extend_history(grown, rows.where(F.col("file_name") == name))
    save_named(grown, "grown_history", str(tmp_path / "history"))
    assert sorted(map(tuple, spark.table("grown_history").select(columns).collect())) == want


def test_live_updates_touch_only_their_folders_and_resume(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    cells = [(str(k), "info", "name", bytearray(b"old"), at) for k in range(200)] + [("1", "metrics", "renew_count", bytearray(b"9"), at)]
    base = write_base(spark.createDataFrame(cells, "row_key string, family string, qualifier string, value binary, cell_ts timestamp_ntz"),
                      str(tmp_path / "store"))
    lines = str(tmp_path / "lines")
    # The later file arrives first, and one is delivered twice.
    for files in ({"f2": [line(1, "New")]}, {"f1": [line(1, "Older", location="")]}, {"f2": [line(1, "New")]}):
        export(spark, **files).coalesce(1).write.mode("append").parquet(lines)
        stream = spark.readStream.schema(LINES).parquet(lines)
        run_profile_updates(stream, str(tmp_path / "store"), str(tmp_path / "checkpoint"), DRAIN).awaitTermination()
    folders = [p.name for p in (tmp_path / "store" / "changes").iterdir() if p.name.startswith("bucket=")]
    assert folders == [f"bucket={spark.range(1).select(key_bucket(F.lit('1'))).first()[0]}"]
    store = read_store(spark, base, str(tmp_path / "store"))
    found = {(r.row_key, r.qualifier): bytes(r.value) for r in store.collect()}
    assert (found["1", "name"], found["1", "renew_count"], found["2", "name"]) == (b"New", b"9", b"old")
    assert found["1", "location"] == b"Rome" and len([k for k in found if k[0] != "1"]) == 199
    one = read_store(spark, base, str(tmp_path / "store"), "1")
    assert {r.qualifier: bytes(r.value) for r in one.collect()} == {q: v for (k, q), v in found.items() if k == "1"}
    assert "PartitionFilters: [isnotnull(bucket" in one._jdf.queryExecution().toString()


def test_store_read_picks_versions_among_changes_only(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    # Made-up cells: an older version, a padded key, a missing key and a missing value.
    cells = [("1", "name", b"old", at), ("1", "name", b"older", at - dt.timedelta(1)), ("01", "name", b"pad", at), (None, "name", b"none", at),
             ("2", "name", None, at), ("3", "name", None, at), ("1", "odd", b"kept", at)]
    base = write_base(spark.createDataFrame([(k, "info", q, v and bytearray(v), t) for k, q, v, t in cells],
                                            "row_key string, family string, qualifier string, value binary, cell_ts timestamp_ntz"), str(tmp_path / "store"))
    hot = [line(1, f"Name {i}") for i in range(50)]
    export(spark, f1=[*hot, line("", "Nobody"), line(2, "Bo"), line(4, "Di")], f0=[line(1, "Early")]).write.parquet(str(tmp_path / "lines"))
    run_profile_updates(spark.readStream.schema(LINES).parquet(str(tmp_path / "lines")), str(tmp_path / "store"), str(tmp_path / "ckpt"), DRAIN).awaitTermination()
    store = read_store(spark, base, str(tmp_path / "store"))
    names = sorted((str(r.row_key), r.qualifier, r.value and bytes(r.value)) for r in store.collect() if r.qualifier in ("name", "odd"))
    assert names == [("01", "name", b"pad"), ("1", "name", b"Name 49"), ("1", "odd", b"kept"), ("2", "name", b"Bo"), ("3", "name", None),
                     ("4", "name", b"Di"), ("None", "name", b"none")]
    # The stored cells go to the join as they are: versions are sorted out among the changes alone.
    plan = store._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and "Union" not in plan


def test_departed_users_leave_store_and_log(spark):
    cells = spark.createDataFrame([("1", "a"), ("01", "a"), ("7", "a"), ("7", "b")], "row_key string, qualifier string")
    users = spark.createDataFrame([(1,), (None,), (3,)], "user_id long")
    requests = spark.createDataFrame([(1, "7"), (2, " 7"), (3, None), (4, "1"), (5, "99"), (6, "7")], "request_id long, user_key string")
    departed = departed_keys(cells, users)
    assert sorted(map(tuple, departed.collect())) == [("01", 1), ("7", 2)]
    left = without_keys(cells, departed)
    assert [tuple(r) for r in left.collect()] == [("1", "a")] and departed_keys(left, users).isEmpty()
    assert sorted(map(tuple, cleared_requests(requests, departed).collect())) == [(1, None), (2, " 7"), (3, None), (4, "1"), (5, "99"), (6, None)]


def test_spikes_look_back_exactly_one_week(spark):
    start = dt.datetime(2024, 11, 1)
    rows = [(0, k, start + dt.timedelta(hours=k), "High", 2) for k in range(10)]
    week = dt.timedelta(days=7)
    rows += [(1, 0, start + week, "High", 11),                                      # All ten are still in its past.
             (1, 1, start + week + dt.timedelta(microseconds=1), "High", 99),       # One has left, one has come.
             (1, 2, start + week, "Low", 999), (1, 3, start + 3 * week, "High", 999)]
    messages = spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_time timestamp_ntz, risk_level string, count int")
    got = [(r.msg_offset, r.past_messages, r.past_average) for r in risk_spikes(messages).orderBy("msg_offset").collect()]
    assert got == [(0, 10, 2.0), (1, 10, 2.9)]
    assert risk_spikes(messages.limit(0)).collect() == []


def test_drift_without_rows_is_null(spark):
    rows = spark.createDataFrame([("a",), ("",), (None,), ("b",)], "gender string")
    assert tuple(column_drift(rows, rows.where("gender = 'a'"), ["gender"]).first()) == ("gender", 0.75, 0.5, 0.0)
    assert tuple(column_drift(rows, rows.limit(0), ["gender"]).first()) == ("gender", None, 0.5, None)
