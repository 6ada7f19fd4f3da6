import datetime as dt
import os
import re
import tempfile

from churnlens.operators.latest import rebuild_latest

T0 = dt.datetime(2024, 11, 1)
LEVELS = ["High Risk", "Medium Risk", "Low Risk", "Watchlist"]


def test_streamed_answers_resume_without_repeats(spark, small_dir):
    from churnlens.jobs.messages import merged_risk_totals
    from churnlens.operators.serving import answer_requests, profile_answers
    from churnlens.sources.tables import load
    from churnlens.streaming.answers import read_answers, run_request_answers
    run = tempfile.mkdtemp(prefix="answers-")
    requests = load(spark, small_dir, "lookup_requests")
    src = os.path.join(run, "requests")
    requests.where("request_id % 3 = 0").repartition(2).write.parquet(src)
    answers = profile_answers(load(spark, small_dir, "profile_cells")).checkpoint()
    totals = merged_risk_totals(spark, small_dir).checkpoint()
    out, ckpt = os.path.join(run, "answers"), os.path.join(run, "ckpt")
    stream = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1).parquet(src)
    run_request_answers(stream, answers, totals, out, ckpt, {"availableNow": True}).awaitTermination()
    # The rest of the log arrives; the restarted query answers only new requests.
    requests.where("request_id % 3 <> 0").repartition(3).write.mode("append").parquet(src)
    stream = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1).parquet(src)
    run_request_answers(stream, answers, totals, out, ckpt, {"availableNow": True}).awaitTermination()
    got = read_answers(spark, out)
    assert got.count() == requests.count() == got.select("request_id").distinct().count()
    want = answer_requests(requests, answers, totals)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_streamed_answers_keep_only_needed_columns_and_read_only_asked_folders(spark, tmp_path, monkeypatch):
    from churnlens.operators.serving import answer_requests
    from churnlens.streaming import answers as streamed
    from churnlens.streaming.profile_updates import key_bucket
    # Made-up requests: a hot key, unknown, padded, empty and missing keys, and a key on the risk route.
    user, rec, risk = "/api/user_behavior", "/api/recommendations", "/api/risk-level-results"
    rows = [(rec, "7", None)] * 20 + [(user, "7", None), (rec, "007", None), (rec, "8", None), (rec, "404", None), (rec, "", None),
                                      (user, None, None), (risk, "9", "High Risk"), (risk, None, ""), (risk, None, None), ("/", None, None)]
    requests = spark.createDataFrame([(i, T0, *row, "json") for i, row in enumerate(rows)],
                                     "request_id bigint, requested_at timestamp_ntz, route string, user_key string, risk_level string, accept string")
    requests.write.parquet(str(tmp_path / "requests"))
    profiles = spark.createDataFrame([(str(i), f"Try {i}" if i % 4 else None) for i in range(60)], "user_id string, personalized_recommendation string")
    profiles.withColumn("bucket", key_bucket("user_id")).write.partitionBy("bucket").parquet(str(tmp_path / "profiles"))
    totals = spark.createDataFrame([("High Risk", 5)], "risk_level string, total_count bigint")
    seen, find = [], streamed.answers_for_keys

    def watched(batch, *args, **kwargs):
        matched = find(batch, *args, **kwargs)
        seen.append((batch.columns, {r[0] for r in batch.sparkSession.read.parquet(str(tmp_path / "profiles")).where(
            "user_id IN ('7', '8')").select("bucket").collect()}, matched._jdf.queryExecution().optimizedPlan().toString()))
        return matched

    monkeypatch.setattr(streamed, "answers_for_keys", watched)
    stream = spark.readStream.schema(requests.schema).parquet(str(tmp_path / "requests"))
    out = str(tmp_path / "answers")
    streamed.run_request_answers(stream, spark.read.parquet(str(tmp_path / "profiles")), totals, out, str(tmp_path / "ckpt"),
                                 {"availableNow": True}).awaitTermination()
    want = answer_requests(requests, profiles, totals)
    assert sorted(map(tuple, streamed.read_answers(spark, out).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    for columns, folders, plan in seen:
        assert columns == ["request_id", "route", "user_key", "risk_level"]
        read = re.search(r"bucket#\d+ (?:IN|INSET) \(?([\d, ]+)", plan)
        assert folders <= set(map(int, read[1].split(","))) and len(read[1].split(",")) <= 4
    assert seen
