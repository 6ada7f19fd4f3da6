"""Properties: equivalent forms agree, round trips hold, retries are no-ops."""

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlens.operators.analysis import subscriber_analysis, with_plan_counts
from churnlens.operators.profiles import encode_cells, profile_records
from churnlens.sources.tables import load


def plan_of(df):
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_plan_counts_equal_the_window_form(spark, mid_dir):
    subs = load(spark, mid_dir, "subscribers").select("user_id", "subscription_plan", "renewal_status")
    by_plan = Window.partitionBy("subscription_plan")
    window_form = subs.select(
        "user_id", "subscription_plan",
        F.count_if(F.col("renewal_status") == "Renewed").over(by_plan).alias("renew_count"),
        F.count_if(F.col("renewal_status") == "Canceled").over(by_plan).alias("cancel_count"))
    ours = with_plan_counts(subs).select("user_id", "subscription_plan", "renew_count", "cancel_count")
    assert sorted(map(tuple, ours.collect()), key=str) == sorted(map(tuple, window_form.collect()), key=str)


def test_cells_round_trip_to_trimmed_records(spark, small_dir):
    view = subscriber_analysis(load(spark, small_dir, "subscribers"))
    ts = dt.datetime(2024, 10, 1)
    cells = encode_cells(view.dropDuplicates(["user_id"])).select(
        "row_key", "family", "qualifier", F.encode("value", "UTF-8").alias("value"),
        F.lit(ts).cast("timestamp_ntz").alias("cell_ts"))
    records = {r.user_id: r.asDict() for r in profile_records(cells).collect()}
    strip = " \t\n\x0b\x0c\r   ﻿"
    for row in view.dropDuplicates(["user_id"]).where("user_id IS NOT NULL").collect():
        rec = records[str(row.user_id)]
        for field, value in row.asDict().items():
            if field == "user_id":
                continue
            want = None if value is None else str(value).strip(strip)
            assert rec[field] == want, (row.user_id, field)


def test_single_key_lookup_reaches_the_scan(spark, small_dir):
    records = profile_records(load(spark, small_dir, "profile_cells"))
    plan = plan_of(records.where(F.col("user_id") == "10004341"))
    assert "EqualTo(row_key,10004341)" in plan
