"""Jobs that write to a folder the caller names, and edge cases of their results."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from churnlens.jobs import batch
from churnlens.operators.genres import genre_recommendations
from churnlens.operators.retention import plan_retention_curves
from churnlens.operators.serving import risk_requests_as_served
from churnlens.sources.delimited import scan_delimited, split_quoted_fields


def test_a_second_build_refuses_the_existing_table(spark, small_dir, tmp_path):
    batch.risk_summary_build(spark, small_dir, run_dir=str(tmp_path / "run"))
    with pytest.raises(AnalysisException):
        batch.risk_summary_build(spark, small_dir, run_dir=str(tmp_path / "run"))


def test_genres_that_go_together(spark, tmp_path):
    rows = [(1, "Drama; Crime"), (1, "Drama, Crime"), (2, "Drama,Crime ,Anime"), (3, "Drama"), (4, None), (None, "Drama"), (5, "Solo"), (6, " ;,")]
    got = genre_recommendations(spark.createDataFrame(rows, "user_id long, favorite_genres string"), str(tmp_path / "g")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, "Anime", 2), (3, 1, "Crime", 2), (3, 2, "Anime", 1)]


def test_retention_counts_running_memberships_as_at_risk(spark):
    day = dt.date
    rows = [("A", day(2024, 1, 1), day(2024, 1, 11), "Canceled"), ("A", day(2024, 1, 1), day(2024, 1, 21), "Canceled"),
            ("A", day(2024, 12, 17), None, "Canceled"), ("A", day(2024, 1, 1), day(2023, 1, 1), "Canceled"), ("A", None, None, None),
            (None, day(2024, 1, 1), day(2024, 1, 1), "Canceled")]
    df = spark.createDataFrame(rows, "subscription_plan string, membership_start_date date, membership_end_date date, renewal_status string")
    got = {(r.subscription_plan, r.tenure_days): (r.at_risk, r.lost, round(r.retained, 6)) for r in plan_retention_curves(df).collect()}
    assert got == {("A", 10): (3, 1, 0.666667), ("A", 20): (1, 1, 0.0), (None, 0): (1, 1, 0.0)}


def test_quoted_fields(spark):
    # Made-up lines with well-formed and broken quotes.
    cases = {'7,"Drama, Kids",Phone': ["7", "Drama, Kids", "Phone"], '"a""b",""': ['a"b', ""], '"a"b,c': ['"a"b', "c"],
             '"a,b': ['"a', "b"], 'x"y,z",': ['x"y', 'z"', ""], '""",b",c': ['",b', "c"], ",": ["", ""]}
    df = spark.createDataFrame([(c,) for c in cases], "line string")
    assert {r.line: r.f for r in df.select("line", split_quoted_fields(df.line).alias("f")).collect()} == cases


def test_export_files_keep_blank_and_control_characters(spark, tmp_path):
    (tmp_path / "a.csv").write_text('user_id,name\n  \n3.,a\x01b\n\n4,"c,d",e\n')
    rows = [(r.user_id, r.name) for r in scan_delimited(spark, str(tmp_path)).collect()]
    assert rows == [(None, None), (None, "a\x01b"), (4, '"c')]
    assert scan_delimited(spark, str(tmp_path), quoted=True).collect()[2].email_address == "e"
