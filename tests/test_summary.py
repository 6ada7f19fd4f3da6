import datetime as dt

from churnlens.operators.analysis import duplicate_users, plan_status_counts, subscriber_analysis
from churnlens.operators.summary import month_starts, risk_summary, risk_summary_over_dates
from churnlens.sources.tables import materialize

SCHEMA = ("user_id bigint, name string, email_address string, location string, subscription_plan string, "
          "usage_frequency string, favorite_genres string, devices_used string, renewal_status string, "
          "membership_end_date date")


def test_summary_always_three_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert sorted(tuple(r) for r in risk_summary(empty).collect()) == [("High Risk", 0), ("Low Risk", 0), ("Medium Risk", 0)]
    ends = [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.date(2024, 2, 1),
            dt.date(2024, 3, 31), dt.date(2024, 4, 1), None]
    df = spark.createDataFrame([(i, None, None, None, None, None, None, None, None, e) for i, e in enumerate(ends)], SCHEMA)
    got = dict(tuple(r) for r in risk_summary(df, dt.date(2024, 1, 1)).collect())
    assert got == {"High Risk": 3, "Medium Risk": 2, "Low Risk": 2}


def test_over_dates_law(spark):
    ends = [dt.date(2025, 1, 1) + dt.timedelta(days=17 * i) for i in range(40)] + [None, None]
    df = spark.createDataFrame([(i, None, None, None, None, None, None, None, None, e) for i, e in enumerate(ends)], SCHEMA)
    rows = risk_summary_over_dates(df, month_starts(dt.date(2025, 1, 1), 12)).collect()
    assert len(rows) == 36
    per_date = {}
    for r in rows:
        per_date[r.as_of] = per_date.get(r.as_of, 0) + r["count"]
    assert set(per_date.values()) == {42} and min(per_date) == dt.date(2025, 1, 1) and max(per_date) == dt.date(2025, 12, 1)


def test_view_plan_counts_and_duplicates(spark):
    # Made-up rows: case variants of plans and statuses, NULL plans, repeats.
    rows = [(1, "A", None, None, "Basic", None, "Drama", "TV", "Renewed", None),
            (1, "A", None, None, "Basic", None, "Drama", "TV", "Renewed", None),
            (1, "B", None, None, "Basic", None, None, "TV", "Canceled", None),
            (2, "C", None, None, "basic", None, "", "Phone", "renewed", None),
            (3, "D", None, None, None, None, "x", "y", "Canceled", None),
            (None, "E", None, None, None, None, "x", "y", "Cancelled", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    view = {(r.user_id, r.name): r for r in subscriber_analysis(df, dt.date(2025, 1, 1)).collect()}
    assert len(view) == 5 and view[(1, "A")].renew_count == 2 and view[(1, "A")].cancel_count == 1
    assert view[(2, "C")].renew_count == 0 and view[(3, "D")].cancel_count == 1 and view[(None, "E")].cancel_count == 1
    assert view[(2, "C")].personalized_recommendation == "We recommend more  content on your Phone"
    assert view[(1, "B")].personalized_recommendation is None and view[(1, "A")].risk_level == "Low Risk"
    counts = {r.subscription_plan: (r.rows, r.renew_count, r.cancel_count) for r in plan_status_counts(df).collect()}
    assert counts == {"Basic": (3, 2, 1), "basic": (1, 0, 0), None: (2, 0, 1)}
    dups = [tuple(r) for r in duplicate_users(df.withColumnRenamed("name", "name")).collect()]
    assert dups == [(1, 3, 2, 1)]


def test_materialize_refuses_existing_target(spark, tmp_path):
    df = spark.range(3)
    target = str(tmp_path / "t")
    assert materialize(df, target).count() == 3
    try:
        materialize(df, target)
        raised = False
    except Exception:
        raised = True
    assert raised


def test_distinct_estimate_is_zero_for_empty_tiers(spark):
    from churnlens.operators.summary import approx_distinct_users_per_tier
    empty = spark.createDataFrame([], SCHEMA)
    assert sorted(tuple(r) for r in approx_distinct_users_per_tier(empty).collect()) == \
        [("High Risk", 0), ("Low Risk", 0), ("Medium Risk", 0)]
    # Only NULL ids in one tier, repeated ids in another.
    rows = [(None, None, None, None, None, None, None, None, None, dt.date(2024, 12, 1)),
            (5, None, None, None, None, None, None, None, None, None),
            (5, None, None, None, None, None, None, None, None, None)]
    got = dict(tuple(r) for r in approx_distinct_users_per_tier(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == {"High Risk": 0, "Medium Risk": 0, "Low Risk": 1}


def test_quantiles_null_when_plan_has_no_end_dates(spark):
    from churnlens.operators.summary import approx_expiry_quantiles_per_plan
    rows = [(1, None, None, None, "Basic", None, None, None, None, None),
            (2, None, None, None, None, None, None, None, None, dt.date(2025, 1, 11)),
            (3, None, None, None, None, None, None, None, None, dt.date(2025, 1, 21))]
    got = {r.subscription_plan: (r.n, r.p50, r.p90)
           for r in approx_expiry_quantiles_per_plan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["Basic"] == (0, None, None)
    assert got[None][0] == 2 and got[None][1] in (10, 20) and got[None][2] == 20
