"""Physical plan checks: the shapes the jobs rely on at scale."""

import re

from churnlens.jobs import batch, messages, profiles, serving


def plan_of(df):
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_summary_scans_once(spark, small_dir):
    from churnlens.operators.summary import risk_summary
    from churnlens.sources.tables import load
    plan = plan_of(risk_summary(load(spark, small_dir, "subscribers")))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1
    assert "ReadSchema: struct<membership_end_date:date>" in plan


def test_tier_listing_pushes_date_bounds(spark, small_dir):
    plan = plan_of(batch.tier_member_listing(spark, small_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("LessThanOrEqual(membership_end_date,2025-01-31)" in line for line in pushed), pushed


def test_view_cutoff_reaches_scan(spark, small_dir):
    plan = plan_of(messages.latest_view_at_time(spark, small_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("LessThan(msg_time,2024-12-01T00:00)" in line for line in pushed), pushed


def test_plan_counts_broadcast_not_window(spark, small_dir):
    from churnlens.operators.analysis import subscriber_analysis
    from churnlens.sources.tables import load
    plan = plan_of(subscriber_analysis(load(spark, small_dir, "subscribers")))
    assert "BroadcastHashJoin" in plan and "Window" not in plan


def test_no_python_in_core_plans(spark, small_dir):
    for job in (batch.analysis_view_build, messages.merged_risk_totals, serving.request_log_answers,
                profiles.profile_records_decode, messages.message_decode):
        plan = plan_of(job(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_hot_key_join_is_salted(spark, small_dir):
    plan = plan_of(serving.profile_requests(spark, small_dir))
    assert "xxhash64" in plan and "__ssalt" in plan


def test_expiry_window_reaches_scan(spark, small_dir):
    plan = plan_of(batch.expiry_calendar(spark, small_dir))
    assert "GreaterThanOrEqual(membership_end_date,2025-01-01)" in plan
    assert "LessThan(membership_end_date,2025-04-02)" in plan


def test_cells_are_shuffled_in_order_of_their_fields(spark, small_dir):
    """Values of one field lie side by side then, and compress best."""
    plan = plan_of(profiles.profile_store_snapshot(spark, small_dir))
    assert re.findall(r"hashpartitioning\((\w+)#", plan) == ["family"]
    assert re.search(r"Sort.*\n.*\n?Arguments: \[family#\d+ ASC NULLS FIRST, qualifier#\d+ ASC NULLS FIRST, row_key#", plan)


def test_store_audit_shuffles_cells_by_field(spark, small_dir):
    plan = plan_of(profiles.profile_store_audit(spark, small_dir))
    assert set(re.findall(r"hashpartitioning\((\w+)#", plan)) == {"family"}
