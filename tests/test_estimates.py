"""Sketch and model jobs checked against exact answers and held-out data."""

import math
import os

import duckdb

from churnlens.jobs import batch, serving

TIER = ("CASE WHEN date_diff('day', DATE '2025-01-01', membership_end_date) <= 30 THEN 'High Risk' "
        "WHEN date_diff('day', DATE '2025-01-01', membership_end_date) <= 90 THEN 'Medium Risk' ELSE 'Low Risk' END")


def test_distinct_users_within_two_percent(spark, mid_dir):
    exact = dict(duckdb.sql(f"SELECT {TIER}, COUNT(DISTINCT user_id) FROM '{mid_dir}/subscribers.parquet' GROUP BY 1").fetchall())
    got = {r.risk_level: r.approx_users for r in batch.approx_distinct_users_per_tier(spark, mid_dir).collect()}
    assert set(got) == {"High Risk", "Medium Risk", "Low Risk"}
    for tier, est in got.items():
        assert abs(est - exact.get(tier, 0)) <= 0.02 * exact.get(tier, 0)


def test_quantiles_within_rank_tolerance(spark, mid_dir):
    days = {}
    for plan, d in duckdb.sql("SELECT subscription_plan, date_diff('day', DATE '2025-01-01', membership_end_date) "
                              f"FROM '{mid_dir}/subscribers.parquet' WHERE membership_end_date IS NOT NULL").fetchall():
        days.setdefault(plan, []).append(d)
    for r in batch.approx_expiry_quantiles_per_plan(spark, mid_dir).collect():
        vals = sorted(days.get(r.subscription_plan, []))
        assert r.n == len(vals)
        for q, p in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == p]
            assert any(abs(k - math.ceil(q * len(vals))) <= 0.01 * len(vals) + 1 for k in ranks)


def test_heavy_hitters(spark, mid_dir):
    counts = dict(duckdb.sql("SELECT user_key, COUNT(*) FROM "
                             f"'{mid_dir}/lookup_requests.parquet' WHERE route IN ('/api/user_behavior', '/api/recommendations') "
                             "AND user_key IS NOT NULL AND user_key <> '' GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.user_key: r.approx_requests for r in serving.approx_hot_request_keys(spark, mid_dir).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    for k, v in got.items():
        assert counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.001 * n
