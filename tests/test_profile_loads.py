"""Profile-store loads checked against a plain Python replay."""

import datetime as dt
import os
import tempfile

import duckdb

from churnlens.jobs.batch import EXPORT_INGEST_SQL
from churnlens.jobs import profiles as profile_jobs

AS_OF = dt.date(2025, 1, 1)
FAMILIES = {"name": "info", "email_address": "info", "location": "info",
            "subscription_plan": "subscription", "usage_frequency": "subscription",
            "days_to_expiry": "subscription", "risk_level": "subscription",
            "favorite_genres": "preferences", "devices_used": "preferences",
            "personalized_recommendation": "preferences", "renew_count": "metrics",
            "cancel_count": "metrics"}


def current_store(data_dir):
    rows = duckdb.sql(f"SELECT row_key, family, qualifier, value, cell_ts FROM '{data_dir}/profile_cells.parquet'").fetchall()
    best = {}
    for k, f, q, v, ts in rows:
        if (k, f, q) not in best or ts > best[(k, f, q)][1]:
            best[(k, f, q)] = (bytes(v), ts)
    return {k: v for k, (v, _) in best.items()}


def view_cells(rows):
    """Analysis-view cells of subscriber dicts, as (key, family, qualifier) -> text."""
    counts = {}
    for r in rows:
        c = counts.setdefault(r["subscription_plan"], [0, 0])
        c[0] += r["renewal_status"] == "Renewed"
        c[1] += r["renewal_status"] == "Canceled"
    out = []
    for r in rows:
        if r["user_id"] is None:
            continue
        end = r["membership_end_date"]
        days = None if end is None else (end - AS_OF).days
        tier = "High Risk" if days is not None and days <= 30 else \
            "Medium Risk" if days is not None and days <= 90 else "Low Risk"
        rec = None if r["favorite_genres"] is None or r["devices_used"] is None else \
            f"We recommend more {r['favorite_genres']} content on your {r['devices_used']}"
        fields = {"name": r["name"], "email_address": r["email_address"], "location": r["location"],
                  "subscription_plan": r["subscription_plan"], "usage_frequency": r["usage_frequency"],
                  "days_to_expiry": days, "risk_level": tier, "favorite_genres": r["favorite_genres"],
                  "devices_used": r["devices_used"], "personalized_recommendation": rec,
                  "renew_count": counts[r["subscription_plan"]][0], "cancel_count": counts[r["subscription_plan"]][1]}
        for q, v in fields.items():
            if v is not None:
                out.append(((str(r["user_id"]), FAMILIES[q], q), str(v), r))
    return out


def _dicts(con_result):
    cols = [d[0] for d in con_result.description]
    return [dict(zip(cols, row)) for row in con_result.fetchall()]


def test_store_load_against_replay(spark, mid_dir):
    store = current_store(mid_dir)
    subs = _dicts(duckdb.sql(f"SELECT * FROM '{mid_dir}/subscribers.parquet'"))
    candidates = {}
    for key, text, _ in view_cells(subs):
        candidates.setdefault(key, set()).add(text.encode("utf-8"))
    got = {(r.row_key, r.family, r.qualifier): bytes(r.value)
           for r in profile_jobs.profile_store_load(spark, mid_dir).collect()}
    assert set(got) == set(store) | set(candidates)
    for key, value in got.items():
        if key in candidates:
            assert value in candidates[key]
        else:
            assert value == store[key]


def _replay_chain(data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW export_lines AS SELECT * FROM '{data_dir}/export_lines.parquet'")
    parsed = _dicts(con.sql(EXPORT_INGEST_SQL))
    files = sorted({r["file_name"] for r in parsed} |
                   {f for (f,) in con.sql("SELECT DISTINCT file_name FROM export_lines").fetchall()})
    store = current_store(data_dir)
    for name in files:
        rows = [r for r in parsed if r["file_name"] <= name]
        winners = {}
        for r in rows:
            if r["user_id"] is None:
                continue
            pos = (r["file_name"], r["line_no"])
            if r["user_id"] not in winners or pos > winners[r["user_id"]][0]:
                winners[r["user_id"]] = (pos, r)
        win_rows = {id(r) for _, r in winners.values()}
        for key, text, r in view_cells(rows):
            if id(r) in win_rows:
                store[key] = text.encode("utf-8")
    return store


HEADER = ",".join(f"c{i}" for i in range(19))
NO_CELLS = "row_key string, family string, qualifier string, value binary, cell_ts timestamp_ntz"


def _line(user, name):
    """A made-up export line."""
    return ",".join([user, name, "e", "u", "1990-01-01", "g", "city", "2024-01-01", "2025-06-01", "Basic", "pi",
                     "Renewed", "often", "ph", "jazz", "tv", "high", "4.5", "1"])
