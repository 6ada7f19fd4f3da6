"""Jobs over the retained risk topic and the latest-per-level view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import latest, serving
from churnlens.operators.analysis import DEFAULT_AS_OF
from churnlens.operators.summary import risk_summary
from churnlens.session import run_folder
from churnlens.sources.tables import (LATEST_VIEW, LOOKUP_REQUESTS, RISK_MESSAGES, SUBSCRIBERS,
                                      load, materialize)

# The moment the point-in-time view is reconstructed for.
VIEW_CUTOFF = dt.datetime(2024, 12, 1, 0, 0, 0)


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every retained message decoded, with a parsed flag."""
    return latest.message_decode(load(spark, data_dir, RISK_MESSAGES))


def message_rejects(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Messages that cannot update the view, appended to a reject table."""
    rejects = latest.message_rejects(load(spark, data_dir, RISK_MESSAGES))
    return materialize(rejects, f"{run_folder(spark, 'message_rejects', run_dir)}/rejects", mode="append")


def message_intake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received, parsed and storable messages per topic partition."""
    return latest.intake_counts(load(spark, data_dir, RISK_MESSAGES))


def tier_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tier texts of storable messages, with counts."""
    return latest.tier_key_variants(load(spark, data_dir, RISK_MESSAGES))


def reject_reasons_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per day of write time and reason."""
    return latest.rejects_by_day(load(spark, data_dir, RISK_MESSAGES))


def latest_view_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest view rebuilt from the whole topic in one batch job."""
    return latest.rebuild_latest(load(spark, data_dir, RISK_MESSAGES)).select(
        "risk_level", "count", "timestamp")


def latest_view_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each risk level's latest row at the end of every day it changed."""
    return latest.latest_by_day(load(spark, data_dir, RISK_MESSAGES))


def latest_view_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest view as it stood at the cutoff."""
    return latest.latest_at(load(spark, data_dir, RISK_MESSAGES), VIEW_CUTOFF).select(
        "risk_level", "count", "timestamp")


def resumed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored latest view with the topic replayed on top (cell layout)."""
    return latest.resume_latest(load(spark, data_dir, LATEST_VIEW), load(spark, data_dir, RISK_MESSAGES))


def latest_view_resume(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The resumed view, written keyed by risk level."""
    view = resumed_view(spark, data_dir).select("risk_level", "count", "timestamp")
    return materialize(view.repartition("risk_level").sortWithinPartitions("risk_level"),
                       f"{run_folder(spark, 'latest_view', run_dir)}/latest_view")


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_summary(load(spark, data_dir, SUBSCRIBERS), DEFAULT_AS_OF)


def merged_risk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch summary plus resumed latest count per risk level."""
    return latest.merged_totals(batch_summary(spark, data_dir), resumed_view(spark, data_dir))


def summary_tier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary count of every level the request log asks for."""
    return serving.summary_tier_lookup(load(spark, data_dir, LOOKUP_REQUESTS),
                                       batch_summary(spark, data_dir))


def latest_tier_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest count of every level the request log asks for."""
    return serving.latest_tier_lookup(load(spark, data_dir, LOOKUP_REQUESTS),
                                      resumed_view(spark, data_dir))


def risk_total_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every risk-level request with its batch-plus-latest total."""
    return serving.risk_total_requests(load(spark, data_dir, LOOKUP_REQUESTS),
                                       merged_risk_totals(spark, data_dir))


def risk_requests_as_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every risk-level request was told at its time."""
    return serving.risk_requests_as_served(load(spark, data_dir, LOOKUP_REQUESTS), load(spark, data_dir, RISK_MESSAGES),
                                           load(spark, data_dir, LATEST_VIEW), batch_summary(spark, data_dir))


# Expected-result SQL (DuckDB) for the jobs above.

# Every message decoded: first flat JSON object, allowed keys, field types.
DECODED_MESSAGES_SQL = r"""
m0 AS (SELECT *, NULLIF(regexp_extract(value,
          '^[ \t\n\r]*(\{(?:[^{}\[\]"]|"(?:[^"\\]|\\.)*")*\})', 1), '') AS o
       FROM risk_messages),
m1 AS (SELECT *, o IS NOT NULL AND json_valid(o) AS valid FROM m0),
m2 AS (SELECT *,
         CASE WHEN valid THEN len(list_filter(json_keys(o), lambda k: k NOT IN ('risk_level', 'count', 'timestamp'))) = 0 END AS keys_ok,
         CASE WHEN valid THEN json_type(o, '$.risk_level') END AS rt,
         CASE WHEN valid THEN json_type(o, '$.count') END AS ct,
         CASE WHEN valid THEN json_type(o, '$.timestamp') END AS tt,
         CASE WHEN valid THEN o->>'$.risk_level' END AS rs,
         CASE WHEN valid THEN o->>'$.count' END AS cs,
         CASE WHEN valid THEN o->>'$.timestamp' END AS ts
       FROM m1),
m3 AS (SELECT *,
         CASE WHEN ct IS NULL OR ct = 'NULL' THEN 0
              WHEN ct = 'VARCHAR' AND regexp_full_match(cs, '[\t-\r ]*(null)?[\t-\r ]*') THEN 0
              WHEN ct = 'VARCHAR' THEN CASE WHEN regexp_full_match(cs, '[\t-\r ]*[+-]?[0-9]+[\t-\r ]*')
                                            THEN TRY_CAST(regexp_extract(cs, '[+-]?[0-9]+') AS INTEGER) END
              WHEN ct IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(cs AS INTEGER)
              WHEN ct = 'DOUBLE' THEN CASE WHEN TRY_CAST(cs AS DOUBLE) BETWEEN -2147483648 AND 2147483647
                                           THEN CAST(trunc(TRY_CAST(cs AS DOUBLE)) AS INTEGER) END
         END AS cnt
       FROM m2),
decoded AS (SELECT msg_partition, msg_offset, msg_time, value,
         COALESCE(valid AND keys_ok
                  AND (rt IS NULL OR rt IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN'))
                  AND (tt IS NULL OR tt IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN'))
                  AND cnt IS NOT NULL, false) AS parsed,
         rs, cnt, ts
       FROM m3),
classified AS (SELECT msg_partition, msg_offset, msg_time, value, parsed,
         CASE WHEN parsed THEN rs END AS risk_level,
         CASE WHEN parsed THEN cnt END AS count,
         CASE WHEN parsed THEN ts END AS timestamp,
         CASE WHEN NOT parsed THEN 'parse_failure'
              WHEN rs IS NULL OR rs = '' THEN 'missing_risk_level'
              WHEN ts IS NULL THEN 'missing_timestamp' END AS reject_reason
       FROM decoded)"""

MESSAGE_DECODE_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT msg_partition, msg_offset, parsed, risk_level, count, timestamp FROM classified"""

MESSAGE_REJECTS_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT msg_partition, msg_offset, msg_time, reject_reason, value
FROM classified WHERE reject_reason IS NOT NULL"""

INTAKE_COUNTS_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT msg_partition, COUNT(*) AS received, COUNT(*) FILTER (WHERE parsed) AS parsed,
       COUNT(*) FILTER (WHERE parsed AND reject_reason IS NULL) AS storable
FROM classified GROUP BY msg_partition"""

TIER_KEY_VARIANTS_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT risk_level, COUNT(*) AS messages, risk_level IN ('High Risk', 'Medium Risk', 'Low Risk') AS batch_tier
FROM classified WHERE reject_reason IS NULL GROUP BY risk_level"""

# Last written storable message per level, optionally before a cutoff.
LAST_WRITTEN_SQL = """
latest AS (SELECT risk_level, count, timestamp FROM (
  SELECT risk_level, COALESCE(count, 0) AS count, timestamp,
         ROW_NUMBER() OVER (PARTITION BY risk_level
                            ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) AS rn
  FROM classified WHERE reject_reason IS NULL AND {where}) WHERE rn = 1)"""

LATEST_VIEW_SQL = f"""WITH {DECODED_MESSAGES_SQL}, {LAST_WRITTEN_SQL.format(where='true')}
SELECT * FROM latest"""

LATEST_VIEW_AT_CUTOFF_SQL = f"""WITH {DECODED_MESSAGES_SQL},
{LAST_WRITTEN_SQL.format(where="msg_time < TIMESTAMP '2024-12-01 00:00:00'")}
SELECT * FROM latest"""

RESUMED_VIEW_SQL = f"""{DECODED_MESSAGES_SQL}, {LAST_WRITTEN_SQL.format(where='true')},
resumed AS (
  SELECT COALESCE(l.risk_level, v.risk_level) AS risk_level,
         CASE WHEN l.risk_level IS NOT NULL THEN CAST(l.count AS VARCHAR) ELSE v.count END AS count,
         CASE WHEN l.risk_level IS NOT NULL THEN l.timestamp ELSE v.timestamp END AS timestamp
  FROM latest_view v FULL OUTER JOIN latest l ON l.risk_level = v.risk_level)"""

LATEST_VIEW_RESUME_SQL = f"WITH {RESUMED_VIEW_SQL} SELECT * FROM resumed"

# Leading integer of a trimmed count cell (JavaScript parseInt).
_LEADING_INT_SQL = r"""TRY_CAST(NULLIF(regexp_extract({x}, '^[\s\x0B\p{{Z}}\x{{FEFF}}]*([+-]?[0-9]+)', 1), '') AS BIGINT)"""

MERGED_TOTALS_SQL = f"""{RESUMED_VIEW_SQL},
summary AS (
  SELECT t.risk_level, COUNT(s.tier) AS count
  FROM (VALUES ('High Risk'), ('Medium Risk'), ('Low Risk')) t(risk_level)
  LEFT JOIN (SELECT CASE WHEN date_diff('day', DATE '2025-01-01', membership_end_date) <= 30 THEN 'High Risk'
                         WHEN date_diff('day', DATE '2025-01-01', membership_end_date) <= 90 THEN 'Medium Risk'
                         ELSE 'Low Risk' END AS tier FROM subscribers) s ON s.tier = t.risk_level
  GROUP BY t.risk_level),
totals AS (
  SELECT COALESCE(s.risk_level, r.risk_level) AS risk_level,
         CAST(COALESCE(s.count, 0) AS BIGINT) AS batch_count,
         CASE WHEN r.risk_level IS NULL OR r.count IS NULL THEN CAST(0 AS BIGINT)
              ELSE {_LEADING_INT_SQL.format(x='r.count')} END AS latest_count
  FROM summary s FULL OUTER JOIN resumed r ON r.risk_level = s.risk_level)"""

MERGED_RISK_TOTALS_SQL = f"""WITH {MERGED_TOTALS_SQL}
SELECT risk_level, batch_count, latest_count, batch_count + latest_count AS total_count FROM totals"""

_REQUESTED_LEVELS_SQL = """
req AS (SELECT DISTINCT risk_level FROM lookup_requests
        WHERE route = '/api/risk-level-results' AND risk_level IS NOT NULL AND risk_level <> '')"""

SUMMARY_TIER_LOOKUP_SQL = f"""WITH {MERGED_TOTALS_SQL}, {_REQUESTED_LEVELS_SQL}
SELECT q.risk_level, CAST(COALESCE(s.count, 0) AS BIGINT) AS batch_count
FROM req q LEFT JOIN summary s ON s.risk_level = q.risk_level"""

LATEST_TIER_LOOKUP_SQL = f"""WITH {RESUMED_VIEW_SQL}, {_REQUESTED_LEVELS_SQL}
SELECT q.risk_level,
       CASE WHEN r.risk_level IS NULL OR r.count IS NULL THEN CAST(0 AS BIGINT)
            ELSE {_LEADING_INT_SQL.format(x='r.count')} END AS latest_count
FROM req q LEFT JOIN resumed r ON r.risk_level = q.risk_level"""

RISK_TOTAL_REQUESTS_SQL = f"""WITH {MERGED_TOTALS_SQL}
SELECT q.request_id, q.risk_level,
       CASE WHEN t.risk_level IS NULL THEN CAST(0 AS BIGINT) ELSE t.batch_count + t.latest_count END AS total_count
FROM lookup_requests q LEFT JOIN totals t ON t.risk_level = q.risk_level
WHERE q.route = '/api/risk-level-results' AND q.risk_level IS NOT NULL AND q.risk_level <> ''"""

RISK_REQUESTS_AS_SERVED_SQL = f"""WITH {MERGED_TOTALS_SQL},
written AS (SELECT risk_level, msg_time, CAST(COALESCE(count, 0) AS VARCHAR) AS count, timestamp
            FROM classified WHERE reject_reason IS NULL
            QUALIFY ROW_NUMBER() OVER (PARTITION BY risk_level, msg_time ORDER BY msg_partition DESC, msg_offset DESC) = 1),
asked AS (SELECT * FROM lookup_requests WHERE route = '/api/risk-level-results' AND risk_level <> ''),
seen AS (SELECT q.request_id, q.risk_level, w.risk_level IS NOT NULL AS found, w.count, w.timestamp
         FROM asked q ASOF LEFT JOIN written w ON q.risk_level = w.risk_level AND q.requested_at > w.msg_time),
told AS (SELECT q.request_id, q.risk_level, CASE WHEN found THEN q.count ELSE v.count END AS count,
                CASE WHEN found THEN q.timestamp ELSE v.timestamp END AS latest_timestamp
         FROM seen q LEFT JOIN latest_view v ON v.risk_level = q.risk_level),
counted AS (SELECT *, CASE WHEN count IS NULL THEN 0 ELSE {_LEADING_INT_SQL.format(x='count')} END AS latest_count FROM told)
SELECT c.request_id, c.risk_level, c.latest_count, c.latest_timestamp, c.latest_count + COALESCE(s.count, 0) AS total_count
FROM counted c LEFT JOIN summary s ON s.risk_level = c.risk_level"""

REJECTS_BY_DAY_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT CAST(msg_time AS DATE) AS day, reject_reason, COUNT(*) AS messages
FROM classified WHERE reject_reason IS NOT NULL GROUP BY ALL"""

LATEST_BY_DAY_SQL = f"""WITH {DECODED_MESSAGES_SQL},
d AS (SELECT CAST(msg_time AS DATE) AS day, risk_level, COALESCE(count, 0) AS count, timestamp,
             COUNT(*) OVER (PARTITION BY CAST(msg_time AS DATE), risk_level) AS messages,
             ROW_NUMBER() OVER (PARTITION BY CAST(msg_time AS DATE), risk_level
                                ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) AS rn
      FROM classified WHERE reject_reason IS NULL)
SELECT day, risk_level, count, timestamp, messages FROM d WHERE rn = 1"""
