"""Jobs over captured risk submissions and the submit path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import latest, submissions
from churnlens.session import run_folder
from churnlens.sources.tables import SUBMISSIONS, load
from churnlens.sources.topic import publish, read_topic

# The submit path publishes in capture order: the topic offset decides.
PUBLISH_ORDER = ("msg_offset",)


def submission_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the form handler accepts each captured row."""
    return submissions.submission_validation(load(spark, data_dir, SUBMISSIONS))


def submission_count_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer each submission's count text publishes."""
    return submissions.submission_count_parse(load(spark, data_dir, SUBMISSIONS))


def count_reset_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted submissions that publish a null count."""
    return submissions.count_reset_submissions(load(spark, data_dir, SUBMISSIONS))


def _publish_all(spark: SparkSession, data_dir: str, job: str, run_dir: str | None = None) -> str:
    topic = f"{run_folder(spark, job, run_dir)}/topic"
    records = submissions.as_topic_records(submissions.submission_messages(load(spark, data_dir, SUBMISSIONS)))
    publish(records, topic)
    return topic


def submission_publish(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Publish accepted submissions to the topic; returns what was written."""
    topic = _publish_all(spark, data_dir, "submission_publish", run_dir)
    return read_topic(spark, topic).select(F.col("msg_offset").alias("seq"), "value")


def submission_to_latest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Publish accepted submissions, consume the topic, and return the
    latest count per risk level."""
    topic = _publish_all(spark, data_dir, "submission_to_latest", run_dir)
    view = latest.rebuild_latest(read_topic(spark, topic), PUBLISH_ORDER)
    return view.select("risk_level", "count", "timestamp")


# Expected-result SQL (DuckDB) for the jobs above.

_LEADING_DIGITS_SQL = r"regexp_extract({x}, '^[\s\x0B\p{{Z}}\x{{FEFF}}]*([+-]?[0-9]+)', 1)"
LEADING_INT_SQL = f"TRY_CAST(NULLIF({_LEADING_DIGITS_SQL}, '') AS BIGINT)"

SUBMISSION_VALIDATION_SQL = """
SELECT seq, COALESCE(risk_level <> '' AND count_text <> '', false) AS accepted FROM submissions"""

SUBMISSION_COUNT_PARSE_SQL = f"""
SELECT seq, count_text, {LEADING_INT_SQL.format(x='count_text')} AS count FROM submissions"""

_ACCEPTED_SQL = """
acc AS (SELECT DISTINCT seq, risk_level, count_text, submitted_at FROM submissions
        WHERE risk_level IS NOT NULL AND risk_level <> '' AND count_text IS NOT NULL AND count_text <> '')"""

COUNT_RESET_SQL = rf"""WITH {_ACCEPTED_SQL}
SELECT * FROM acc WHERE NOT regexp_matches(count_text, '^[\s\x0B\p{{Z}}\x{{FEFF}}]*[+-]?[0-9]')"""


def _json_string_sql(x: str) -> str:
    out = f"replace(replace({x}, '\\', '\\\\'), '\"', '\\\"')"
    short = {8: "\\b", 9: "\\t", 10: "\\n", 12: "\\f", 13: "\\r"}
    for code in range(32):
        out = f"replace({out}, chr({code}), '{short.get(code, '\\u%04x' % code)}')"
    return f"'\"' || {out} || '\"'"


SUBMISSION_PUBLISH_SQL = rf"""WITH {_ACCEPTED_SQL}
SELECT seq,
  '{{"risk_level":' || {_json_string_sql('risk_level')} || ',"count":' ||
  CASE WHEN {_LEADING_DIGITS_SQL.format(x='count_text')} = '' THEN 'null'
       ELSE COALESCE(CAST(TRY_CAST({_LEADING_DIGITS_SQL.format(x='count_text')} AS DECIMAL(38, 0)) AS VARCHAR),
                     regexp_replace({_LEADING_DIGITS_SQL.format(x='count_text')}, '^\+?(-?)0*([0-9])', '\1\2')) END ||
  ',"timestamp":"' || strftime(submitted_at, '%Y-%m-%dT%H:%M:%S.%g') || 'Z"}}' AS value
FROM acc"""

SUBMISSION_TO_LATEST_SQL = f"""WITH {_ACCEPTED_SQL},
c AS (SELECT seq, risk_level, submitted_at, {LEADING_INT_SQL.format(x='count_text')} AS n,
             {_LEADING_DIGITS_SQL.format(x='count_text')} <> '' AS has_digits FROM acc),
ok AS (SELECT * FROM c WHERE NOT has_digits OR n BETWEEN -2147483648 AND 2147483647),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY risk_level ORDER BY seq DESC) AS rn FROM ok)
SELECT risk_level, CAST(COALESCE(n, 0) AS INTEGER) AS count,
       strftime(submitted_at, '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS timestamp
FROM w WHERE rn = 1"""
