"""Jobs that answer the logged lookup requests in bulk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.jobs.messages import merged_risk_totals
from churnlens.operators import serving
from churnlens.operators.sketches import frequent_items
from churnlens.sources.tables import LOOKUP_REQUESTS, PROFILE_CELLS, load

TOP_KEYS = 20
# Heavy hitters are keys with at least 1% of user requests; the sketch
# reports estimates of at least 0.75%, halfway to the 0.5% floor.
HOT_KEY_SHARE = 0.0075


def profile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile request with the stored profile of its exact key."""
    return serving.profile_requests(load(spark, data_dir, LOOKUP_REQUESTS),
                                    load(spark, data_dir, PROFILE_CELLS))


def recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recommendation request for a known key, with its sentence."""
    return serving.recommendation_requests(load(spark, data_dir, LOOKUP_REQUESTS),
                                           load(spark, data_dir, PROFILE_CELLS))


def unknown_key_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per user key that finds no stored profile."""
    return serving.unknown_key_requests(load(spark, data_dir, LOOKUP_REQUESTS),
                                        load(spark, data_dir, PROFILE_CELLS))


def request_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per route and answer status."""
    return serving.request_status_counts(load(spark, data_dir, LOOKUP_REQUESTS),
                                         load(spark, data_dir, PROFILE_CELLS))


def request_log_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, risk total and recommendation for every logged request."""
    return serving.answer_requests(load(spark, data_dir, LOOKUP_REQUESTS),
                                   serving.profile_answers(load(spark, data_dir, PROFILE_CELLS)),
                                   merged_risk_totals(spark, data_dir))


def hot_key_lookup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most requested user keys, ranked.

    Counts combine map-side; the top twenty are taken per task and merged
    (a bounded top-k), and only those twenty rows are ranked.
    """
    counts = (serving.user_requests(load(spark, data_dir, LOOKUP_REQUESTS))
              .groupBy("user_key").agg(F.count(F.lit(1)).alias("requests")))
    top = counts.orderBy(F.desc("requests"), F.asc("user_key")).limit(TOP_KEYS)
    rank = F.row_number().over(Window.orderBy(F.desc("requests"), F.asc("user_key")))
    return top.select(rank.cast("int").alias("rank"), "user_key", "requests")


def approx_hot_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter user keys with approximate counts, one sketch pass."""
    reqs = serving.user_requests(load(spark, data_dir, LOOKUP_REQUESTS)).select("user_key")
    hot = frequent_items(reqs, "user_key", HOT_KEY_SHARE)
    return hot.select(F.col("value").alias("user_key"), F.col("approx_rows").alias("approx_requests"))


# Expected-result SQL (DuckDB) for the jobs above.

_USER_REQUESTS_SQL = """
ureq AS (SELECT * FROM lookup_requests
         WHERE route IN ('/api/user_behavior', '/api/recommendations')
           AND user_key IS NOT NULL AND user_key <> ''),
keys AS (SELECT DISTINCT row_key FROM profile_cells)"""

UNKNOWN_KEY_REQUESTS_SQL = f"""WITH {_USER_REQUESTS_SQL}
SELECT user_key, COUNT(*) AS requests FROM ureq
WHERE user_key NOT IN (SELECT row_key FROM keys) GROUP BY user_key"""

_STATUS_SQL = """
status AS (
  SELECT q.*,
    CASE WHEN q.route IN ('/api/user_behavior', '/api/recommendations')
              AND (q.user_key IS NULL OR q.user_key = '') THEN 400
         WHEN q.route = '/api/risk-level-results' AND (q.risk_level IS NULL OR q.risk_level = '') THEN 400
         WHEN q.route IN ('/api/user_behavior', '/api/recommendations')
              AND q.user_key NOT IN (SELECT row_key FROM keys) THEN 404
         ELSE 200 END AS status
  FROM lookup_requests q)"""

REQUEST_STATUS_COUNTS_SQL = f"""WITH {_USER_REQUESTS_SQL}, {_STATUS_SQL}
SELECT route, CAST(status AS INTEGER) AS status, COUNT(*) AS requests FROM status GROUP BY ALL"""

HOT_KEYS_SQL = f"""WITH {_USER_REQUESTS_SQL},
c AS (SELECT user_key, COUNT(*) AS requests FROM ureq GROUP BY user_key)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY requests DESC, user_key ASC) AS INTEGER) AS rank, user_key, requests
FROM c ORDER BY requests DESC, user_key ASC LIMIT 20"""


def _serving_sql():
    from churnlens.jobs.messages import MERGED_TOTALS_SQL
    from churnlens.jobs.profiles import FIELDS, PROFILE_RECORDS_SQL
    profile = f"""WITH {PROFILE_RECORDS_SQL}
SELECT q.request_id, q.user_key AS user_id, {", ".join("r." + f for f in FIELDS)}
FROM lookup_requests q JOIN records r ON r.user_id = q.user_key
WHERE q.route = '/api/user_behavior' AND q.user_key IS NOT NULL AND q.user_key <> ''"""
    rec = f"""WITH {PROFILE_RECORDS_SQL}
SELECT q.request_id, q.user_key AS user_id,
       CASE WHEN r.personalized_recommendation IS NULL OR r.personalized_recommendation = ''
            THEN 'No recommendations available.' ELSE r.personalized_recommendation END AS recommendation
FROM lookup_requests q JOIN records r ON r.user_id = q.user_key
WHERE q.route = '/api/recommendations' AND q.user_key IS NOT NULL AND q.user_key <> ''"""
    answers = f"""WITH {MERGED_TOTALS_SQL}, {PROFILE_RECORDS_SQL}, {_USER_REQUESTS_SQL}, {_STATUS_SQL}
SELECT s.request_id, s.route, CAST(s.status AS INTEGER) AS status,
       CASE WHEN s.status = 200 AND s.route = '/api/risk-level-results'
            THEN CASE WHEN t.risk_level IS NULL THEN CAST(0 AS BIGINT) ELSE t.batch_count + t.latest_count END
       END AS risk_total,
       CASE WHEN s.status = 200 AND s.route = '/api/recommendations'
            THEN CASE WHEN r.personalized_recommendation IS NULL OR r.personalized_recommendation = ''
                      THEN 'No recommendations available.' ELSE r.personalized_recommendation END
       END AS recommendation
FROM status s
LEFT JOIN totals t ON s.route = '/api/risk-level-results' AND t.risk_level = s.risk_level
LEFT JOIN records r ON s.route = '/api/recommendations' AND r.user_id = s.user_key"""
    return profile, rec, answers


PROFILE_REQUESTS_SQL, RECOMMENDATION_REQUESTS_SQL, REQUEST_ANSWERS_SQL = _serving_sql()
