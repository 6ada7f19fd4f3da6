"""Batch-layer jobs over the subscriber snapshot and the export drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.functions.tiers import HIGH_RISK
from churnlens.operators import analysis, genres, retention, summary
from churnlens.operators.analysis import DEFAULT_AS_OF
from churnlens.plans.batch_layer import rebuild_from_export
from churnlens.session import run_folder
from churnlens.sources import delimited
from churnlens.sources.tables import EXPORT_LINES, PROFILE_CELLS, SUBSCRIBERS, load, materialize


def subscriber_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to expiry and risk tier of every subscriber row."""
    return analysis.subscriber_risk_tiers(load(spark, data_dir, SUBSCRIBERS), DEFAULT_AS_OF)


def analysis_view_build(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Build the 13-column analysis view and write it as a new table."""
    view = analysis.subscriber_analysis(load(spark, data_dir, SUBSCRIBERS), DEFAULT_AS_OF)
    return materialize(view, f"{run_folder(spark, 'analysis_view', run_dir)}/analysis_view")


def risk_summary_build(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rows per risk tier (three rows), written as a new table."""
    out = summary.risk_summary(load(spark, data_dir, SUBSCRIBERS), DEFAULT_AS_OF)
    return materialize(out, f"{run_folder(spark, 'risk_summary', run_dir)}/risk_summary")


def plan_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, renewals and cancellations per exact plan text."""
    return analysis.plan_status_counts(load(spark, data_dir, SUBSCRIBERS))


def renewal_status_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw status spellings per plan and whether the counts take them."""
    return analysis.renewal_status_variants(load(spark, data_dir, SUBSCRIBERS))


def plan_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation share per folded plan name, with its raw spellings."""
    return analysis.plan_churn_rates(load(spark, data_dir, SUBSCRIBERS))


def tier_member_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, name and email of every High Risk subscriber row."""
    return analysis.subscribers_in_tier(load(spark, data_dir, SUBSCRIBERS), HIGH_RISK, DEFAULT_AS_OF)


def duplicate_user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids on more than one row, with distinct rows and exact repeats."""
    return analysis.duplicate_users(load(spark, data_dir, SUBSCRIBERS))


def tier_plan_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (tier, plan)."""
    return summary.tier_plan_crosstab(load(spark, data_dir, SUBSCRIBERS), DEFAULT_AS_OF)


def tier_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (location, tier) over a skewed location column."""
    return summary.tier_location_counts(load(spark, data_dir, SUBSCRIBERS), DEFAULT_AS_OF)


def risk_summary_over_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tier summary on the first day of each month of 2025."""
    dates = summary.month_starts(DEFAULT_AS_OF, 12)
    return summary.risk_summary_over_dates(load(spark, data_dir, SUBSCRIBERS), dates)


def expiry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memberships ending in each of the next 13 weeks, per plan."""
    return summary.expiry_calendar(load(spark, data_dir, SUBSCRIBERS), DEFAULT_AS_OF)


def plan_retention_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each plan's memberships that survive each length of tenure."""
    return retention.plan_retention_curves(load(spark, data_dir, SUBSCRIBERS), DEFAULT_AS_OF)


def genre_recommendations(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Up to three genres per subscriber that go with the ones they list."""
    return genres.genre_recommendations(load(spark, data_dir, SUBSCRIBERS), run_folder(spark, "genres", run_dir))


def approx_distinct_users_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct subscribers per tier (HyperLogLog++)."""
    return summary.approx_distinct_users_per_tier(load(spark, data_dir, SUBSCRIBERS), DEFAULT_AS_OF)


def approx_expiry_quantiles_per_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days to expiry per plan."""
    return summary.approx_expiry_quantiles_per_plan(load(spark, data_dir, SUBSCRIBERS), DEFAULT_AS_OF)


def export_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The export drop as the typed subscriber table, written as a table."""
    typed = delimited.ingest_export(load(spark, data_dir, EXPORT_LINES))
    return materialize(typed, f"{run_folder(spark, 'export_ingest', run_dir)}/subscribers")


def export_ingest_quoted(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The export drop with quoted fields kept whole, written as a table."""
    typed = delimited.ingest_export(load(spark, data_dir, EXPORT_LINES), quoted=True)
    return materialize(typed, f"{run_folder(spark, 'export_ingest_quoted', run_dir)}/subscribers")


def export_line_quality(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Export lines the positional read cannot take cleanly, quarantined."""
    bad = delimited.line_quality(load(spark, data_dir, EXPORT_LINES))
    return materialize(bad, f"{run_folder(spark, 'export_quarantine', run_dir)}/quarantine")


def batch_rebuild_from_export(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The whole batch layer from the raw export drop; returns the summary."""
    out = run_folder(spark, "batch_rebuild", run_dir)
    return rebuild_from_export(load(spark, data_dir, EXPORT_LINES),
                               load(spark, data_dir, PROFILE_CELLS), out, DEFAULT_AS_OF)


# Expected-result SQL (DuckDB) stating the exact results of the jobs above, over
# the stored tables registered as views under their names.

# Tier of a subscriber row on the batch reference date.
TIER_SQL = r"""CASE WHEN date_diff('day', DATE '2025-01-01', membership_end_date) <= 30 THEN 'High Risk'
     WHEN date_diff('day', DATE '2025-01-01', membership_end_date) <= 90 THEN 'Medium Risk'
     ELSE 'Low Risk' END"""

SUBSCRIBER_RISK_TIERS_SQL = f"""
SELECT user_id, membership_end_date,
       CAST(date_diff('day', DATE '2025-01-01', membership_end_date) AS INTEGER) AS days_to_expiry,
       {TIER_SQL} AS risk_level
FROM subscribers"""

TIER_SUMMARY_SQL = f"""
SELECT t.risk_level, COUNT(s.tier) AS count
FROM (VALUES ('High Risk'), ('Medium Risk'), ('Low Risk')) t(risk_level)
LEFT JOIN (SELECT {TIER_SQL} AS tier FROM subscribers) s ON s.tier = t.risk_level
GROUP BY t.risk_level"""

ANALYSIS_VIEW_SQL = f"""
WITH pc AS (
  SELECT subscription_plan,
         COUNT(*) FILTER (WHERE renewal_status = 'Renewed') AS renew_count,
         COUNT(*) FILTER (WHERE renewal_status = 'Canceled') AS cancel_count
  FROM subscribers GROUP BY subscription_plan)
SELECT s.user_id, s.name, s.email_address, s.location, s.subscription_plan, s.usage_frequency,
       CAST(date_diff('day', DATE '2025-01-01', s.membership_end_date) AS INTEGER) AS days_to_expiry,
       {TIER_SQL.replace('membership_end_date', 's.membership_end_date')} AS risk_level,
       s.favorite_genres, s.devices_used,
       'We recommend more ' || s.favorite_genres || ' content on your ' || s.devices_used
         AS personalized_recommendation,
       pc.renew_count, pc.cancel_count
FROM subscribers s JOIN pc ON s.subscription_plan IS NOT DISTINCT FROM pc.subscription_plan"""

PLAN_STATUS_COUNTS_SQL = """
SELECT subscription_plan, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE renewal_status = 'Renewed') AS renew_count,
       COUNT(*) FILTER (WHERE renewal_status = 'Canceled') AS cancel_count
FROM subscribers GROUP BY subscription_plan"""

RENEWAL_STATUS_VARIANTS_SQL = """
SELECT subscription_plan, renewal_status, COUNT(*) AS rows,
       CASE WHEN renewal_status = 'Renewed' THEN 'renew'
            WHEN renewal_status = 'Canceled' THEN 'cancel' ELSE 'neither' END AS counted_as
FROM subscribers GROUP BY subscription_plan, renewal_status"""

PLAN_CHURN_RATES_SQL = """
SELECT lower(trim(subscription_plan)) AS plan, COUNT(DISTINCT subscription_plan) AS raw_variants,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE renewal_status IN ('Renewed', 'Canceled')) AS labelled,
       COUNT(*) FILTER (WHERE renewal_status = 'Canceled') AS cancelled,
       CASE WHEN COUNT(*) FILTER (WHERE renewal_status IN ('Renewed', 'Canceled')) > 0
            THEN COUNT(*) FILTER (WHERE renewal_status = 'Canceled')
                 / COUNT(*) FILTER (WHERE renewal_status IN ('Renewed', 'Canceled')) END AS churn_rate
FROM subscribers GROUP BY 1"""

HIGH_RISK_MEMBERS_SQL = f"""
SELECT 'High Risk' AS risk_level, user_id, name, email_address
FROM subscribers WHERE {TIER_SQL} = 'High Risk'"""

DUPLICATE_USERS_SQL = """
WITH d AS (SELECT *, COUNT(*) AS n FROM subscribers WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT user_id, CAST(SUM(n) AS BIGINT) AS row_count, COUNT(*) AS distinct_rows,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS exact_repeats
FROM d GROUP BY user_id HAVING SUM(n) >= 2"""

TIER_PLAN_CROSSTAB_SQL = f"""
SELECT {TIER_SQL} AS risk_level, subscription_plan, COUNT(*) AS subscribers
FROM subscribers GROUP BY ALL"""

TIER_LOCATION_COUNTS_SQL = f"""
SELECT location, {TIER_SQL} AS risk_level, COUNT(*) AS subscribers
FROM subscribers GROUP BY ALL"""

MONTHLY_TIER_SUMMARY_SQL = """
WITH d AS (SELECT CAST(range AS DATE) AS as_of
           FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)),
t AS (SELECT * FROM (VALUES ('High Risk'), ('Medium Risk'), ('Low Risk')) v(risk_level)),
x AS (SELECT d.as_of,
             CASE WHEN date_diff('day', d.as_of, s.membership_end_date) <= 30 THEN 'High Risk'
                  WHEN date_diff('day', d.as_of, s.membership_end_date) <= 90 THEN 'Medium Risk'
                  ELSE 'Low Risk' END AS tier
      FROM d CROSS JOIN subscribers s)
SELECT d.as_of, t.risk_level, COUNT(x.tier) AS count
FROM d CROSS JOIN t LEFT JOIN x ON x.as_of = d.as_of AND x.tier = t.risk_level
GROUP BY d.as_of, t.risk_level"""

PLAN_RETENTION_SQL = """
WITH m AS (SELECT subscription_plan,
             date_diff('day', membership_start_date, least(membership_end_date, DATE '2025-01-01')) AS tenure,
             COALESCE(renewal_status = 'Canceled' AND membership_end_date <= DATE '2025-01-01', false) AS lost
           FROM subscribers),
d AS (SELECT subscription_plan, tenure, COUNT(*) AS n, COUNT(*) FILTER (WHERE lost) AS lost
      FROM m WHERE tenure >= 0 GROUP BY ALL),
r AS (SELECT *, SUM(n) OVER (PARTITION BY subscription_plan ORDER BY tenure DESC) AS at_risk FROM d)
SELECT subscription_plan, CAST(tenure AS INTEGER) AS tenure_days, CAST(at_risk AS BIGINT) AS at_risk, lost,
       product(1 - lost / at_risk) OVER (PARTITION BY subscription_plan ORDER BY tenure) AS retained
FROM r WHERE lost > 0"""

GENRE_RECOMMENDATIONS_SQL = r"""
WITH parts AS (SELECT user_id, unnest(regexp_split_to_array(favorite_genres, '[;,]')) AS part
               FROM subscribers WHERE user_id IS NOT NULL),
g AS (SELECT DISTINCT user_id, regexp_replace(part, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS genre FROM parts),
likes AS (SELECT * FROM g WHERE genre <> ''),
together AS (SELECT a.genre AS has, b.genre, COUNT(*) AS n FROM likes a JOIN likes b USING (user_id) GROUP BY ALL),
scores AS (SELECT l.user_id, t.genre, CAST(SUM(t.n) AS BIGINT) AS score FROM likes l JOIN together t ON t.has = l.genre
           WHERE NOT EXISTS (FROM likes x WHERE x.user_id = l.user_id AND x.genre = t.genre) GROUP BY ALL)
SELECT user_id, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY score DESC, genre) AS INTEGER) AS rank, genre, score
FROM scores QUALIFY rank <= 3"""

EXPIRY_CALENDAR_SQL = """
SELECT DATE '2025-01-01' + CAST(7 * floor(date_diff('day', DATE '2025-01-01', membership_end_date) / 7) AS INTEGER)
         AS week_start,
       subscription_plan, COUNT(*) AS expiring,
       COUNT(*) FILTER (WHERE renewal_status = 'Canceled') AS cancelled
FROM subscribers
WHERE membership_end_date >= DATE '2025-01-01' AND membership_end_date < DATE '2025-01-01' + 91
GROUP BY ALL"""

# Export lines split by position: header (smallest line per file) and empty
# lines dropped, \N as NULL.
EXPORT_FIELDS_SQL = r"""
h AS (SELECT file_name, MIN(line_no) AS header_no FROM export_lines GROUP BY file_name),
f AS (SELECT e.file_name, e.line_no, e.line,
             list_transform(string_split(e.line, ','), lambda x: CASE WHEN x = '\N' THEN NULL ELSE x END) AS f,
             len(string_split(e.line, ',')) AS n_fields
      FROM export_lines e JOIN h ON h.file_name = e.file_name
      WHERE e.line_no <> h.header_no)"""

EXPORT_INT_SQL = r"TRY_CAST(regexp_extract({x}, '^([+-]?[0-9]+)(\.[0-9]+)?\z', 1) AS {t})"
EXPORT_DATE_SQL = r"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END"
EXPORT_FLOAT_SQL = r"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST({x} AS FLOAT) END"

EXPORT_TYPED_SQL = f"""
p AS (SELECT file_name, line_no,
  {EXPORT_INT_SQL.format(x='f[1]', t='BIGINT')} AS user_id, f[2] AS name, f[3] AS email_address,
  f[4] AS username, {EXPORT_DATE_SQL.format(x='f[5]')} AS date_of_birth, f[6] AS gender,
  f[7] AS location, {EXPORT_DATE_SQL.format(x='f[8]')} AS membership_start_date,
  {EXPORT_DATE_SQL.format(x='f[9]')} AS membership_end_date, f[10] AS subscription_plan,
  f[11] AS payment_information, f[12] AS renewal_status, f[13] AS usage_frequency,
  f[14] AS purchase_history, f[15] AS favorite_genres, f[16] AS devices_used,
  f[17] AS engagement_metrics, {EXPORT_FLOAT_SQL.format(x='f[18]')} AS feedback_ratings,
  {EXPORT_INT_SQL.format(x='f[19]', t='INTEGER')} AS customer_support_interactions
FROM f WHERE line <> '')"""

EXPORT_INGEST_SQL = f"WITH {EXPORT_FIELDS_SQL},{EXPORT_TYPED_SQL} SELECT * FROM p"

# Fields between double quotes are kept whole.
_QUOTED_SPLIT_SQL = r"""list_transform(
  regexp_extract_all(e.line || ',', '("[^"]*(?:""[^"]*)*"|[^,]*),', 1),
  lambda t: CASE WHEN regexp_full_match(t, '(?s)"[^"]*(""[^"]*)*"') THEN replace(t[2:-2], '""', '"') ELSE t END)"""
EXPORT_INGEST_QUOTED_SQL = EXPORT_INGEST_SQL.replace("string_split(e.line, ',')", _QUOTED_SPLIT_SQL)

_BAD_VALUE_SQL = " OR ".join(
    f"(f[{i}] IS NOT NULL AND f[{i}] <> '' AND {expr.format(x=f'f[{i}]', t=t)} IS NULL)"
    for i, expr, t in [(5, EXPORT_DATE_SQL, None), (8, EXPORT_DATE_SQL, None),
                       (9, EXPORT_DATE_SQL, None), (18, EXPORT_FLOAT_SQL, None),
                       (19, EXPORT_INT_SQL, "INTEGER")])

EXPORT_LINE_QUALITY_SQL = f"""
WITH {EXPORT_FIELDS_SQL},
r AS (SELECT file_name, line_no, CAST(n_fields AS INTEGER) AS n_fields,
  CASE WHEN line = '' THEN 'blank'
       WHEN n_fields <> 19 THEN 'field_count'
       WHEN f[1] IS NULL OR f[1] = '' OR {EXPORT_INT_SQL.format(x='f[1]', t='BIGINT')} IS NULL THEN 'bad_user_id'
       WHEN {_BAD_VALUE_SQL} THEN 'bad_value' END AS reason
  FROM f)
SELECT file_name, line_no, reason, n_fields FROM r WHERE reason IS NOT NULL"""

EXPORT_TIER_SUMMARY_SQL = f"""
WITH {EXPORT_FIELDS_SQL},{EXPORT_TYPED_SQL}
SELECT t.risk_level, COUNT(s.tier) AS count
FROM (VALUES ('High Risk'), ('Medium Risk'), ('Low Risk')) t(risk_level)
LEFT JOIN (SELECT {TIER_SQL} AS tier FROM p) s ON s.tier = t.risk_level
GROUP BY t.risk_level"""
