"""Jobs over the profile store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import profiles
from churnlens.operators.analysis import DEFAULT_AS_OF, subscriber_analysis
from churnlens.plans.batch_layer import reload_profiles_by_file
from churnlens.session import run_folder
from churnlens.sources.tables import EXPORT_LINES, PROFILE_CELLS, SUBSCRIBERS, load, materialize


def profile_store_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every cell."""
    return profiles.current_cells(load(spark, data_dir, PROFILE_CELLS))


def profile_records_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat record of trimmed text per row key."""
    return profiles.profile_records(load(spark, data_dir, PROFILE_CELLS))


def profile_report_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printable profiles with a dash for missing fields."""
    return profiles.profile_report(profiles.profile_records(load(spark, data_dir, PROFILE_CELLS)))


def profile_cell_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cells with invalid UTF-8, padding or an unknown family."""
    return profiles.cell_anomalies(load(spark, data_dir, PROFILE_CELLS))


def new_profile_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    view = subscriber_analysis(load(spark, data_dir, SUBSCRIBERS), DEFAULT_AS_OF)
    return profiles.encode_cells(view)


def profile_cells_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis view of the snapshot as text cells."""
    return new_profile_cells(spark, data_dir)


def profile_store_load(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Upsert the snapshot's analysis view into the store; writes the
    updated store and returns it."""
    store = profiles.upsert_cells(load(spark, data_dir, PROFILE_CELLS), new_profile_cells(spark, data_dir))
    return materialize(store, f"{run_folder(spark, 'profile_store', run_dir)}/profile_store")


def profile_reload_chain(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Replay the export drop file by file into the store."""
    return reload_profiles_by_file(spark, load(spark, data_dir, EXPORT_LINES),
                                   load(spark, data_dir, PROFILE_CELLS),
                                   run_folder(spark, "profile_reload", run_dir), DEFAULT_AS_OF)


def profile_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field, how the stored cells compare with the snapshot's analysis view."""
    return profiles.audit_store(load(spark, data_dir, PROFILE_CELLS), new_profile_cells(spark, data_dir))


def tier_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers per (stored tier, new tier)."""
    records = profiles.profile_records(load(spark, data_dir, PROFILE_CELLS), ("risk_level",))
    return profiles.tier_migration(load(spark, data_dir, SUBSCRIBERS), records, DEFAULT_AS_OF)




# Expected-result SQL (DuckDB) for the jobs above.

CURRENT_CELLS_SQL = """
cur AS (SELECT row_key, family, qualifier, arg_max(value, cell_ts) AS value, MAX(cell_ts) AS cell_ts
        FROM profile_cells GROUP BY row_key, family, qualifier)"""

PROFILE_SNAPSHOT_SQL = f"WITH {CURRENT_CELLS_SQL} SELECT * FROM cur"

# Served text of a cell: UTF-8 with invalid bytes replaced, then trimmed.
CELL_TEXT_SQL = r"""regexp_replace(
  COALESCE(try(decode({v})), regexp_replace(CAST({v} AS VARCHAR), '\\x[89A-F][0-9A-F]', '�', 'g')),
  '^[\s\x0B\p{{Z}}\x{{FEFF}}]+|[\s\x0B\p{{Z}}\x{{FEFF}}]+$', '', 'g')"""

FIELDS = ("name", "email_address", "location", "subscription_plan", "usage_frequency",
           "days_to_expiry", "risk_level", "favorite_genres", "devices_used",
           "personalized_recommendation", "renew_count", "cancel_count")

PROFILE_RECORDS_SQL = f"""{CURRENT_CELLS_SQL},
win AS (SELECT row_key, qualifier, value FROM (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY row_key, qualifier ORDER BY family DESC) AS rn FROM cur)
        WHERE rn = 1),
txt AS (SELECT row_key, qualifier, {CELL_TEXT_SQL.format(v='value')} AS v FROM win),
records AS (
  SELECT k.row_key AS user_id,
         {", ".join(f"MAX(v) FILTER (WHERE qualifier = '{q}') AS {q}" for q in FIELDS)}
  FROM (SELECT DISTINCT row_key FROM profile_cells) k LEFT JOIN txt ON txt.row_key = k.row_key
  GROUP BY k.row_key)"""

PROFILE_RECORDS_DECODE_SQL = f"WITH {PROFILE_RECORDS_SQL} SELECT * FROM records"

PROFILE_REPORT_SQL = f"""WITH {PROFILE_RECORDS_SQL}
SELECT user_id, {", ".join(f"CASE WHEN {q} IS NULL OR {q} = '' THEN '-' ELSE {q} END AS {q}" for q in FIELDS)}
FROM records"""

CELL_ANOMALIES_SQL = rf"""WITH {CURRENT_CELLS_SQL},
a AS (SELECT row_key, family, qualifier,
        CASE WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
             WHEN regexp_matches(try(decode(value)), '^[\s\x0B\p{{Zs}}\x{{FEFF}}]|[\s\x0B\p{{Zs}}\x{{FEFF}}]$') THEN 'padded'
             WHEN family NOT IN ('info', 'subscription', 'preferences', 'metrics') THEN 'unknown_family'
        END AS anomaly
      FROM cur)
SELECT * FROM a WHERE anomaly IS NOT NULL"""

FIELD_FAMILY = {"name": "info", "email_address": "info", "location": "info",
           "subscription_plan": "subscription", "usage_frequency": "subscription",
           "days_to_expiry": "subscription", "risk_level": "subscription",
           "favorite_genres": "preferences", "devices_used": "preferences",
           "personalized_recommendation": "preferences", "renew_count": "metrics",
           "cancel_count": "metrics"}


def _encode_cells_sql() -> str:
    from churnlens.jobs.batch import ANALYSIS_VIEW_SQL
    parts = [f"SELECT CAST(user_id AS VARCHAR) AS row_key, '{FIELD_FAMILY[q]}' AS family, '{q}' AS qualifier, "
             f"CAST({q} AS VARCHAR) AS value FROM v WHERE user_id IS NOT NULL AND {q} IS NOT NULL"
             for q in FIELDS]
    return f"WITH v AS ({ANALYSIS_VIEW_SQL})\n" + "\nUNION ALL\n".join(parts)


PROFILE_CELLS_ENCODE_SQL = _encode_cells_sql()

PROFILE_STORE_AUDIT_SQL = f"""WITH {CURRENT_CELLS_SQL},
expected AS (SELECT row_key, family, qualifier, list(encode(value)) AS texts FROM ({PROFILE_CELLS_ENCODE_SQL}) GROUP BY ALL),
pairs AS (SELECT COALESCE(e.family, c.family) AS family, COALESCE(e.qualifier, c.qualifier) AS qualifier, e.texts, c.value
          FROM expected e FULL JOIN cur c ON e.row_key = c.row_key AND e.family = c.family AND e.qualifier = c.qualifier)
SELECT family, qualifier, COUNT(*) FILTER (WHERE list_contains(texts, value)) AS matching,
       COUNT(*) FILTER (WHERE NOT list_contains(texts, value)) AS differing,
       COUNT(*) FILTER (WHERE value IS NULL) AS missing, COUNT(*) FILTER (WHERE texts IS NULL) AS left_over
FROM pairs GROUP BY ALL"""

TIER_MIGRATION_SQL = f"""WITH {PROFILE_RECORDS_SQL},
s AS (SELECT CAST(user_id AS VARCHAR) AS k,
             CASE WHEN date_diff('day', DATE '2025-01-01', membership_end_date) <= 30 THEN 'High Risk'
                  WHEN date_diff('day', DATE '2025-01-01', membership_end_date) <= 90 THEN 'Medium Risk'
                  ELSE 'Low Risk' END AS new_risk_level
      FROM subscribers WHERE user_id IS NOT NULL)
SELECT CASE WHEN r.user_id IS NULL THEN 'none' ELSE r.risk_level END AS old_risk_level,
       s.new_risk_level, COUNT(*) AS subscribers
FROM s LEFT JOIN records r ON r.user_id = s.k
GROUP BY ALL"""
