"""Jobs that follow or apply changes: subscriber histories, export drift, live
profile updates, erasure of departed users and alerts on jumping counts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnlens.jobs.batch import ANALYSIS_VIEW_SQL, EXPORT_FIELDS_SQL, EXPORT_TYPED_SQL
from churnlens.jobs.messages import DECODED_MESSAGES_SQL
from churnlens.jobs.profiles import CURRENT_CELLS_SQL, FIELD_FAMILY
from churnlens.operators.alerts import risk_spikes
from churnlens.operators.drift import COMPARED, column_drift
from churnlens.operators.erasure import cleared_requests, departed_keys, without_keys
from churnlens.operators.history import DETAILS, subscriber_history
from churnlens.operators.latest import storable
from churnlens.session import run_folder
from churnlens.sources.delimited import ingest_export
from churnlens.sources.tables import (EXPORT_LINES, LOOKUP_REQUESTS, PROFILE_CELLS, RISK_MESSAGES, SUBSCRIBERS, load, materialize,
                                      save_named, stream_path, table_path)
from churnlens.sources.topic import MAX_BYTES, read_topic_stream
from churnlens.streaming.profile_updates import read_store, run_profile_updates, write_base
from churnlens.streaming.versions import committed_versions, write_version

DRAIN = {"availableNow": True}


def subscriber_history_build(spark: SparkSession, data_dir: str, run_dir: str | None = None, table: str | None = None) -> DataFrame:
    """Every subscriber's dated history over the files of the export drop.

    It is saved as the catalog table ``table``, by default under a new name, for later jobs to open.
    """
    folder = run_folder(spark, "subscriber_history", run_dir)
    history = subscriber_history(ingest_export(load(spark, data_dir, EXPORT_LINES)))
    return save_named(history, table or f"subscriber_history_{uuid.uuid4().hex[:12]}", f"{folder}/subscriber_history")


def export_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the new export drop differs from the current subscribers, per column."""
    return column_drift(load(spark, data_dir, SUBSCRIBERS), ingest_export(load(spark, data_dir, EXPORT_LINES)))


def profile_live_update(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Apply the export lines to the profile store as they stream in; returns the whole store.

    The same ``run_dir`` resumes after the last line applied.
    """
    run = run_folder(spark, "profile_updates", run_dir)
    base = write_base(load(spark, data_dir, PROFILE_CELLS), f"{run}/store")
    lines = (spark.readStream.schema(load(spark, data_dir, EXPORT_LINES).schema).option("maxBytesPerTrigger", str(MAX_BYTES))
             .parquet(stream_path(table_path(data_dir, EXPORT_LINES))))
    run_profile_updates(lines, f"{run}/store", f"{run}/checkpoint", DRAIN).awaitTermination()
    return read_store(spark, base, f"{run}/store")


def departed_user_erasure(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Remove users in neither the snapshot nor the export from the profile store and the request log.

    Writes ``departed``, ``profile_cells`` and ``lookup_requests``; returns what was removed per key.
    """
    run = run_folder(spark, "erasure", run_dir)
    cells, requests = load(spark, data_dir, PROFILE_CELLS), load(spark, data_dir, LOOKUP_REQUESTS)
    users = load(spark, data_dir, SUBSCRIBERS).select("user_id").union(ingest_export(load(spark, data_dir, EXPORT_LINES)).select("user_id"))
    departed = materialize(departed_keys(cells, users), f"{run}/departed")
    materialize(without_keys(cells, departed), f"{run}/profile_cells")
    materialize(cleared_requests(requests, departed), f"{run}/lookup_requests")
    asked = requests.groupBy("user_key").count().withColumnRenamed("user_key", "row_key")
    return departed.join(asked, "row_key", "left").selectExpr("row_key", "cells_removed", "coalesce(count, 0L) AS requests_cleared")


def risk_spike_alerts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Alerts for messages whose count is far above their level's past week.

    The topic is read as a stream into a table of decoded messages, each once; the alerts follow from all
    of it, since a partition that is read late can still add to another's past.  The same ``run_dir`` resumes.
    """
    run = run_folder(spark, "spike_alerts", run_dir)
    messages = storable(read_topic_stream(spark, table_path(data_dir, RISK_MESSAGES))).select(
        "msg_partition", "msg_offset", "msg_time", "risk_level", "count")
    query = (messages.writeStream.format("parquet").option("path", f"{run}/messages").option("checkpointLocation", f"{run}/checkpoint")
             .trigger(**DRAIN).start())
    query.awaitTermination()
    alerts = risk_spikes(spark.read.schema(messages.schema).parquet(f"{run}/messages"))
    return spark.read.parquet(write_version(alerts, f"{run}/alerts", len(committed_versions(spark, f"{run}/alerts"))))


# Expected-result SQL (DuckDB) for the jobs above.

_EXPORT_SQL = f"{EXPORT_FIELDS_SQL}, {EXPORT_TYPED_SQL}"

SUBSCRIBER_HISTORY_SQL = f"""WITH {_EXPORT_SQL},
last_rows AS (SELECT *, row({", ".join(DETAILS)}) AS details FROM p WHERE user_id IS NOT NULL
              QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id, file_name ORDER BY line_no DESC) = 1),
changes AS (SELECT * FROM last_rows WINDOW w AS (PARTITION BY user_id ORDER BY file_name)
            QUALIFY ROW_NUMBER() OVER w = 1 OR details IS DISTINCT FROM LAG(details) OVER w)
SELECT user_id, ROW_NUMBER() OVER w AS version, file_name AS valid_from, LEAD(file_name) OVER w AS valid_to, {", ".join(DETAILS)}
FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY file_name)"""

EXPORT_DRIFT_SQL = f"WITH {_EXPORT_SQL}\n" + " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, SUM(ABS(b - n)) / 2 AS drift, SUM(b) FILTER (WHERE v = '') AS missing_before, SUM(n) FILTER (WHERE v = '') AS missing_now
FROM (SELECT v, SUM(b) / (SELECT COUNT(*) FROM subscribers) AS b, SUM(n) / (SELECT COUNT(*) FROM p) AS n
      FROM (SELECT '' AS v, 0 AS b, 0 AS n UNION ALL SELECT COALESCE(CAST({c} AS VARCHAR), ''), 1, 0 FROM subscribers
            UNION ALL SELECT COALESCE(CAST({c} AS VARCHAR), ''), 0, 1 FROM p) GROUP BY v)""" for c in COMPARED)

_UPDATED = [f for f in FIELD_FAMILY if f not in ("renew_count", "cancel_count")]
PROFILE_LIVE_UPDATE_SQL = f"""WITH {_EXPORT_SQL}, subscribers AS (SELECT * FROM p), {CURRENT_CELLS_SQL},
view_rows AS ({ANALYSIS_VIEW_SQL.replace("SELECT s.user_id,", "SELECT s.file_name, s.line_no, s.user_id,")}),
written AS ({" UNION ALL ".join(
    f"SELECT CAST(user_id AS VARCHAR) AS row_key, '{FIELD_FAMILY[f]}' AS family, '{f}' AS qualifier, "
    f"encode(CAST(last({f} ORDER BY file_name, line_no) AS VARCHAR)) AS value "
    f"FROM view_rows WHERE user_id IS NOT NULL AND {f} IS NOT NULL GROUP BY user_id" for f in _UPDATED)})
SELECT row_key, family, qualifier, COALESCE(w.value, c.value) AS value
FROM cur c FULL JOIN written w USING (row_key, family, qualifier)"""

DEPARTED_USERS_SQL = f"""WITH {_EXPORT_SQL},
known AS (SELECT CAST(user_id AS VARCHAR) AS k FROM subscribers WHERE user_id IS NOT NULL UNION SELECT CAST(user_id AS VARCHAR) FROM p WHERE user_id IS NOT NULL)
SELECT row_key, COUNT(*) AS cells_removed, (SELECT COUNT(*) FROM lookup_requests r WHERE r.user_key = c.row_key) AS requests_cleared
FROM profile_cells c WHERE row_key NOT IN (SELECT k FROM known) GROUP BY row_key"""

RISK_SPIKES_SQL = f"""WITH {DECODED_MESSAGES_SQL},
past AS (SELECT msg_partition, msg_offset, msg_time, risk_level, count, COUNT(*) OVER week AS past_messages, SUM(count) OVER week AS past_sum
         FROM classified WHERE reject_reason IS NULL
         WINDOW week AS (PARTITION BY risk_level ORDER BY msg_time RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT msg_partition, msg_offset, msg_time, risk_level, count, past_messages, past_sum / past_messages AS past_average
FROM past WHERE past_messages >= 10 AND past_sum > 0 AND count * past_messages > 5 * past_sum"""
