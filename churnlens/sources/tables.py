"""Loading the stored tables and writing materialised ones.

Every table lives at ``<data_dir>/<name>.parquet``.  Reads are lazy, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SUBSCRIBERS = "subscribers"
EXPORT_LINES = "export_lines"
PROFILE_CELLS = "profile_cells"
SUBMISSIONS = "submissions"
RISK_MESSAGES = "risk_messages"
LATEST_VIEW = "latest_view"
LOOKUP_REQUESTS = "lookup_requests"

# Column order of the subscriber table (and of each export line's fields).
SUBSCRIBER_COLUMNS = (
    ("user_id", "bigint"), ("name", "string"), ("email_address", "string"),
    ("username", "string"), ("date_of_birth", "date"), ("gender", "string"),
    ("location", "string"), ("membership_start_date", "date"),
    ("membership_end_date", "date"), ("subscription_plan", "string"),
    ("payment_information", "string"), ("renewal_status", "string"),
    ("usage_frequency", "string"), ("purchase_history", "string"),
    ("favorite_genres", "string"), ("devices_used", "string"),
    ("engagement_metrics", "string"), ("feedback_ratings", "float"),
    ("customer_support_interactions", "int"),
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(path: str) -> str:
    """A path the streaming file source accepts.

    The file source lists a folder; a single Parquet file is turned into a
    one-file glob of itself so that it can be streamed too.
    """
    if path.startswith("file:") or "://" not in path:
        local = path[5:] if path.startswith("file:") else path
        if os.path.isfile(local):
            return path[:-1] + "[" + path[-1] + "]"
    return path


def materialize(df: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as written.

    The default mode fails when the target already exists, so a rebuild
    never silently replaces a table that readers use.  Reading the written
    files back cuts the lineage: later steps start from the table.
    """
    df.write.mode(mode).parquet(target)
    return df.sparkSession.read.parquet(target)


def save_named(df: DataFrame, name: str, target: str) -> DataFrame:
    """Write ``df`` to the new folder ``target`` as the catalog table ``name`` and return that table.

    Any job that shares the catalog opens it by its name.  Fails if the name is taken.
    """
    df.write.mode("errorifexists").option("path", target).saveAsTable(name)
    return df.sparkSession.table(name)
