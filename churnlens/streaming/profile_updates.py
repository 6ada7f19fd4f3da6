"""Single profiles kept current while subscriber lines stream in.

The store is a table of cells in folders by a hash of the row key.  A line's new cells are
added to the folders of their keys as newer versions, so an update writes
only what it changes, and reading one profile opens one folder.  Which version
is current follows from the line's place in the export, so neither the order
of arrival nor a repeated line matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.functions.text import recommendation_text
from churnlens.operators.analysis import DEFAULT_AS_OF, with_tier
from churnlens.operators.profiles import BY_FIELD, CELL_KEY, current_cells, encode_cells
from churnlens.sources.delimited import parse_lines
from churnlens.streaming.versions import write_once

# Folders of a store.  A store of 10 TB has files of some hundred MB in each.
BUCKETS = 64
CELL_SCHEMA = "row_key string, family string, qualifier string, value binary, file_name string, line_no bigint, bucket int"


def key_bucket(row_key: str | Column) -> Column:
    """The folder that holds a row key."""
    return F.pmod(F.xxhash64(row_key), F.lit(BUCKETS)).cast("int")


def write_base(cells: DataFrame, store_dir: str) -> str:
    """Write the current version of every cell as the start of a store, unless it is there."""
    current = current_cells(cells).select(*CELL_KEY, "value").repartition(key_bucket("row_key"))
    base = current.select(*CELL_KEY, "value", F.lit(None).cast("string").alias("file_name"),
                          F.lit(None).cast("bigint").alias("line_no"), key_bucket("row_key").alias("bucket"))
    return write_once(base.sortWithinPartitions(*CELL_KEY), f"{store_dir}/base", 0, partition_by="bucket")


def profile_changes(lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The cells that export lines write: all fields of the analysis view but the counts per plan.

    Every row is handled by itself, so ``lines`` may be a stream.  Line 1 of a file is its header.
    """
    rows = with_tier(parse_lines(lines.where("line_no > 1")), as_of)
    view = rows.withColumn("personalized_recommendation", recommendation_text("favorite_genres", "devices_used")).withColumns(
        {c: F.lit(None).cast("bigint") for c in ("renew_count", "cancel_count")})
    return encode_cells(view, keep=("file_name", "line_no")).select(
        *CELL_KEY, F.encode("value", "UTF-8").alias("value"), "file_name", "line_no", key_bucket("row_key").alias("bucket"))


def run_profile_updates(lines: DataFrame, store_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start adding the cells of streaming export ``lines`` to the store; the same checkpoint resumes."""
    return (profile_changes(lines).writeStream.format("parquet").partitionBy("bucket").option("path", f"{store_dir}/changes")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "2 seconds"})).start())


def read_store(spark: SparkSession, base: str, store_dir: str, row_key: str | None = None) -> DataFrame:
    """The store's current cells, ``row_key, family, qualifier, value``; with ``row_key`` those of one profile."""
    stored, changes = (spark.read.schema(CELL_SCHEMA).parquet(path) for path in (base, f"{store_dir}/changes"))
    if row_key is not None:
        folder = spark.range(1).select(key_bucket(F.lit(row_key))).first()[0]
        stored, changes = (cells.where((F.col("bucket") == folder) & (F.col("row_key") == row_key)) for cells in (stored, changes))
    # The base has one row per cell, so only changes need a choice, and it combines map-side before both meet.
    latest = changes.groupBy(*BY_FIELD).agg(F.max_by("value", F.struct("file_name", "line_no")).alias("latest"))
    return stored.select(*CELL_KEY, "value").join(latest, [*CELL_KEY], "full").select(*CELL_KEY, F.coalesce("latest", "value").alias("value"))
