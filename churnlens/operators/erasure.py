"""Erasing users who have left from the profile store and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.plans.joins import join_small


def departed_keys(cells: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Row keys of the store, with their number of cells, that equal none of ``user_ids(user_id)`` as decimal text."""
    known = user_ids.where("user_id IS NOT NULL").select(F.col("user_id").cast("string").alias("row_key")).distinct()
    return cells.groupBy("row_key").agg(F.count("*").alias("cells_removed")).join(known, "row_key", "left_anti")


def without_keys(cells: DataFrame, departed: DataFrame) -> DataFrame:
    """The store without any cell of the departed keys."""
    return join_small(cells, departed.select("row_key"), "row_key", "left_anti")


def cleared_requests(requests: DataFrame, departed: DataFrame) -> DataFrame:
    """The request log with departed user keys made NULL; all requests stay."""
    gone = departed.select(F.col("row_key").alias("user_key"), F.lit(True).alias("gone"))
    marked = join_small(requests, gone, "user_key", "left")
    return marked.withColumn("user_key", F.when(F.col("gone").isNull(), F.col("user_key"))).select(requests.columns)
