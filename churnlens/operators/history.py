"""Each subscriber's dated history from successive export files.

A user's rows of one file are reduced to the last one before any window runs,
so a window holds at most one row per user and file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlens.sources.tables import SUBSCRIBER_COLUMNS

DETAILS = tuple(name for name, _ in SUBSCRIBER_COLUMNS if name != "user_id")


def _details() -> Column:
    return F.struct(*[F.col(c) for c in DETAILS])


def _versions(states: DataFrame) -> DataFrame:
    """Number the states that differ from the one before; ``states`` has one row per user and ``valid_from``."""
    in_time = Window.partitionBy("user_id").orderBy("valid_from")
    before = F.lag(_details()).over(in_time)
    changed = (states.withColumn("first", F.row_number().over(in_time) == 1).withColumn("same", before.eqNullSafe(_details()))
               .where("first OR NOT same"))
    number = F.row_number().over(in_time) + F.coalesce(F.min("version").over(in_time) - 1, F.lit(0))
    return changed.select("user_id", number.cast("int").alias("version"), "valid_from",
                          F.lead("valid_from").over(in_time).alias("valid_to"), *DETAILS)


def _states(rows: DataFrame) -> DataFrame:
    """The last row of every user in each file."""
    return (rows.where("user_id IS NOT NULL").groupBy("user_id", F.col("file_name").alias("valid_from"))
            .agg(F.max_by(_details(), "line_no").alias("row")).select("user_id", "valid_from", F.lit(None).cast("int").alias("version"), "row.*"))


def subscriber_history(rows: DataFrame) -> DataFrame:
    """Versions of every user from parsed export ``rows`` with their ``file_name`` and ``line_no``.

    A version opens with the first file whose row differs in any detail (null
    equals null) and holds until the next opens; a file without the user
    changes nothing.
    """
    return _versions(_states(rows))


def extend_history(history: DataFrame, rows: DataFrame) -> DataFrame:
    """The history after further files, which sort behind all earlier ones.

    Only versions that still hold are compared with the new rows; closed ones
    are passed on as they are.
    """
    still = history.where("valid_to IS NULL").select("user_id", "valid_from", "version", *DETAILS)
    return history.where("valid_to IS NOT NULL").unionByName(_versions(still.unionByName(_states(rows))))
