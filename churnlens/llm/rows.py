"""Row numbers for tables whose ids may repeat."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import work_root
from churnlens.sources.tables import materialize


def numbered(documents: DataFrame) -> tuple[DataFrame, str]:
    """``documents`` with a number for every row, and that column's name, which no other column has.

    The table is written once with its numbers to the shared work folder.  Numbers given
    while reading would change with the number of executor cores, by which Spark splits files.
    """
    name = "row_id"
    while name.lower() in (c.lower() for c in documents.columns):
        name += "_"
    target = f"{work_root(documents.sparkSession)}/rows/{uuid.uuid4().hex}"
    return materialize(documents.withColumn(name, F.monotonically_increasing_id()), target), name


def without_rows(rows: DataFrame, name: str, rejected: DataFrame) -> DataFrame:
    """The rows of :func:`numbered` whose numbers are not in the only column of ``rejected``, without their numbers."""
    return rows.join(rejected.toDF(name), name, "left_anti").drop(name)
