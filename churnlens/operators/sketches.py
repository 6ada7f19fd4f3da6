"""One-pass approximate summaries: distinct counts, quantiles, heavy hitters.

All are mergeable aggregate sketches (HyperLogLog++, Greenwald-Khanna
quantile summaries, frequent-items), so each task summarises its rows and
only the small summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, column: str, min_share: float,
                   tracked: int = 65536) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of the non-NULL rows.

    Returns ``(value, approx_rows, share, total)`` with at most
    ``ceil(1 / min_share)`` rows.  One aggregation pass: every task keeps a
    frequent-items sketch of ``tracked`` counters, the sketches merge, and
    the row total comes from the same pass.  The count error is about
    ``3.5 / tracked`` of the total.
    """
    k = max(1, int(1.0 / min_share) + 1)
    tracked = max(tracked, 2 * k)
    summary = (df.where(F.col(column).isNotNull())
               .agg(F.count(F.lit(1)).alias("total"),
                    F.expr(f"approx_top_k(`{column}`, {k}, {tracked})").alias("top")))
    return (summary.select("total", F.explode("top").alias("t"))
            .select(F.col("t.item").alias("value"),
                    F.col("t.count").cast("bigint").alias("approx_rows"),
                    "total")
            .withColumn("share", F.col("approx_rows") / F.col("total"))
            .where(F.col("share") >= F.lit(min_share)))
