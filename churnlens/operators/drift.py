"""How far a new export has moved from the current subscribers, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARED = ("gender", "location", "subscription_plan", "payment_information", "renewal_status", "usage_frequency",
            "engagement_metrics", "feedback_ratings", "customer_support_interactions")


def column_drift(before: DataFrame, now: DataFrame, columns=COMPARED) -> DataFrame:
    """Per column half the summed difference between its values' shares of the rows, and the shares without a value.

    NULL and empty text are one value.  Shares of a side without rows are
    NULL.  Each value is counted before the sides meet, so a value on most
    rows costs one task little.
    """
    def counts(rows: DataFrame, is_now: int) -> DataFrame:
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.nullif(F.col(c).cast("string"), F.lit("")).alias("value")) for c in columns])
        return rows.select(F.inline(values), F.lit(1 - is_now).alias("before"), F.lit(is_now).alias("now"))

    sides = ("before", "now")
    counted = counts(before, 0).union(counts(now, 1)).groupBy("column_name", "value").agg(*[F.sum(s).alias(s) for s in sides])
    names = before.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    # One row per compared column.
    totals = names.join(counted.groupBy("column_name").agg(*[F.sum(s).alias(f"all_{s}") for s in sides]), "column_name", "left")
    shares = counted.join(F.broadcast(totals), "column_name", "right")
    share = {s: F.try_divide(F.coalesce(F.col(s), F.lit(0)), F.col(f"all_{s}")) for s in sides}
    missing = {s: F.when(F.max(f"all_{s}") > 0, F.coalesce(F.sum(F.when(F.col("value").isNull(), share[s])), F.lit(0.0))) for s in sides}
    both = (F.max("all_before") > 0) & (F.max("all_now") > 0)
    return shares.groupBy("column_name").agg(
        F.when(both, F.sum(F.abs(share["before"] - share["now"])) / 2).alias("drift"),
        missing["before"].alias("missing_before"), missing["now"].alias("missing_now"))
