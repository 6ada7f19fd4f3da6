"""Kaplan-Meier retention of memberships by tenure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.analysis import CANCELED, DEFAULT_AS_OF


def plan_retention_curves(subscribers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each plan's memberships that survive each tenure at which some were lost.

    A membership still running on ``as_of``, or ended without a cancellation,
    counts as at risk up to its tenure and is never lost.  Rows without a
    start date or with a negative tenure are left out.

    Memberships are first counted per plan and day of tenure, so the windows
    hold one row per day, however many members a plan has.
    """
    day0 = F.lit(str(as_of)).cast("date")
    end = F.col("membership_end_date")
    lost = (F.col("renewal_status") == CANCELED) & (end <= day0)
    per_day = (subscribers
               .select("subscription_plan", lost.alias("lost"),
                       F.datediff(F.least(end, day0), "membership_start_date").alias("tenure_days"))
               .where("tenure_days >= 0")
               .groupBy("subscription_plan", "tenure_days")
               .agg(F.count(F.lit(1)).alias("members"), F.count_if("lost").alias("lost")))
    plan = Window.partitionBy("subscription_plan")
    by_tenure = plan.orderBy("tenure_days")
    left_before = F.sum("members").over(by_tenure.rowsBetween(Window.unboundedPreceding, -1))
    at_risk = F.sum("members").over(plan) - F.coalesce(left_before, F.lit(0))
    survived = F.product(1 - F.col("lost") / F.col("at_risk"))
    return (per_day.withColumn("at_risk", at_risk)
            .withColumn("retained", survived.over(by_tenure.rowsBetween(Window.unboundedPreceding, 0)))
            .where("lost > 0")
            .select("subscription_plan", "tenure_days", "at_risk", "lost", "retained"))
