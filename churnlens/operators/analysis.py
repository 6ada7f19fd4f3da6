"""The subscriber analysis view and the per-plan status counts behind it.

The view has one row per subscriber row (repeats and NULL ids stay) with 13
columns: eight copied fields, days to expiry, risk tier, a recommendation
sentence, and the number of rows of the same plan that renewed or
cancelled.  Plans compare as exact text and all NULL plans form one group.

The per-plan counts are a window over plans in SQL form.  A window would
send every row of a plan to one task, and a few plans hold most rows, so
the counts are computed as a partially aggregated ``groupBy`` (one row per
plan) and joined back with a size-checked broadcast on a NULL-safe key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.text import recommendation_text
from churnlens.functions.tiers import days_to_expiry, risk_tier, tier_predicate
from churnlens.plans.joins import join_small

# Renewal statuses the view counts; any other spelling counts nowhere.
RENEWED = "Renewed"
CANCELED = "Canceled"

# Batch reference date used by the scheduled build.
DEFAULT_AS_OF = dt.date(2025, 1, 1)

ANALYSIS_COLUMNS = (
    "user_id", "name", "email_address", "location", "subscription_plan",
    "usage_frequency", "days_to_expiry", "risk_level", "favorite_genres",
    "devices_used", "personalized_recommendation", "renew_count", "cancel_count",
)


def with_tier(subscribers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add ``days_to_expiry`` and ``risk_level``."""
    days = days_to_expiry("membership_end_date", as_of)
    return (subscribers.withColumn("days_to_expiry", days)
            .withColumn("risk_level", risk_tier("days_to_expiry")))


def subscriber_risk_tiers(subscribers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``user_id, membership_end_date, days_to_expiry, risk_level`` per row."""
    return with_tier(subscribers.select("user_id", "membership_end_date"), as_of)


def plan_status_counts(subscribers: DataFrame, renewed: str = RENEWED,
                       canceled: str = CANCELED) -> DataFrame:
    """One row per exact plan text (NULL plans together): rows, renewals and
    cancellations.  Map-side partial aggregation keeps hot plans cheap."""
    status = F.col("renewal_status")
    return (subscribers.groupBy("subscription_plan")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(status == F.lit(renewed)).alias("renew_count"),
                 F.count_if(status == F.lit(canceled)).alias("cancel_count")))


def with_plan_counts(rows: DataFrame, subscribers: DataFrame | None = None,
                     renewed: str = RENEWED, canceled: str = CANCELED,
                     counts: DataFrame | None = None) -> DataFrame:
    """Attach ``renew_count`` / ``cancel_count`` of each row's plan.

    The counts come from ``counts`` (``subscription_plan, renew_count,
    cancel_count``) when given, else from ``subscribers`` (defaults to
    ``rows``).
    """
    if counts is None:
        counts = plan_status_counts(rows if subscribers is None else subscribers, renewed, canceled)
    counts = counts.select("subscription_plan", "renew_count", "cancel_count")
    return join_small(rows, counts, on="subscription_plan", how="left",
                      max_rows=1_000_000, null_safe=True)


def subscriber_analysis(subscribers: DataFrame, as_of=DEFAULT_AS_OF,
                        renewed: str = RENEWED, canceled: str = CANCELED,
                        keep=(), counts: DataFrame | None = None) -> DataFrame:
    """The 13-column analysis view, one row per input row.

    ``keep`` names extra input columns to carry after the 13 (for example
    the source file and line of each row).  ``counts`` supplies per-plan
    counts of a larger population than the rows themselves.
    """
    base = subscribers.select(
        "user_id", "name", "email_address", "location", "subscription_plan",
        "usage_frequency", "favorite_genres", "devices_used", "renewal_status",
        "membership_end_date", *keep)
    counted = with_plan_counts(base, None, renewed, canceled, counts=counts)
    view = with_tier(counted, as_of).withColumn(
        "personalized_recommendation", recommendation_text("favorite_genres", "devices_used"))
    return view.select(
        F.col("user_id").cast("bigint"), "name", "email_address", "location",
        "subscription_plan", "usage_frequency", F.col("days_to_expiry").cast("int"),
        "risk_level", "favorite_genres", "devices_used", "personalized_recommendation",
        F.coalesce(F.col("renew_count"), F.lit(0)).cast("bigint").alias("renew_count"),
        F.coalesce(F.col("cancel_count"), F.lit(0)).cast("bigint").alias("cancel_count"),
        *keep)


def renewal_status_variants(subscribers: DataFrame, renewed: str = RENEWED,
                            canceled: str = CANCELED) -> DataFrame:
    """Every (plan, raw status) pair with its row count and how the view's
    counts treat the status: ``renew``, ``cancel`` or ``neither``."""
    status = F.col("renewal_status")
    return (subscribers.groupBy("subscription_plan", "renewal_status")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("counted_as",
                        F.when(status == F.lit(renewed), F.lit("renew"))
                        .when(status == F.lit(canceled), F.lit("cancel"))
                        .otherwise(F.lit("neither"))))


def subscribers_in_tier(subscribers: DataFrame, tier: str, as_of=DEFAULT_AS_OF,
                        columns=("user_id", "name", "email_address")) -> DataFrame:
    """Rows of one tier with the requested columns.

    The tier test is written as bounds on the end date so the Parquet scan
    skips row groups outside the tier.
    """
    return (subscribers.where(tier_predicate("membership_end_date", tier, as_of))
            .select(F.lit(tier).alias("risk_level"), *columns))


SUBSCRIBER_COLUMN_NAMES = (
    "user_id", "name", "email_address", "username", "date_of_birth", "gender",
    "location", "membership_start_date", "membership_end_date", "subscription_plan",
    "payment_information", "renewal_status", "usage_frequency", "purchase_history",
    "favorite_genres", "devices_used", "engagement_metrics", "feedback_ratings",
    "customer_support_interactions")


def duplicate_users(subscribers: DataFrame) -> DataFrame:
    """User ids on two or more rows: rows, distinct full rows, exact repeats.

    Ids are counted first, so whole rows are compared only where an id
    repeats.  Identical rows combine map-side; a hot id or a hot repeated row
    never lands whole in one task.
    """
    repeated = subscribers.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows")).where("rows >= 2").select("user_id")
    cols = [c for c in SUBSCRIBER_COLUMN_NAMES if c in subscribers.columns]
    distinct_rows = (join_small(subscribers, repeated, "user_id", "left_semi")
                     .groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")))
    return (distinct_rows.groupBy("user_id")
            .agg(F.sum("__n").cast("bigint").alias("row_count"),
                 F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
            .withColumn("exact_repeats", F.col("row_count") - F.col("distinct_rows")))


def plan_churn_rates(subscribers: DataFrame, renewed: str = RENEWED,
                     canceled: str = CANCELED) -> DataFrame:
    """Churn per plan after trimming and case-folding the plan text.

    The analysis view counts plans by exact text, so ``Premium `` and
    ``premium`` are separate plans there; this report folds them and shows
    how many raw spellings each folded plan has.  ``churn_rate`` is the
    share of cancellations among rows with a known outcome (exactly
    ``Renewed`` or ``Canceled``), NULL when there are none.
    """
    status = F.col("renewal_status")
    plan = F.lower(F.trim(F.col("subscription_plan")))
    # Two plain aggregations: per raw spelling, then per folded plan.
    per_raw = (subscribers.groupBy(plan.alias("plan"), "subscription_plan")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(status.isin(renewed, canceled)).alias("labelled"),
                    F.count_if(status == F.lit(canceled)).alias("cancelled")))
    out = (per_raw.groupBy("plan")
           .agg(F.count("subscription_plan").alias("raw_variants"),
                *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "labelled", "cancelled")]))
    return out.withColumn("churn_rate", F.when(F.col("labelled") > 0,
                                               F.col("cancelled") / F.col("labelled")))
