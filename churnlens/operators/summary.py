"""Tier summaries: head counts per tier, per tier and plan or location,
over a series of dates, and sketch-based distinct and quantile estimates.

Each summary is one scan.  Labelled counts are conditional aggregates in a
single global aggregation, unpivoted afterwards, so every label appears
(with 0) even when no row has it, and the table is read once rather than
once per label.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.tiers import TIERS, days_to_expiry, risk_tier
from churnlens.operators.analysis import DEFAULT_AS_OF, with_tier


def labelled_counts(df: DataFrame, predicates: dict[str, Column], label: str = "label",
                    count: str = "count") -> DataFrame:
    """One ``(label, count)`` row per predicate, in one pass over ``df``.

    Equivalent to a ``UNION ALL`` of filtered counts, but scans once and
    keeps labels with no rows (count 0).
    """
    names = [f"__c{i}" for i in range(len(predicates))]
    agg = df.agg(*[F.count_if(p).alias(n) for n, p in zip(names, predicates.values())])
    pairs = F.array(*[F.struct(F.lit(lbl).alias(label), F.col(n).cast("bigint").alias(count))
                      for lbl, n in zip(predicates.keys(), names)])
    return agg.select(F.inline(pairs))


def risk_summary(subscribers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows per tier, exactly three rows: ``risk_level, count``."""
    tier = risk_tier(days_to_expiry("membership_end_date", as_of))
    staged = subscribers.select(tier.alias("__tier"))
    return labelled_counts(staged, {t: F.col("__tier") == F.lit(t) for t in TIERS},
                           label="risk_level", count="count")


def month_starts(first: dt.date, count: int) -> list[dt.date]:
    """``count`` first-of-month dates starting at ``first``'s month."""
    out, y, m = [], first.year, first.month
    for _ in range(count):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def risk_summary_over_dates(subscribers: DataFrame, dates) -> DataFrame:
    """The three-tier summary for each reference date: ``as_of, risk_level,
    count``; 3 rows per date.  All dates are counted in the same scan."""
    end = F.col("membership_end_date")
    preds, keys = {}, []
    for d in dates:
        tier = risk_tier(days_to_expiry(end, d))
        for t in TIERS:
            preds[f"{d.isoformat()}|{t}"] = tier == F.lit(t)
    staged = subscribers.select("membership_end_date")
    out = labelled_counts(staged, preds, label="__key", count="count")
    parts = F.split(F.col("__key"), r"\|")
    return out.select(F.get(parts, 0).cast("date").alias("as_of"),
                      F.get(parts, 1).alias("risk_level"), "count")


def tier_plan_crosstab(subscribers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows per (tier, exact plan) pair that occurs."""
    return (with_tier(subscribers.select("membership_end_date", "subscription_plan"), as_of)
            .groupBy("risk_level", "subscription_plan")
            .agg(F.count(F.lit(1)).alias("subscribers")))


def tier_location_counts(subscribers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows per (exact location, tier) pair that occurs.

    Locations are heavily skewed; the aggregation combines map-side, so a
    city holding a fifth of all rows ships one partial count per task.
    """
    return (with_tier(subscribers.select("membership_end_date", "location"), as_of)
            .groupBy("location", "risk_level")
            .agg(F.count(F.lit(1)).alias("subscribers")))


def with_all_tiers(per_tier: DataFrame, value: str) -> DataFrame:
    """Complete a per-tier result (at most three rows) with 0 for missing
    tiers."""
    labels = per_tier.sparkSession.createDataFrame([(t,) for t in TIERS], "risk_level string")
    return (labels.join(F.broadcast(per_tier), "risk_level", "left")
            .select("risk_level", F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value))
            )


def approx_distinct_users_per_tier(subscribers: DataFrame, as_of=DEFAULT_AS_OF,
                                   lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct non-NULL user ids per tier, three rows.

    One HyperLogLog sketch per tier (``hll_sketch_agg``), built map-side
    and merged per tier.  With ``lg_config_k = 16`` the relative standard
    error is about 0.4%, so the 2% bound sits near five standard errors;
    small cardinalities stay in the sketch's exact sparse mode.
    """
    tier = risk_tier(days_to_expiry("membership_end_date", as_of))
    per_tier = (subscribers.select("user_id", tier.alias("risk_level"))
                .groupBy("risk_level")
                .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("approx_users")))
    return with_all_tiers(per_tier, "approx_users")


def approx_expiry_quantiles_per_plan(subscribers: DataFrame, as_of=DEFAULT_AS_OF,
                                     accuracy: int = 10000) -> DataFrame:
    """Per exact plan: rows with an end date, and approximate median and 90th
    percentile of days to expiry (values taken from the data; rank error at
    most ``1/accuracy`` of the plan's rows)."""
    days = days_to_expiry("membership_end_date", as_of)
    staged = subscribers.select("subscription_plan", days.alias("__days"))
    return (staged.groupBy("subscription_plan")
            .agg(F.count("__days").alias("n"),
                 F.percentile_approx("__days", [0.5, 0.9], accuracy).alias("__q"))
            .select("subscription_plan", "n",
                    F.get(F.col("__q"), 0).cast("int").alias("p50"),
                    F.get(F.col("__q"), 1).cast("int").alias("p90")))


def expiry_calendar(subscribers: DataFrame, as_of=DEFAULT_AS_OF, weeks: int = 13) -> DataFrame:
    """Memberships ending in each of the next ``weeks`` weeks, per exact
    plan: ``week_start, subscription_plan, expiring, cancelled``.

    Week *w* covers days ``7w`` to ``7w + 6`` after ``as_of`` (day 0 is
    ``as_of`` itself); ``cancelled`` counts rows whose renewal status is
    exactly ``Canceled``.  The date window is a plain range on the end
    date, so it reaches the Parquet scan.
    """
    day0 = F.lit(as_of.isoformat() if isinstance(as_of, dt.date) else as_of).cast("date")
    end = F.col("membership_end_date")
    window = (end >= day0) & (end < F.date_add(day0, 7 * weeks))
    week = F.floor(days_to_expiry(end, as_of) / 7).cast("int")
    return (subscribers.where(window)
            .select(F.date_add(day0, week * 7).alias("week_start"), "subscription_plan", "renewal_status")
            .groupBy("week_start", "subscription_plan")
            .agg(F.count(F.lit(1)).alias("expiring"),
                 F.count_if(F.col("renewal_status") == F.lit("Canceled")).alias("cancelled")))
