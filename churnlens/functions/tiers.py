"""Days to expiry and the three churn-risk tiers.

A subscription is High Risk when it ends within 30 days (already expired
included), Medium Risk when it ends in 31 to 90 days, and Low Risk
otherwise, which includes subscriptions with no end date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tier labels, in the order reports list them.
HIGH_RISK = "High Risk"
MEDIUM_RISK = "Medium Risk"
LOW_RISK = "Low Risk"
TIERS = (HIGH_RISK, MEDIUM_RISK, LOW_RISK)

# Default tier bounds in days: up to 30 is High, up to 90 is Medium.
HIGH_DAYS = 30
MEDIUM_DAYS = 90


def _as_date(value) -> Column:
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.lit(value).cast("date")


def days_to_expiry(end_date, as_of=None) -> Column:
    """Signed whole days from ``as_of`` (default: today) to ``end_date``.

    Negative once the membership has ended; NULL when the end date is NULL.
    """
    end = F.col(end_date) if isinstance(end_date, str) else end_date
    return F.datediff(end, _as_date(as_of))


def risk_tier(days, high: int = HIGH_DAYS, medium: int = MEDIUM_DAYS) -> Column:
    """Tier label for a days-to-expiry column; NULL days fall to Low Risk."""
    d = F.col(days) if isinstance(days, str) else days
    return (F.when(d <= F.lit(high), F.lit(HIGH_RISK))
            .when(d <= F.lit(medium), F.lit(MEDIUM_RISK))
            .otherwise(F.lit(LOW_RISK)))


def tier_predicate(end_date, tier: str, as_of, high: int = HIGH_DAYS,
                   medium: int = MEDIUM_DAYS) -> Column:
    """The tier test written on the end date itself.

    ``risk_tier(days_to_expiry(end, as_of)) == tier`` rewritten as date
    bounds, so Parquet row-group statistics can skip data: Catalyst cannot
    push a ``datediff`` comparison into the scan, but it can push
    ``end_date <= date``.
    """
    end = F.col(end_date) if isinstance(end_date, str) else end_date
    day0 = _as_date(as_of)
    if tier == HIGH_RISK:
        return end <= F.date_add(day0, high)
    if tier == MEDIUM_RISK:
        return (end > F.date_add(day0, high)) & (end <= F.date_add(day0, medium))
    if tier == LOW_RISK:
        return end.isNull() | (end > F.date_add(day0, medium))
    return F.lit(False)
