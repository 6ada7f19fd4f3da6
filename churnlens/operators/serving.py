"""Bulk answers to the serving layer's lookups.

The web app answers one request at a time with key-value gets.  Here the
whole request log is answered in one job: requests are joined with the
profile store and the merged totals.

Scale notes: one user key can hold a large share of all requests.  Counts
per key are pre-aggregated before any join (the hot key becomes one row),
and per-request answers use a salted join that spreads hot keys over
several tasks.  Totals per risk level are tiny and broadcast after a size
check.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.text import is_blank
from churnlens.operators.latest import latest_count, storable
from churnlens.operators.profiles import NO_RECOMMENDATION, PROFILE_FIELDS, profile_records
from churnlens.plans.joins import bounded, join_small, salted_join

# Routes of the web app whose requests are logged.
PROFILE_ROUTE = "/api/user_behavior"
RECOMMENDATION_ROUTE = "/api/recommendations"
RISK_ROUTE = "/api/risk-level-results"
USER_ROUTES = (PROFILE_ROUTE, RECOMMENDATION_ROUTE)

# HTTP statuses the app answers with.
OK, BAD_REQUEST, NOT_FOUND = 200, 400, 404


def _user_route() -> Column:
    return F.col("route").isin(*USER_ROUTES)


def user_requests(requests: DataFrame, routes=USER_ROUTES) -> DataFrame:
    """Requests of the given user routes that carry a non-empty key."""
    return requests.where(F.col("route").isin(*routes) & ~is_blank("user_key"))


def risk_requests(requests: DataFrame) -> DataFrame:
    """Risk-level requests that carry a non-empty level."""
    return requests.where((F.col("route") == RISK_ROUTE) & ~is_blank("risk_level"))


def profile_keys(cells: DataFrame) -> DataFrame:
    """Distinct row keys of the store (any version): ``row_key``."""
    return cells.select("row_key").distinct()


def request_status_counts(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Requests per (route, status): 400 missing parameter, 404 unknown
    user key, else 200.

    Requests are first counted per (route, key); only those counts meet
    the store's keys, so the hot key is one row in the join.
    """
    user_key = F.when(_user_route() & ~is_blank("user_key"), F.col("user_key"))
    missing = (F.when(_user_route(), is_blank("user_key"))
               .when(F.col("route") == RISK_ROUTE, is_blank("risk_level"))
               .otherwise(F.lit(False)))
    per_key = (requests.select("route", user_key.alias("__key"), missing.alias("__missing"))
               .groupBy("route", "__key", "__missing").agg(F.count(F.lit(1)).alias("__n")))
    keys = profile_keys(cells).select(F.col("row_key").alias("__key"), F.lit(True).alias("__found"))
    j = per_key.join(keys, "__key", "left")
    status = (F.when(F.col("__missing"), F.lit(BAD_REQUEST))
              .when(_user_route() & F.col("__found").isNull(), F.lit(NOT_FOUND))
              .otherwise(F.lit(OK)))
    return (j.groupBy("route", status.alias("status"))
            .agg(F.sum("__n").cast("bigint").alias("requests")))


def unknown_key_requests(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Missing requests per exact user key (both user routes)."""
    per_key = (user_requests(requests).groupBy("user_key")
               .agg(F.count(F.lit(1)).alias("requests")))
    keys = profile_keys(cells).select(F.col("row_key").alias("user_key"))
    return per_key.join(keys, "user_key", "left_anti")


def profile_requests(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Each profile request that finds its exact key, with the record."""
    reqs = user_requests(requests, (PROFILE_ROUTE,)).select("request_id", "user_key")
    records = profile_records(cells)
    j = salted_join(reqs, records, "user_key", "user_id", "inner", salt_columns=["request_id"])
    return j.select("request_id", F.col("user_key").alias("user_id"), *PROFILE_FIELDS)


def lookup_profiles(records: DataFrame, keys: DataFrame, key: str = "user_key") -> DataFrame:
    """Records whose ``user_id`` equals a requested key exactly (text
    against text, so ``'007'`` never finds ``'7'``).  ``keys`` may hold any
    number of keys; unknown keys give no row."""
    wanted = keys.select(F.col(key).alias("user_id")).where(~is_blank("user_id")).distinct()
    return records.join(wanted, "user_id", "left_semi")


def recommendation_of(text: Column) -> Column:
    """The served sentence: stored text, or the fallback when missing or
    empty."""
    return F.when(is_blank(text), F.lit(NO_RECOMMENDATION)).otherwise(text)


def recommendation_requests(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Each recommendation request for a known key, with its sentence."""
    reqs = user_requests(requests, (RECOMMENDATION_ROUTE,)).select("request_id", "user_key")
    recs = profile_answers(cells)
    j = salted_join(reqs, recs, "user_key", "user_id", "inner", salt_columns=["request_id"])
    return j.select("request_id", F.col("user_key").alias("user_id"),
                    recommendation_of(F.col("personalized_recommendation")).alias("recommendation"))


def requested_levels(requests: DataFrame) -> DataFrame:
    """Distinct non-empty levels asked for by risk requests."""
    return risk_requests(requests).select("risk_level").distinct()


def summary_tier_lookup(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """Batch summary count of every requested level, 0 for unknown ones."""
    s = summary.select("risk_level", F.col("count").alias("batch_count"))
    j = join_small(requested_levels(requests), s, "risk_level", "left", max_rows=100_000)
    return j.select("risk_level", F.coalesce("batch_count", F.lit(0)).cast("bigint").alias("batch_count"))


def latest_tier_lookup(requests: DataFrame, latest_cells: DataFrame) -> DataFrame:
    """Latest count of every requested level: 0 when the view lacks the
    level or its count cell is NULL, else the leading integer of the
    trimmed text (NULL when it has none)."""
    lv = latest_cells.select("risk_level", latest_count("count").alias("__c"), F.lit(True).alias("__hit"))
    j = join_small(requested_levels(requests), lv, "risk_level", "left", max_rows=1_000_000)
    return j.select("risk_level", F.when(F.col("__hit").isNull(), F.lit(0).cast("bigint"))
                    .otherwise(F.col("__c")).alias("latest_count"))


def risk_total_requests(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """Each risk request with the batch-plus-latest total of its exact
    level: 0 when neither side knows the level."""
    t = totals.select("risk_level", "total_count", F.lit(True).alias("__hit"))
    reqs = risk_requests(requests).select("request_id", "risk_level")
    j = join_small(reqs, t, "risk_level", "left", max_rows=1_000_000)
    total = F.when(F.col("__hit").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("total_count"))
    return j.select("request_id", "risk_level", total.alias("total_count"))


def profile_answers(cells: DataFrame) -> DataFrame:
    """Per stored row key: ``user_id, personalized_recommendation``."""
    return profile_records(cells, ("personalized_recommendation",))


def answers_for_keys(requests: DataFrame, answers: DataFrame, max_keys: int = 1_000_000,
                     bucket_of: Callable[[str], Column] | None = None) -> DataFrame | None:
    """The profile answers of the user keys a (micro-)batch asks for.

    The batch's distinct keys are checked against ``max_keys`` and then
    broadcast, so the profile table is scanned map-side (no shuffle of the
    large table); the result has at most one row per key.  If the table lies
    in folders by key (column ``bucket``), ``bucket_of`` gives the folder of a
    key column and only the folders of those keys are read.  Returns None
    when the batch has more keys than the bound.
    """
    keys = (requests.where(_user_route() & ~is_blank("user_key"))
            .select(F.col("user_key").alias("__k")).distinct())
    table, fits = bounded(keys, max_keys)
    if not fits:
        return None
    if bucket_of is not None:
        # At most one value per folder of the table.
        asked = table.select(bucket_of("__k")).distinct().collect()
        answers = answers.where(F.col("bucket").isin([r[0] for r in asked]))
    return answers.join(F.broadcast(table), answers["user_id"] == table["__k"], "left_semi")


def answer_requests(requests: DataFrame, answers: DataFrame, totals: DataFrame,
                    totals_rows: int | None = None, answers_are_small: bool = False) -> DataFrame:
    """Status, risk total and recommendation for every request, one scan.

    ``answers`` is :func:`profile_answers` of the store; ``totals`` the
    merged totals per level.  User-route keys meet the store through a
    salted join (or a broadcast when ``answers_are_small``, as from
    :func:`answers_for_keys`), risk levels meet the broadcast totals.
    Profile requests carry only their status.
    """
    user_key = F.when(_user_route() & ~is_blank("user_key"), F.col("user_key"))
    level = F.when((F.col("route") == RISK_ROUTE) & ~is_blank("risk_level"), F.col("risk_level"))
    reqs = requests.select("request_id", "route", user_key.alias("__key"), level.alias("__level"))
    recs = answers.select(F.col("user_id").alias("__pk"), "personalized_recommendation",
                          F.lit(True).alias("__found"))
    if answers_are_small:
        # At most one row per key of this batch: broadcast, no salting needed.
        with_profile = reqs.join(F.broadcast(recs), reqs["__key"] == recs["__pk"], "left")
    else:
        with_profile = salted_join(reqs, recs, "__key", "__pk", "left", salt_columns=["request_id"])
    t = totals.select(F.col("risk_level").alias("__level"), "total_count", F.lit(True).alias("__hit"))
    j = join_small(with_profile, t, "__level", "left", max_rows=1_000_000, known_rows=totals_rows)
    user = _user_route()
    status = (F.when(user & F.col("__key").isNull(), F.lit(BAD_REQUEST))
              .when((F.col("route") == RISK_ROUTE) & F.col("__level").isNull(), F.lit(BAD_REQUEST))
              .when(user & F.col("__found").isNull(), F.lit(NOT_FOUND))
              .otherwise(F.lit(OK)))
    risk_total = F.when((status == OK) & (F.col("route") == RISK_ROUTE),
                        F.when(F.col("__hit").isNull(), F.lit(0).cast("bigint"))
                        .otherwise(F.col("total_count")))
    rec = F.when((status == OK) & (F.col("route") == RECOMMENDATION_ROUTE),
                 recommendation_of(F.col("personalized_recommendation")))
    return j.select("request_id", "route", status.cast("int").alias("status"),
                    risk_total.alias("risk_total"), rec.alias("recommendation"))


def risk_requests_as_served(requests: DataFrame, messages: DataFrame, stored_view: DataFrame,
                            summary: DataFrame) -> DataFrame:
    """What each risk request was told at its time: ``request_id, risk_level,
    latest_count, latest_timestamp, total_count``.

    The latest row is the level's last storable message written before the
    request, else its row in ``stored_view``.  A message written at the very
    moment of the request is not seen yet.

    Looked up in two steps, so no task holds a whole level: within the
    request's own minute by a window per level and minute, and before it by a
    window over the last message of each minute.
    """
    cell = F.struct(F.coalesce("count", F.lit(0)).cast("string").alias("count"), "timestamp")
    written = (storable(messages.select("msg_time", "msg_partition", "msg_offset", "value"))
               .groupBy("risk_level", F.col("msg_time").alias("at"))
               .agg(F.max_by(cell, F.struct("msg_partition", "msg_offset")).alias("cell")))
    asked = risk_requests(requests).select("risk_level", F.col("requested_at").alias("at"), "request_id")
    # At one moment, requests (without a cell) sort before messages.
    events = (asked.unionByName(written, allowMissingColumns=True)
              .withColumn("minute", F.col("at").cast("timestamp_ntz").cast("string").substr(1, 16)))
    before_this_row = Window.partitionBy("risk_level", "minute").orderBy("at", F.col("cell").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    earlier_minutes = Window.partitionBy("risk_level").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("risk_level", "minute").agg(F.max_by("cell", F.when(F.col("cell").isNotNull(), F.col("at"))).alias("cell"))
               .select("risk_level", "minute", F.last("cell", ignorenulls=True).over(earlier_minutes).alias("carried")))
    seen = (events.withColumn("seen", F.last("cell", ignorenulls=True).over(before_this_row))
            .where("request_id IS NOT NULL").join(carried, ["risk_level", "minute"], "left"))
    stored = stored_view.select("risk_level", F.struct(F.col("count").cast("string").alias("count"), "timestamp").alias("stored"))
    known = join_small(seen, stored, "risk_level", "left")
    told = join_small(known, summary.select("risk_level", F.col("count").alias("batch_count")), "risk_level", "left")
    row = told.select("request_id", "risk_level", "batch_count", F.coalesce("seen", "carried", "stored").alias("latest"))
    count = latest_count("latest.count")
    return row.select("request_id", "risk_level", count.alias("latest_count"), F.col("latest.timestamp").alias("latest_timestamp"),
                      (count + F.coalesce("batch_count", F.lit(0))).alias("total_count"))
