"""The latest-per-risk-level view fed by the risk topic.

Semantics of the speed layer:

* last written wins and counts are never summed: per decoded risk level
  the storable message with the greatest ``(msg_time, msg_partition,
  msg_offset)`` decides; the payload timestamp is stored, never compared;
* rejects (not parsed, empty or missing level, missing timestamp) are
  dropped before choosing, so a bad last message cannot hide a good one;
* count and timestamp are replaced together, and keys not in the log keep
  their stored cells.

The reduction is ``max_by`` over a struct ordering: an ordinary aggregate,
partially aggregated per task, so a tier holding a third of the topic
ships one candidate per task.  The speed layer applies the same reduction
to each micro-batch and merges the winners into the stored view by topic
position (:func:`merge_latest`), so batch and stream agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.messages import with_decoded_message
from churnlens.functions.text import leading_integer
from churnlens.functions.tiers import TIERS

WRITE_ORDER = ("msg_time", "msg_partition", "msg_offset")
# Types of the topic position columns used for ordering.
ORDER_TYPES = {"msg_time": "timestamp_ntz", "msg_partition": "int", "msg_offset": "bigint"}

# Reject reasons, in the order they are tested.
PARSE_FAILURE = "parse_failure"
MISSING_RISK_LEVEL = "missing_risk_level"
MISSING_TIMESTAMP = "missing_timestamp"


def fence(df: DataFrame) -> DataFrame:
    """Re-emit each row through a one-to-one generator.

    Catalyst pushes a filter below a projection by substituting the
    projected expressions into the condition, which would copy the JSON
    parse into every filter on a decoded field.  A filter on generator
    output stays above the generator, so the parse runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``parsed, risk_level, count, timestamp`` and
    ``reject_reason`` (NULL for storable messages)."""
    m = with_decoded_message(messages, "value", "__m")
    reason = (F.when(~F.col("__m.parsed"), F.lit(PARSE_FAILURE))
              .when(F.col("__m.risk_level").isNull() | (F.col("__m.risk_level") == ""),
                    F.lit(MISSING_RISK_LEVEL))
              .when(F.col("__m.timestamp").isNull(), F.lit(MISSING_TIMESTAMP)))
    return (m.withColumn("parsed", F.col("__m.parsed"))
            .withColumn("risk_level", F.col("__m.risk_level"))
            .withColumn("count", F.col("__m.count"))
            .withColumn("timestamp", F.col("__m.timestamp"))
            .withColumn("reject_reason", reason)
            .drop("__m")
            .transform(fence))


def message_decode(messages: DataFrame) -> DataFrame:
    """One typed record per message, keyed by partition and offset."""
    return decode_messages(messages.select("msg_partition", "msg_offset", "value")).select(
        "msg_partition", "msg_offset", "parsed", "risk_level", "count", "timestamp")


def storable(messages: DataFrame) -> DataFrame:
    """Decoded messages that can update the latest view."""
    return decode_messages(messages).where(F.col("reject_reason").isNull())


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot update the view, with the first reason found."""
    cols = messages.select("msg_partition", "msg_offset", "msg_time", "value")
    return (decode_messages(cols).where(F.col("reject_reason").isNotNull())
            .select("msg_partition", "msg_offset", "msg_time", "reject_reason", "value"))


def intake_counts(messages: DataFrame) -> DataFrame:
    """Received, parsed and storable messages per topic partition."""
    d = decode_messages(messages.select("msg_partition", "value"))
    return (d.groupBy("msg_partition")
            .agg(F.count(F.lit(1)).alias("received"),
                 F.count_if(F.col("parsed")).alias("parsed"),
                 F.count_if(F.col("reject_reason").isNull()).alias("storable")))


def tier_key_variants(messages: DataFrame) -> DataFrame:
    """Every distinct decoded tier text of storable messages, with counts."""
    s = storable(messages.select("value"))
    return (s.groupBy("risk_level").agg(F.count(F.lit(1)).alias("messages"))
            .withColumn("batch_tier", F.col("risk_level").isin(*TIERS)))


def latest_per_level(decoded_storable: DataFrame, order_by=WRITE_ORDER) -> DataFrame:
    """Last written storable message per risk level.

    Output: ``risk_level, count (int, 0 for null), timestamp`` plus the
    ordering columns of the winning message.
    """
    order = F.struct(*[F.col(c) for c in order_by])
    payload = F.struct(F.coalesce(F.col("count"), F.lit(0)).alias("count"),
                       F.col("timestamp").alias("timestamp"), order.alias("__order"))
    win = decoded_storable.groupBy("risk_level").agg(F.max_by(payload, order).alias("__w"))
    return win.select("risk_level", F.col("__w.count").cast("int").alias("count"),
                      F.col("__w.timestamp").alias("timestamp"),
                      *[F.col(f"__w.__order.{c}").alias(c) for c in order_by])


def rebuild_latest(messages: DataFrame, order_by=WRITE_ORDER) -> DataFrame:
    """The view the stream would hold after the whole log: batch form."""
    cols = ["value", *order_by]
    return latest_per_level(storable(messages.select(*cols)), order_by)


def latest_at(messages: DataFrame, cutoff, order_by=WRITE_ORDER) -> DataFrame:
    """The view as it stood at ``cutoff`` (messages with ``msg_time <
    cutoff``); the filter reaches the Parquet scan."""
    # Written as text so the wall-clock cutoff never shifts with the
    # session time zone.
    text = cutoff.isoformat(sep=" ") if hasattr(cutoff, "isoformat") else str(cutoff)
    cut = F.lit(text).cast("timestamp_ntz")
    return rebuild_latest(messages.where(F.col("msg_time") < cut), order_by)


def stored_view(view: DataFrame, order_by=WRITE_ORDER) -> DataFrame:
    """A stored latest view (text cells) in the merge layout: ordering
    columns NULL, meaning older than any message."""
    return view.select("risk_level", F.col("count").cast("string").alias("count"),
                       F.col("timestamp").cast("string").alias("timestamp"),
                       *[F.lit(None).cast(ORDER_TYPES.get(c, "bigint")).alias(c) for c in order_by])


def as_cells(latest: DataFrame, order_by=WRITE_ORDER) -> DataFrame:
    """Winners from :func:`latest_per_level` as stored text cells."""
    return latest.select("risk_level", F.col("count").cast("string").alias("count"),
                         "timestamp", *order_by)


def merge_latest(view: DataFrame, updates: DataFrame, order_by=WRITE_ORDER) -> DataFrame:
    """Keyed overwrite of a view by newer winners.

    Both sides are in the cell layout (``risk_level, count, timestamp`` as
    text plus ordering columns).  An update replaces a row when the row has
    no ordering (stored before any message) or an older one.  Keys present
    on one side only are kept as they are.  Replaying the same updates
    changes nothing.
    """
    u = updates.select(*[F.col(c).alias(f"__u_{c}") for c in updates.columns])
    j = view.join(u, view["risk_level"] == u["__u_risk_level"], "full")
    v_order = F.struct(*[view[c] for c in order_by])
    u_order = F.struct(*[F.col(f"__u_{c}") for c in order_by])
    has_update = F.col("__u_risk_level").isNotNull()
    v_unordered = view[order_by[0]].isNull()
    take = has_update & (view["risk_level"].isNull() | v_unordered | (u_order > v_order))
    cols = ["risk_level", "count", "timestamp", *order_by]
    return j.select(*[F.when(take, F.col(f"__u_{c}")).otherwise(view[c]).alias(c) for c in cols])


def resume_latest(stored: DataFrame, messages: DataFrame, order_by=WRITE_ORDER) -> DataFrame:
    """The stored view after replaying the log on top of it (cell layout)."""
    return merge_latest(stored_view(stored, order_by), as_cells(rebuild_latest(messages, order_by),
                                                                order_by), order_by)


def latest_count(count_text) -> Column:
    """A stored count cell as the serving layer reads it: NULL cell is 0,
    otherwise the leading integer of the trimmed text (NULL if none)."""
    c = F.col(count_text) if isinstance(count_text, str) else count_text
    return F.when(c.isNull(), F.lit(0).cast("bigint")).otherwise(leading_integer(c))


def merged_totals(summary: DataFrame, latest_cells: DataFrame, keep=()) -> DataFrame:
    """Batch plus latest count per risk level known to either side; ``keep``
    names further columns of the latest cells to return.

    ``summary``: ``risk_level, count``.  ``latest_cells``: ``risk_level,
    count`` (text).  Output: ``risk_level, batch_count, latest_count,
    total_count``; the total is NULL when the latest text has no digits.
    """
    s = summary.select(F.col("risk_level").alias("__s_level"), F.col("count").alias("__b"))
    lv = latest_cells.select(F.col("risk_level").alias("__l_level"),
                             latest_count("count").alias("__l"), *keep)
    j = s.join(lv, s["__s_level"] == lv["__l_level"], "full")
    batch = F.coalesce(F.col("__b"), F.lit(0)).cast("bigint")
    latest = F.when(F.col("__l_level").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("__l"))
    return j.select(F.coalesce(F.col("__s_level"), F.col("__l_level")).alias("risk_level"),
                    batch.alias("batch_count"), latest.alias("latest_count"),
                    (batch + latest).alias("total_count"), *keep)


def rejects_by_day(messages: DataFrame) -> DataFrame:
    """Rejected messages per day of write time and reason."""
    rej = decode_messages(messages.select("msg_time", "value")).where(F.col("reject_reason").isNotNull())
    return (rej.groupBy(F.to_date("msg_time").alias("day"), "reject_reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def latest_by_day(messages: DataFrame, order_by=WRITE_ORDER) -> DataFrame:
    """Per day of write time and risk level with storable messages that
    day: the level's latest row at the end of the day (count, timestamp)
    and how many storable messages it received that day.

    The view at the end of any day is each level's row from its latest day
    on or before it; only days with changes are listed, so the output grows
    with the data, not with days times levels.
    """
    cols = list(dict.fromkeys(["value", "msg_time", *order_by]))
    s = storable(messages.select(*cols))
    order = F.struct(*[F.col(c) for c in order_by])
    payload = F.struct(F.coalesce(F.col("count"), F.lit(0)).alias("count"), F.col("timestamp").alias("timestamp"))
    out = (s.groupBy(F.to_date("msg_time").alias("day"), "risk_level")
           .agg(F.max_by(payload, order).alias("__w"), F.count(F.lit(1)).alias("messages")))
    return out.select("day", "risk_level", F.col("__w.count").cast("int").alias("count"),
                      F.col("__w.timestamp").alias("timestamp"), "messages")
