"""Alerts for counts that jump far above a risk level's past week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPAN_DAYS = 7
LEAST_MESSAGES = 10
TIMES_AVERAGE = 5


def risk_spikes(messages: DataFrame) -> DataFrame:
    """Messages whose count exceeds ``TIMES_AVERAGE`` times the average of their level's past week.

    ``messages`` are storable ones (``msg_partition, msg_offset, msg_time,
    risk_level, count``).  The past ends before a message's own time and holds
    at least ``LEAST_MESSAGES`` with a positive sum.

    Every message adds its count at its time and takes it back when the week is
    over, so the past is a running sum.  It runs within single days; what
    earlier days leave is added from one row per level and day.  So no task
    gets all messages of a common level.
    """
    # Free of the session's time zone.
    at, n = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', msg_time)"), F.coalesce(F.col("count"), F.lit(0)).cast("long")
    day_micros = 86_400_000_000
    comes = messages.select("risk_level", at.alias("at"), F.lit(1).alias("one"), n.alias("n"),
                            F.struct("msg_partition", "msg_offset", "msg_time", n.cast("int").alias("count")).alias("message"))
    goes = comes.select("risk_level", F.col("at") + SPAN_DAYS * day_micros, -F.col("one"), -F.col("n"), F.lit(None).cast(comes.schema["message"].dataType))
    steps = comes.union(goes).withColumn("day", F.expr(f"at DIV {day_micros}"))
    days = steps.groupBy("risk_level", "day").agg(F.sum("one").alias("ones"), F.sum("n").alias("ns"))
    earlier = Window.partitionBy("risk_level").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("risk_level").alias("level"), F.col("day").alias("of_day"), F.coalesce(F.sum("ones").over(earlier), F.lit(0)).alias("ones"),
                       F.coalesce(F.sum("ns").over(earlier), F.lit(0)).alias("ns"))
    today = Window.partitionBy("risk_level", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    running = (steps.withColumn("one", F.coalesce(F.sum("one").over(today), F.lit(0)))
               .withColumn("n", F.coalesce(F.sum("n").over(today), F.lit(0))).where("message IS NOT NULL"))
    past = running.join(days, (F.col("risk_level") == F.col("level")) & (F.col("day") == F.col("of_day"))).select(
        "message.*", "risk_level", (F.col("one") + F.col("ones")).alias("past_messages"), (F.col("n") + F.col("ns")).alias("past_sum"))
    return past.where((F.col("past_messages") >= LEAST_MESSAGES) & (F.col("past_sum") > 0)
                      & (F.col("count") * F.col("past_messages") > TIMES_AVERAGE * F.col("past_sum"))).select(
        "msg_partition", "msg_offset", "msg_time", "risk_level", "count", "past_messages",
        (F.col("past_sum") / F.col("past_messages")).alias("past_average"))
