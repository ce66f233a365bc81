"""Sessions of continuous activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strand.functions.times import utc_day


def author_sessions(messages: DataFrame, minutes: int = 30) -> DataFrame:
    """``user_id``, ``started_at``, ``ended_at``, ``messages`` for every session of ``messages (user_id, created_at, id)``.

    A message created less than ``minutes`` after the one before it belongs to
    the same session, in which an id counts once.  Messages are put in order
    within each of an author's days only.  A day is then one row, which tells
    whether its first session goes on from an earlier day, so no task sorts all
    messages of a very active author.
    """
    apart, micros = minutes * 60_000_000, F.unix_micros
    dated = messages.withColumn("day", utc_day(F.col("created_at")))
    in_day = Window.partitionBy("user_id", "day").orderBy("created_at")
    gap = micros("created_at") - F.lag(micros("created_at")).over(in_day)
    begins = dated.withColumn("begin", F.when(F.coalesce(gap >= apart, F.lit(True)), F.col("created_at")))
    placed = begins.withColumn("begin", F.last("begin", ignorenulls=True).over(in_day))

    by_day = Window.partitionBy("user_id").orderBy("day")
    days = placed.groupBy("user_id", "day").agg(
        F.min("begin").alias("first"), F.max("begin").alias("last"), F.max("created_at").alias("end")
    )
    days = days.withColumn("goes_on", F.coalesce(micros("first") - F.lag(micros("end")).over(by_day) < apart, F.lit(False)))
    # a day's last session began on that day unless it is its first one too and goes on itself
    begun = F.when(~F.col("goes_on") | (F.col("last") > F.col("first")), F.col("last"))
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    moved = days.withColumn("started_at", F.last(begun, ignorenulls=True).over(before)).where("goes_on")
    moved = moved.select("user_id", F.col("first").alias("begin"), "started_at")

    whole = placed.join(moved, ["user_id", "begin"], "left").withColumn("started_at", F.coalesce("started_at", "begin"))
    return whole.groupBy("user_id", "started_at").agg(
        F.max("created_at").alias("ended_at"), F.count_distinct("id").alias("messages")
    )
