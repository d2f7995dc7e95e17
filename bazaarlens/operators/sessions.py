"""Visits, and what buyers did before they booked: a user's events in order of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.expr import count_if, elapsed_hours, elapsed_micros, pct
from bazaarlens.operators.stats import exact_median
from bazaarlens.session import tasks_for


def _hour(time: str) -> Column:
    return F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time))


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a user's events with no gap of more than ``gap_minutes`` between them.

    Rows with equal event_id count once, and their order doesn't matter. Gaps are found
    within each user's hours, so a very active user is spread over many tasks; only the
    pieces of visits that an hour holds, a few at most, meet per user.
    """
    tasks = tasks_for(events)
    once = events.repartition(tasks, "event_id").groupBy("event_id").agg(
        F.min(F.struct("timestamp", "user_id", "event_type")).alias("e")).select("e.*")
    hours = once.withColumn("hour", _hour("timestamp")).repartition(tasks, "user_id", "hour")
    moments = hours.groupBy("user_id", "hour", "timestamp").agg(
        F.count(F.lit(1)).alias("events"), count_if(F.col("event_type") == "search_performed").alias("searches"),
        count_if(F.col("event_type") == "listing_viewed").alias("listing_views"))

    def begins(previous: str, start: str) -> Column:
        gap = elapsed_micros(previous, start) > gap_minutes * 60_000_000
        return F.when(F.col(previous).isNull() | gap, 1).otherwise(0)

    def summed(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            *[F.sum(c).cast("bigint").alias(c) for c in ("events", "searches", "listing_views")])

    inside = Window.partitionBy("user_id", "hour").orderBy("timestamp")
    pieces = summed(moments.withColumn("previous", F.lag("timestamp").over(inside)).withColumns({
        "piece": F.sum(begins("previous", "timestamp")).over(inside), "session_start": F.col("timestamp"),
        "session_end": F.col("timestamp")}), "user_id", "hour", "piece").repartition(tasks, "user_id")
    ordered = Window.partitionBy("user_id").orderBy("session_start")
    joined = pieces.withColumn("previous", F.lag("session_end").over(ordered)).withColumn(
        "session", F.sum(begins("previous", "session_start")).over(ordered))
    return summed(joined, "user_id", "session").drop("session")


def last_event_before(bookings: DataFrame, events: DataFrame) -> DataFrame:
    """``bookings`` with ``last_event`` and ``last_at``: the buyer's latest event strictly before ``booked_at``.

    Both are null where there is none; ties go to the greatest event_id. A booking meets
    the events of its own hour, and else the last event of the hours before, so a very
    active user is spread over many tasks.
    """
    moments = events.groupBy(F.col("user_id").alias("buyer_id"), "timestamp").agg(
        F.max(F.struct("event_id", "event_type")).alias("e")).select(
        "buyer_id", F.col("timestamp").alias("at"), _hour("timestamp").alias("hour"),
        F.struct(F.col("timestamp").alias("last_at"), F.col("e.event_type").alias("last_event")).alias("event"))
    asked = bookings.select("*", F.col("booked_at").alias("at"), _hour("booked_at").alias("hour"), F.lit(True).alias("asked"))
    rows = asked.unionByName(moments, allowMissingColumns=True)
    # Nulls come first, so "asked" in falling order puts a booking before an event of the same moment.
    inside = Window.partitionBy("buyer_id", "hour").orderBy("at", F.col("asked").desc_nulls_last())
    same_hour = rows.withColumn("event", F.last("event", ignorenulls=True).over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where("asked")

    hours = moments.groupBy("buyer_id", "hour").agg(F.max("event").alias("event")).unionByName(
        asked.select("buyer_id", "hour").distinct(), allowMissingColumns=True).groupBy("buyer_id", "hour").agg(
        F.max("event").alias("event"))
    before = Window.partitionBy("buyer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.select("buyer_id", "hour", F.last("event", ignorenulls=True).over(before).alias("earlier"))
    return same_hour.join(earlier, ["buyer_id", "hour"]).withColumn("event", F.coalesce("event", "earlier")).select(
        *bookings.columns, "event.last_event", "event.last_at")


def booking_paths(bookings: DataFrame, events: DataFrame) -> DataFrame:
    """Per kind of last event before a booking: bookings, how many were cancelled, and the median hours between.

    Bookings without an earlier event are counted under ``(none)``.
    """
    booked = bookings.where(F.col("booked_at").isNotNull()).select("buyer_id", "booked_at", "status")
    paths = last_event_before(booked, events).select(
        F.coalesce("last_event", F.lit("(none)")).alias("last_event"), "status",
        elapsed_hours("last_at", "booked_at").alias("hours"))
    counts = paths.groupBy("last_event").agg(
        F.count(F.lit(1)).alias("bookings"), count_if(F.col("status") == "cancelled").alias("cancelled"))
    return counts.withColumn("cancel_pct", pct("cancelled", "bookings")).join(
        exact_median(paths, ["last_event"], "hours", "median_hours").drop("n"), "last_event", "left")
