"""Visits of users, told from the times of their events, and what happened before an error.

A visit is a longest run of one user's events in which each comes less than ``gap``
minutes after the one before.  Events are first summed up per user and stretch of that
length, whose events always belong together.  So even a very active user is spread
over many tasks, and only these sums, *spans*, are put in order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_MINUTES = 30
_SPAN = ["user_id", "session_start", "last_ts"]


def _stretch(ts: str, minutes: int) -> Column:
    """Number of the stretch of so many minutes that a time lies in, counted from year 1."""
    since = F.expr(f"CAST(CAST({ts} - TIMESTAMP_NTZ'0001-01-01 00:00:00' AS INTERVAL MINUTE) AS BIGINT)")
    return F.floor(since / minutes)


def _later(ts: str, minutes: int) -> Column:
    return F.expr(f"{ts} + INTERVAL '{minutes}' MINUTE")


def event_spans(events: DataFrame, counted: Mapping[str, str], gap: int = GAP_MINUTES) -> DataFrame:
    """Spans of ``events``: ``user_id``, ``session_start``, ``last_ts``, ``n_events`` and a count per event type.

    ``counted`` maps the name of each further count to its event type.  Events without
    user or time are left out; repeated ones count again.
    """
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL")
    counts = [F.count_if(F.col("event_type") == kind).alias(name) for name, kind in counted.items()]
    spans = known.groupBy("user_id", _stretch("ts", gap).alias("stretch")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_events"), *counts
    )
    return spans.drop("stretch")


def merge_spans(spans: DataFrame, gap: int = GAP_MINUTES) -> DataFrame:
    """Join spans of a user that overlap or lie less than ``gap`` minutes apart; their counts are added up."""
    in_order = Window.partitionBy("user_id").orderBy("session_start", "last_ts")
    before = F.max("last_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("before", before).withColumn("begins", F.coalesce(F.col("session_start") >= _later("before", gap), F.lit(True)).cast("int"))
    numbered = begins.withColumn("visit", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    counts = [F.sum(c).alias(c) for c in spans.columns if c not in _SPAN]
    return numbered.groupBy("user_id", "visit").agg(F.min("session_start").alias("session_start"), F.max("last_ts").alias("last_ts"), *counts).drop("visit")


def with_end(spans: DataFrame, gap: int = GAP_MINUTES) -> DataFrame:
    """Merged spans as visits: ``session_end``, ``gap`` minutes after the last event, takes the place of ``last_ts``."""
    counts = [c for c in spans.columns if c not in _SPAN]
    return spans.select("user_id", "session_start", _later("last_ts", gap).alias("session_end"), *counts)


def count_overlapping(visits: DataFrame) -> DataFrame:
    """``visits`` with ``n_overlapping``, the other visits going on at some moment of each; a visit excludes its end.

    Visits that overlap one have begun before its end and haven't ended by its start.
    Both numbers come from running counts along the time line, which are taken minute
    by minute and carried over, so no two visits are ever compared.  A user's own
    visits don't overlap.
    """
    row = F.struct(*visits.columns)
    ends = F.struct(F.col("session_end").alias("at"), F.lit(0).alias("begins"))
    starts = F.struct(F.col("session_start").alias("at"), F.lit(1).alias("begins"))
    moments = visits.select(row.alias("visit"), F.explode(F.array(ends, starts)).alias("m")).select("visit", "m.*").withColumn("minute", _stretch("at", 1))
    totals = moments.groupBy("minute").agg(F.sum("begins").alias("begun"), F.sum(1 - F.col("begins")).alias("ended"))
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(F.col("minute").alias("of"), F.coalesce(F.sum("begun").over(before), F.lit(0)).alias("begun"), F.coalesce(F.sum("ended").over(before), F.lit(0)).alias("ended"))
    # at the same moment, visits end before others begin
    within = Window.partitionBy("minute").orderBy("at", "begins").rangeBetween(Window.unboundedPreceding, 0)
    counted = moments.withColumns({"begun_here": F.sum("begins").over(within), "ended_here": F.sum(1 - F.col("begins")).over(within)})
    both = counted.join(carried, F.col("minute") == F.col("of"))
    share = F.when(F.col("begins") == 1, -(F.col("ended") + F.col("ended_here"))).otherwise(F.col("begun") + F.col("begun_here"))
    return both.groupBy("visit").agg((F.sum(share) - 1).alias("n_overlapping")).select("visit.*", "n_overlapping")


def errors_by_load(visits: DataFrame) -> DataFrame:
    """How often visits meet an error, by the number of others going on: ``visits`` with ``n_overlapping`` and ``n_errors``.

    Numbers are put in bands that start at 0, 1, 2, 4, 8...  Returns ``at_least`` (where
    the band starts), ``n_visits``, ``n_with_errors`` and their ratio ``error_rate``.
    """
    band = F.when(F.col("n_overlapping") > 0, F.expr("shiftleft(1L, length(bin(n_overlapping)) - 1)")).otherwise(0)
    counts = visits.groupBy(band.alias("at_least")).agg(F.count(F.lit(1)).alias("n_visits"), F.count_if(F.col("n_errors") > 0).alias("n_with_errors"))
    return counts.withColumn("error_rate", F.col("n_with_errors") / F.col("n_visits"))


def last_before_errors(events: DataFrame, error: str = "error", minutes: int = 1440) -> DataFrame:
    """For every error, the same user's newest event of another type before it, however long ago.

    Returns ``event_id``, ``user_id``, ``error_ts`` and ``last_event_id``, ``last_type``,
    ``last_ts``, null if there is none.  Events at the very time of the error don't
    count; of several at one time, the largest id does, then the greatest type.

    Events are searched in stretches of so many ``minutes``.  What was last at the end
    of a stretch is carried on to those after it.
    """
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL")
    is_error = F.col("event_type") == error
    event = F.struct("ts", "event_id", "event_type")
    rows = known.select("user_id", "ts", "event_id", _stretch("ts", minutes).alias("stretch"), is_error.alias("is_error"), F.when(~is_error, event).alias("other"))
    by_user = Window.partitionBy("user_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("user_id", "stretch").agg(F.max("other").alias("other"))
    carried = ends.select("user_id", "stretch", F.last("other", ignorenulls=True).over(by_user).alias("carried"))
    # errors come first among the events of one time, so they see only earlier ones
    within = Window.partitionBy("user_id", "stretch").orderBy("ts", F.desc("is_error"), "other").rowsBetween(Window.unboundedPreceding, 0)
    errors = rows.withColumn("last", F.last("other", ignorenulls=True).over(within)).where("is_error")
    last = F.coalesce("last", "carried")
    return errors.join(carried, ["user_id", "stretch"]).select(
        "event_id", "user_id", F.col("ts").alias("error_ts"), last["event_id"].alias("last_event_id"), last["event_type"].alias("last_type"), last["ts"].alias("last_ts")
    )
