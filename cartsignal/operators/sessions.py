"""Sessionization of the event log.

A user's session changes when the gap to the user's previous distinct timestamp
is strictly greater than the limit; equal timestamps always share a session, and
sessions are numbered from 1 per user in time order.

Plan shape.  A per-user window over raw events would put a crawler-like user,
possibly a large share of all rows, into one task.  Instead:

1. events are dealt by (user, hour), and the gaps between consecutive timestamps
   of an hour are marked and counted;
2. each (user, hour) is summarised (first, last, inner splits) and a window over
   the user's hours (bounded by the length of the log in hours, not by its
   volume) decides whether the hour opens a session and how many sessions came
   before it;
3. the session number is the hour's base plus the running split count.

The events stay where the first step dealt them: only the summaries are joined to
them, so the log is shuffled once with all its columns and once with two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.functions.columns import ntz

_EPOCH_TEXT = "1970-01-01 00:00:00"


def _gap(seconds: int) -> F.Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds).cast("decimal(18,6)"))


def _marked(events: DataFrame, gap_seconds: int, user: str, ts: str) -> DataFrame:
    """``events`` with their ``_hour``, whether a session starts within it at the event, and how many did up to there."""
    in_hour = Window.partitionBy(user, "_hour").orderBy(ts)
    opens = F.col(ts) > F.lag(ts).over(in_hour) + _gap(gap_seconds)
    marked = events.withColumn("_hour", F.timestamp_diff("HOUR", ntz(_EPOCH_TEXT), F.col(ts))).withColumn("_split", F.when(opens, 1).otherwise(0))
    return marked.withColumn("_run", F.sum("_split").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))


def _hour_bases(events: DataFrame, gap_seconds: int, user: str, ts: str) -> DataFrame:
    """Per user and hour with events: the number of the session that holds the hour's first event."""
    stamps = events.select(user, ts).where(F.col(ts).isNotNull() & F.col(user).isNotNull())
    hours = _marked(stamps, gap_seconds, user, ts).groupBy(user, "_hour").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.sum("_split").alias("_inner")
    )
    by_hour = Window.partitionBy(user).orderBy("_hour")
    prev_last = F.lag("_last").over(by_hour)
    hours = hours.withColumn("_opens", F.when(prev_last.isNull() | (F.col("_first") > prev_last + _gap(gap_seconds)), 1).otherwise(0))
    before = F.sum(F.col("_opens") + F.col("_inner")).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    return hours.select(user, "_hour", (F.coalesce(before, F.lit(0)) + F.col("_opens")).alias("_base"))


def sessionize(events: DataFrame, gap_seconds: int = 1800, user: str = "user_id", ts: str = "ts") -> DataFrame:
    """``events`` with a ``session_id`` column; every input row is kept, without a session if it lacks a user or a time."""
    bases = _hour_bases(events, gap_seconds, user, ts)
    number = (F.col("_base") + F.col("_run")).cast("long").alias("session_id")
    return _marked(events, gap_seconds, user, ts).join(bases, [user, "_hour"], "left").select(*events.columns, number)


def session_minima(
    events: DataFrame, derived: dict[str, F.Column], values: dict[str, F.Column], gap_seconds: int = 1800, user: str = "user_id", ts: str = "ts"
) -> DataFrame:
    """One row per session with the smallest of each of ``values`` over its events; these may use the ``derived`` columns.

    The events of an hour are summarised where they were dealt, up to each gap, and only the summaries are put together to
    sessions: the log is shuffled once. A user has few summaries an hour, however many events.
    """
    stamped = events.where(F.col(ts).isNotNull() & F.col(user).isNotNull())
    marked = _marked(stamped, gap_seconds, user, ts).withColumns(derived)
    parts = marked.groupBy(user, "_hour", "_run").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), *[F.min(value).alias(name) for name, value in values.items()]
    )
    in_time = Window.partitionBy(user).orderBy("_first")
    last = F.lag("_last").over(in_time)
    parts = parts.withColumn("_opens", F.when(last.isNull() | (F.col("_first") > last + _gap(gap_seconds)), 1).otherwise(0))
    parts = parts.withColumn("session_id", F.sum("_opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return parts.groupBy(user, "session_id").agg(*[F.min(name).alias(name) for name in values])


def session_index(events: DataFrame, gap_seconds: int = 1800, user: str = "user_id", ts: str = "ts") -> DataFrame:
    """One row per distinct (user, ts) with its ``session_id``."""
    stamps = events.select(user, ts).where(F.col(ts).isNotNull() & F.col(user).isNotNull()).distinct()
    return sessionize(stamps, gap_seconds, user, ts)
