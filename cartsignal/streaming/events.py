"""Streaming operators over the event log.

Each job reads the event log as a file stream in arrival order, keeps its state
in a checkpoint folder and writes every micro-batch's output under its batch id
with ``foreachBatch``.  A batch that is replayed after a failure rewrites the
same folder, so restarts neither lose nor double-count rows.

Event time: rows may arrive up to two days after their timestamp, so windows and
sessions use a two-day watermark.  Watermarks need an instant, so the
wall-clock ``ts`` is read as UTC for event time (``ntz_to_instant``) and results
are reported in wall-clock time again.

A bounded replay (``availableNow``) ends with some windows and sessions still
open in the state store.  ``finish_*`` computes exactly those from the source
table in batch, so the final tables equal a full batch computation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.functions.columns import ORDER, instant_to_ntz, ntz_to_instant
from cartsignal.operators.sessions import sessionize
from cartsignal.session import read_or_empty
from cartsignal.sources.schemas import ACTIONS_SCHEMA

LATENESS = "2 days"
# A session ends after a gap strictly greater than 1800 s: a gap of exactly
# 1800 s must stay inside, so the session window is one microsecond longer.
SESSION_GAP = "1800 seconds 1 microsecond"
MERGE_FIRST = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def stream_path(path: str) -> str:
    """A file-stream source path: directories as they are, a single local file as a one-file glob."""
    if "://" not in path and os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def event_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ACTIONS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path)).withColumn("_et", ntz_to_instant("ts"))


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def _run(agg: DataFrame, mode: str, out: str, checkpoint: str):
    """Processes everything the source holds now, in as many micro-batches as its limits give, then stops.

    Rerunning with the same checkpoint resumes after the last committed batch.
    """
    query = (
        agg.writeStream.outputMode(mode)
        .foreachBatch(_batch_writer(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    return read_or_empty(spark, out, f"{schema}, batch_id int")


def emitted_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The sessions that the stream has closed so far."""
    return _read_batches(spark, out, SESSIONS_SCHEMA).drop("batch_id")


def emitted_hours(spark: SparkSession, out: str) -> DataFrame:
    """The hours that the stream has completed so far."""
    return _read_batches(spark, out, HOURLY_SCHEMA).drop("batch_id")


# --- running per-user, per-action counts -------------------------------------------------

COUNTS_SCHEMA = "user_id bigint, action int, events bigint, last_ts timestamp_ntz"


def user_action_counts(stream: DataFrame) -> DataFrame:
    """Running event count and latest timestamp per (user, action); late rows count."""
    return stream.groupBy("user_id", "action").agg(F.count(F.lit(1)).alias("events"), F.max("ts").alias("last_ts"))


def run_user_action_counts(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None):
    """Processes what the source holds in update mode; each batch writes the keys it changed."""
    agg = user_action_counts(event_stream(spark, source, files_per_batch))
    return _run(agg, "update", out, checkpoint)


def current_user_action_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest written state of every (user, action): the row of its newest batch."""
    changes = _read_batches(spark, out, COUNTS_SCHEMA)
    newest = F.max_by(F.struct("events", "last_ts"), "batch_id")
    return changes.groupBy("user_id", "action").agg(newest.alias("s")).select("user_id", "action", "s.events", "s.last_ts")


# --- sessions --------------------------------------------------------------------------------

SESSIONS_SCHEMA = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint, orders bigint"


def closed_sessions(stream: DataFrame) -> DataFrame:
    """Sessions per user, emitted once the watermark shows no late row can change them."""
    return (
        stream.withWatermark("_et", LATENESS)
        .groupBy("user_id", F.session_window("_et", SESSION_GAP).alias("_sw"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("action") == ORDER, 1)).alias("orders"),
        )
        .select("user_id", "session_start", "session_end", "events", "orders")
    )


def run_session_windows(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None):
    """Processes what the source holds; each task merges the events of a session before they are shuffled.

    All sessions of a user are closed by one task, which for a crawler-like user would else receive a large share of all events.
    """
    before = spark.conf.get(MERGE_FIRST)
    spark.conf.set(MERGE_FIRST, "true")
    try:
        return _run(closed_sessions(event_stream(spark, source, files_per_batch)), "append", out, checkpoint)
    finally:
        spark.conf.set(MERGE_FIRST, before)


def finish_sessions(spark: SparkSession, events: DataFrame, out: str, gap_seconds: int = 1800) -> DataFrame:
    """Emitted sessions plus those still open at the end of a bounded replay.

    Sessions close in time order per user, so the open ones hold exactly the
    user's events after their last emitted session; those are sessionized in
    batch.
    """
    emitted = emitted_sessions(spark, out)
    last = emitted.groupBy("user_id").agg(F.max("session_end").alias("_closed_until"))
    tail = events.join(last, "user_id", "left").where(
        F.col("_closed_until").isNull() | (F.col("ts") > F.col("_closed_until"))
    ).drop("_closed_until")
    open_sessions = (
        sessionize(tail.select("user_id", "ts", "action"), gap_seconds)
        .where("session_id IS NOT NULL")
        .groupBy("user_id", "session_id")
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("action") == ORDER, 1)).alias("orders"),
        )
        .drop("session_id")
    )
    return emitted.unionByName(open_sessions)


# --- hourly orders per category --------------------------------------------------------------

HOURLY_SCHEMA = "hour_start timestamp_ntz, category int, orders bigint, buyers bigint"


def hourly_category_orders(stream: DataFrame) -> DataFrame:
    """Order rows and distinct buyers per (hour, category), emitted when the hour can no longer change.

    Distinct buyers come from a chained aggregation — per (hour, category, user),
    then per (hour, category) — since streaming has no distinct aggregate.
    """
    per_user = (
        stream.where(F.col("action") == ORDER)
        .withWatermark("_et", LATENESS)
        .groupBy(F.window("_et", "1 hour").alias("_w"), "category", "user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_user.groupBy(F.window(F.window_time("_w"), "1 hour").alias("_h"), "category")
        .agg(F.sum("_n").alias("orders"), F.count(F.lit(1)).alias("buyers"))
        .select(instant_to_ntz(F.col("_h.start")).alias("hour_start"), "category", "orders", "buyers")
    )


def run_hourly_category_orders(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None):
    return _run(hourly_category_orders(event_stream(spark, source, files_per_batch)), "append", out, checkpoint)


def finish_hourly(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """Emitted hours plus the hours still open at the end of a bounded replay, computed in batch."""
    emitted = emitted_hours(spark, out)
    orders = events.where(F.col("action") == ORDER).withColumn(
        "hour_start", F.timestamp_add("HOUR", F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "ts"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    )
    pending = orders.join(emitted.select("hour_start", "category"), ["hour_start", "category"], "left_anti")
    rest = pending.groupBy("hour_start", "category").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers")
    )
    return emitted.unionByName(rest)
