"""Streams resumed from their checkpoint end with the same results as one batch computation."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cartsignal.operators.sessions import session_index
from cartsignal.session import fresh_dir
from cartsignal.sources.schemas import ACTIONS_SCHEMA
from cartsignal.streaming import events


def _arrivals():
    base = datetime(2016, 3, 1, 10, 0, 0)
    first = [
        (1, 10, base, None, 1, 8, 5),
        (1, 10, base + timedelta(minutes=10), None, 4, 8, 5),
        (2, 20, base + timedelta(hours=1), 1, 6, 9, 7),
        (2, 20, base + timedelta(hours=1), 1, 6, 9, 7),
    ]
    # the second file holds a row that arrives a day late and rows far later
    second = [
        (1, 11, base + timedelta(minutes=20), None, 1, 8, 5),
        (1, 11, base + timedelta(days=2), None, 4, 8, 5),
        (2, 21, base + timedelta(days=3), None, 1, 9, 7),
    ]
    return first, second


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, ACTIONS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_counts_resume_without_loss_or_double_counting(spark):
    first, second = _arrivals()
    base = fresh_dir(spark, "test_stream_counts")
    source = f"{base}/source"
    os.makedirs(source, exist_ok=True)
    _write(spark, first, source, "part1")
    glob = f"{source}/*/*.parquet"
    events.run_user_action_counts(spark, glob, f"{base}/out", f"{base}/checkpoint")
    _write(spark, second, source, "part2")
    events.run_user_action_counts(spark, glob, f"{base}/out", f"{base}/checkpoint")
    got = {(r.user_id, r.action): (r.events, r.last_ts) for r in events.current_user_action_counts(spark, f"{base}/out").collect()}
    everything = spark.createDataFrame(first + second, ACTIONS_SCHEMA)
    want = {
        (r.user_id, r.action): (r.n, r.last)
        for r in everything.groupBy("user_id", "action").agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last")).collect()
    }
    assert got == want


def test_sessions_resume_and_finish_like_batch(spark):
    first, second = _arrivals()
    base = fresh_dir(spark, "test_stream_sessions")
    source = f"{base}/source"
    os.makedirs(source, exist_ok=True)
    _write(spark, first, source, "part1")
    glob = f"{source}/*/*.parquet"
    events.run_session_windows(spark, glob, f"{base}/out", f"{base}/checkpoint")
    _write(spark, second, source, "part2")
    events.run_session_windows(spark, glob, f"{base}/out", f"{base}/checkpoint")
    everything = spark.createDataFrame(first + second, ACTIONS_SCHEMA)
    got = sorted(tuple(r) for r in events.finish_sessions(spark, everything, f"{base}/out").collect())
    index = session_index(everything)
    want = sorted(
        tuple(r)
        for r in everything.join(index, ["user_id", "ts"])
        .groupBy("user_id", "session_id")
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("action") == 4, 1)).alias("orders"),
        )
        .drop("session_id")
        .collect()
    )
    assert got == want
    # the late row of the second file joined user 1's first session
    assert (1, datetime(2016, 3, 1, 10, 0), datetime(2016, 3, 1, 10, 20), 3, 1) in got


def test_streams_emit_all_that_can_no_longer_change(spark):
    # made-up log of nine days, read one day at a time; nothing is finished in batch
    start, rows = datetime(2016, 3, 1), []
    for i in range(9 * 24 * 6):
        at = start + timedelta(minutes=10 * i + i % 7)
        rows.append((i // 5 % 4, i % 30, at, None, 4 if i % 3 == 0 else 1, 8 + i % 2, 5))
    base = fresh_dir(spark, "test_stream_emits")
    for day in range(9):
        _write(spark, rows[day * 144 : (day + 1) * 144], f"{base}/source", f"day{day}")
    glob, log = f"{base}/source/*/*.parquet", spark.createDataFrame(rows, ACTIONS_SCHEMA)
    final = max(x[2] for x in rows) - timedelta(days=2)

    events.run_session_windows(spark, glob, f"{base}/sessions", f"{base}/sessions-state", files_per_batch=1)
    sessions = log.join(session_index(log), ["user_id", "ts"]).groupBy("user_id", "session_id")
    sessions = sessions.agg(F.min("ts").alias("a"), F.max("ts").alias("b"), F.count("*").alias("n"), F.count_if(F.expr("action = 4")).alias("o"))
    closed = [tuple(x) for x in sessions.drop("session_id").collect() if x.b + timedelta(minutes=30) < final]
    assert sorted(map(tuple, events.emitted_sessions(spark, f"{base}/sessions").collect())) == sorted(closed) and len(closed) > 100

    events.run_hourly_category_orders(spark, glob, f"{base}/hours", f"{base}/hours-state", files_per_batch=1)
    hours = log.where("action = 4").groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("h"), "category")
    hours = hours.agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("u")).collect()
    got = {tuple(x) for x in events.emitted_hours(spark, f"{base}/hours").collect()}
    last_order = max(x[2] for x in rows if x[4] == 4) - timedelta(days=2)
    assert got == {tuple(x) for x in hours if x.h + timedelta(hours=1) <= last_order} and len(got) > 200


def test_only_a_missing_folder_counts_as_empty(spark, tmp_path):
    assert events.emitted_hours(spark, str(tmp_path / "none")).count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part.parquet").write_text("no table")
    with pytest.raises(Exception, match="part.parquet"):
        events.emitted_hours(spark, str(tmp_path / "broken")).collect()
