"""Streaming jobs over a folder of tables: replay the event log as a stream, then read the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartsignal.session import fresh_dir, table_path
from cartsignal.sources.tables import ACTIONS, ShopTables
from cartsignal.streaming import events


def streaming_user_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-user, per-action event counts and latest timestamps from the streamed event log."""
    base = fresh_dir(spark, "stream_user_action_counts")
    events.run_user_action_counts(spark, table_path(folder, ACTIONS), f"{base}/out", f"{base}/checkpoint")
    return events.current_user_action_counts(spark, f"{base}/out")


def streaming_session_windows(spark: SparkSession, folder: str) -> DataFrame:
    """User sessions (30-minute gap) from the streamed event log, rows up to two days late included."""
    base = fresh_dir(spark, "stream_sessions")
    events.run_session_windows(spark, table_path(folder, ACTIONS), f"{base}/out", f"{base}/checkpoint")
    return events.finish_sessions(spark, ShopTables(spark, folder).actions, f"{base}/out")


def streaming_hourly_category_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly order rows and distinct buyers per category from the streamed event log."""
    base = fresh_dir(spark, "stream_hourly_orders")
    events.run_hourly_category_orders(spark, table_path(folder, ACTIONS), f"{base}/out", f"{base}/checkpoint")
    return events.finish_hourly(spark, ShopTables(spark, folder).actions, f"{base}/out")
