"""Cutting the event log at a cutoff: history before it, the label window after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.functions.frame import Frame


def history(actions: DataFrame, frame: Frame, days: int | None = None) -> DataFrame:
    """Events with ``ts < cutoff`` (and ``ts >= cutoff - days`` when ``days`` is given).

    Both bounds are plain range predicates on ``ts`` and reach the Parquet scan as
    pushed filters.
    """
    cond = F.col("ts") < frame.lit_cutoff()
    if days is not None:
        cond = cond & (F.col("ts") >= frame.lit_start(days))
    return actions.where(cond)


def label_window(actions: DataFrame, frame: Frame) -> DataFrame:
    """Events with ``cutoff <= ts < cutoff + horizon``."""
    return actions.where((F.col("ts") >= frame.lit_cutoff()) & (F.col("ts") < frame.lit_horizon_end()))


def split_time(actions: DataFrame, frame: Frame) -> DataFrame:
    """Every event before the end of the label window, tagged ``history`` or ``label``.

    History has no lower bound, so events stamped before the log's nominal start
    stay in it; repeated rows are kept.
    """
    return actions.where(F.col("ts") < frame.lit_horizon_end()).withColumn(
        "frame", F.when(F.col("ts") < frame.lit_cutoff(), F.lit("history")).otherwise(F.lit("label"))
    )
