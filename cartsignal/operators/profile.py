"""Profiling and data checks: column profiles, value frequencies, key audits, order profile."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cartsignal.functions.columns import ORDER, count_where
from cartsignal.functions.frame import Frame
from cartsignal.operators.joins import single_row


def _value_groups(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, value, count) per distinct value of each column.

    One aggregation branch per column, each reading only its own column and
    combining map-side; no ``Expand`` of the whole row per column.
    """
    parts = [
        df.groupBy(F.col(c).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "value", "count")
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Frequency of every value of each column; NULL is its own value."""
    return _value_groups(df, table, columns)


def profile_table(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: Spark type, row count, exact distinct count (NULL counts once) and NULL count."""
    columns = list(columns or df.columns)
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    groups = _value_groups(df, table, columns)
    stats = groups.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).alias("null_count"),
    )
    type_col = F.lit(None).cast("string")
    for c in columns:
        type_col = F.when(F.col("column_name") == c, F.lit(types[c])).otherwise(type_col)
    return stats.select("table_name", "column_name", type_col.alias("data_type"), "row_count", "distinct_count", "null_count")


def column_figures(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, NULLs, different values, the sum of a numeric column, and the least and greatest text, date or time."""
    parts = []
    for field in df.schema.fields:
        value, numeric = F.col("value"), isinstance(field.dataType, NumericType)
        bound = lambda figure: F.lit(None).cast("string") if numeric else figure.cast("string")
        parts.append(
            df.groupBy(F.col(field.name).alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
                F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
                F.count("value").alias("distinct_count"),
                (F.sum(value * F.col("n")).cast("double") if numeric else F.lit(None).cast("double")).alias("total"),
                bound(F.min("value")).alias("lowest"),
                bound(F.max("value")).alias("highest"),
            )
            .select(F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def grain_audit(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Rows against distinct key values (NULL counting as a value) and keys that repeat."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        count_where(F.col("_n") > 1).alias("repeated_keys"),
    ).select(F.lit(table).alias("table_name"), "rows", "distinct_keys", "repeated_keys")


def order_profile(actions: DataFrame, target: int) -> DataFrame:
    """Target-category order rows per item with the overall total and number of ordered items."""
    per_item = (
        actions.where((F.col("action") == ORDER) & (F.col("category") == target))
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    totals = single_row(per_item.agg(F.sum("orders").alias("total_orders"), F.count(F.lit(1)).alias("ordered_items")))
    return per_item.select(
        "item_id", "orders", totals["total_orders"].alias("total_orders"), totals["ordered_items"].alias("ordered_items")
    )


def activity_vs_orders(actions: DataFrame, frame: Frame, target: int, recent_days: int = 28) -> DataFrame:
    """Per history user: all history events, recent events and label-window target orders.

    Missing recent events or orders stay NULL rather than 0, as in a left join of
    separate counts; computed here in a single aggregation.
    """
    c, end = frame.lit_cutoff(), frame.lit_horizon_end()
    ts = F.col("ts")
    in_hist = ts < c
    recent = in_hist & (ts >= frame.lit_start(recent_days))
    bought = (ts >= c) & (F.col("action") == ORDER) & (F.col("category") == target)
    return (
        actions.where(ts < end)
        .groupBy("user_id")
        .agg(
            count_where(in_hist).alias("events"),
            count_where(recent).alias("_recent"),
            count_where(bought).alias("_orders"),
        )
        .where(F.col("events") > 0)
        .select(
            "user_id",
            "events",
            F.nullif(F.col("_recent"), F.lit(0)).alias("recent_events"),
            F.nullif(F.col("_orders"), F.lit(0)).alias("label_orders"),
        )
    )
