"""Checks of coded columns against their documented values; bad rows are set aside with the names of their bad columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.functions.columns import age_code, count_where, ntz, parse_iso_date
from cartsignal.sources.ingest import materialize
from cartsignal.sources.tables import ACTIONS, PRODUCTS, REVIEWS, USERS

def shop_rules() -> dict[str, dict[str, Column]]:
    """For each table, the condition that a value of each coded column meets. A NULL is allowed everywhere."""
    col, between = F.col, lambda name, low, high: F.col(name).between(low, high)
    day = lambda text: F.lit(text).cast("date")
    return {
        ACTIONS: {
            "ts": (col("ts") >= ntz("2016-02-01 00:00:00")) & (col("ts") < ntz("2016-04-16 00:00:00")),
            "action": between("action", 1, 6),
            "category": between("category", 4, 11),
            "module_id": between("module_id", 0, 348),
        },
        USERS: {
            "age": age_code("age").isNotNull(),
            "sex": between("sex", 0, 2),
            "level": between("level", 1, 5),
            "registered": parse_iso_date("registered").isNotNull(),
        },
        PRODUCTS: {
            "a1": col("a1").isin(-1, 1, 2, 3),
            "a2": col("a2").isin(-1, 1, 2),
            "a3": col("a3").isin(-1, 1, 2),
            "category": col("category") == 8,
        },
        REVIEWS: {
            "snapshot_date": between("snapshot_date", day("2016-02-01"), day("2016-04-15")),
            "review_bucket": between("review_bucket", 0, 4),
            "has_bad": col("has_bad").isin(0, 1),
            "bad_rate": between("bad_rate", 0.0, 1.0),
        },
    }


def with_invalid_columns(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """``df`` with ``invalid_columns``: the names of the columns whose value is not NULL and breaks its rule."""
    broken = [F.when(F.col(c).isNotNull() & ~valid, F.lit(c)) for c, valid in rules.items()]
    return df.withColumn("invalid_columns", F.array_compact(F.array(*broken)))


def quarantine(df: DataFrame, rules: Mapping[str, Column], path: str) -> tuple[DataFrame, DataFrame]:
    """Store the valid rows in ``path``/clean and the others, with ``invalid_columns``, in ``path``/quarantined; return both."""
    checked = with_invalid_columns(df, rules)
    clean = materialize(checked.where("size(invalid_columns) = 0").drop("invalid_columns"), f"{path}/clean")
    return clean, materialize(checked.where("size(invalid_columns) > 0"), f"{path}/quarantined")


def validity(clean: DataFrame, quarantined: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Per column: all rows of the table, its NULLs and its invalid values. Reads only these columns."""
    figures = lambda df, invalid: df.agg(
        F.count("*").alias("rows"),
        *[count_where(F.col(c).isNull()).alias(f"nulls_{c}") for c in columns],
        *[invalid(c).alias(f"invalid_{c}") for c in columns],
    )
    both = figures(clean, lambda c: F.lit(0).cast("long")).union(
        figures(quarantined, lambda c: count_where(F.array_contains("invalid_columns", c)))
    )
    total = both.agg(*[F.sum(c).alias(c) for c in both.columns])
    named = [
        F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("row_count"), F.col(f"nulls_{c}").alias("null_count"),
                 F.col(f"invalid_{c}").alias("invalid_count"))
        for c in columns
    ]
    return total.select(F.lit(table).alias("table_name"), F.inline(F.array(*named)))
