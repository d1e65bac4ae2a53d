"""Join helpers: one-row aggregates and cohort restriction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def single_row(df: DataFrame) -> Column:
    """The one row of a global aggregate as a struct column, evaluated once as a scalar subquery.

    ``table.select(col / single_row(totals)["n"])`` is the DataFrame form of
    ``SELECT col / (SELECT sum(...) FROM ...)``: the aggregate runs once, its row
    is inlined into the projection, and the table is neither shuffled nor joined.
    """
    return df.select(F.struct(*[F.col(c) for c in df.columns]).alias("_row")).scalar()


def restrict_to_cohort(df: DataFrame, cohort: DataFrame, key: str | list[str] = "user_id") -> DataFrame:
    """Rows of ``df`` whose key occurs in ``cohort``; a key repeated in the cohort does not repeat rows."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(cohort.select(*keys), keys, "left_semi")
