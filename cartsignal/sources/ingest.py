"""Ingestion and output: typed tables, delimited files, materialized intermediates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from cartsignal.sources.schemas import ACTIONS_SCHEMA, USERS_SCHEMA
from cartsignal.sources.tables import read_actions, read_users

ACTIONS_BY_DATE_SCHEMA = StructType(ACTIONS_SCHEMA.fields + [StructField("date", DateType())])
MAX_RECORDS_PER_FILE = 5_000_000


def write_by_date(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet partitioned by ``date``.

    Rows are gathered by date, so a date has few files however many tasks read
    the log; adaptive execution splits large dates among tasks.
    """
    (
        df.hint("rebalance", "date")
        .sortWithinPartitions("date")
        .write.mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("date")
        .parquet(path)
    )


def ingest_actions(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read the event log with its fixed schema, add the event date, store it partitioned by date.

    Every row is kept, repeats and early-stamped rows included.  Returns the
    stored table read back with its schema.
    """
    events = read_actions(spark, source).withColumn("date", F.to_date("ts"))
    write_by_date(events, target)
    return spark.read.schema(ACTIONS_BY_DATE_SCHEMA).parquet(target)


def ingest_users(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read the user file, parse registration dates (invalid → NULL) and store the typed table."""
    read_users(spark, source).write.mode("overwrite").parquet(target)
    return spark.read.schema(USERS_SCHEMA).parquet(target)


def export_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence | None = None,
    header: bool = True,
    single_file: bool = False,
) -> None:
    """Write ``df`` as CSV, optionally globally ordered (range-partitioned sort, not one task).

    ``single_file`` gathers the output into one part file; use it only for
    outputs with a known small size such as one recommendation per user.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", str(header).lower()).csv(path)


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Store an intermediate result as Parquet and continue from the stored copy.

    Cuts the lineage: later stages and retries after an executor loss read the
    files instead of recomputing the plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    parts = list(partition_by or [])
    stored = StructType([f for f in df.schema.fields if f.name not in parts] + [df.schema[p] for p in parts])
    return df.sparkSession.read.schema(stored).parquet(path).select(*df.columns)


def publish(recommendations: DataFrame, path: str, order_by: Sequence) -> DataFrame:
    """Compute a list of recommendations once: stored as a table, and as an ordered CSV file of users and items.

    Returns the stored table, so that file and result are the same list.
    """
    stored = materialize(recommendations, f"{path}/table")
    export_csv(stored.orderBy(*order_by).select("user_id", "item_id"), f"{path}/csv")
    return stored
