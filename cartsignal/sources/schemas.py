"""Explicit schemas of the four shop tables.

Reading with a declared schema keeps types stable across files and scale factors
and lets the Parquet reader prune columns and push filters without inference.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One logged event; the table has no key and repeated rows are real data.
ACTIONS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("module_id", IntegerType()),
        StructField("action", IntegerType()),
        StructField("category", IntegerType()),
        StructField("brand", IntegerType()),
    ]
)

# The user file as stored: the registration date is free text.
USERS_RAW_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("age", StringType()),
        StructField("sex", IntegerType()),
        StructField("level", IntegerType()),
        StructField("registered", StringType()),
    ]
)

# The user file after ingestion: registration parsed to a date (NULL when invalid).
USERS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("age", StringType()),
        StructField("sex", IntegerType()),
        StructField("level", IntegerType()),
        StructField("registered", DateType()),
    ]
)

# Candidate items of the target category.
PRODUCTS_SCHEMA = StructType(
    [
        StructField("item_id", LongType()),
        StructField("a1", IntegerType()),
        StructField("a2", IntegerType()),
        StructField("a3", IntegerType()),
        StructField("category", IntegerType()),
        StructField("brand", IntegerType()),
    ]
)

# Review state per item and snapshot date.
REVIEWS_SCHEMA = StructType(
    [
        StructField("snapshot_date", DateType()),
        StructField("item_id", LongType()),
        StructField("review_bucket", IntegerType()),
        StructField("has_bad", IntegerType()),
        StructField("bad_rate", DoubleType()),
    ]
)
