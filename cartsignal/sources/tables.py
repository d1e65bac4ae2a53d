"""Readers for a folder holding the shop tables as Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.functions.columns import parse_iso_date
from cartsignal.session import table_path
from cartsignal.sources.schemas import ACTIONS_SCHEMA, PRODUCTS_SCHEMA, REVIEWS_SCHEMA, USERS_RAW_SCHEMA

ACTIONS = "shop_actions"
USERS = "shop_users"
PRODUCTS = "shop_products"
REVIEWS = "item_reviews"


def read_actions(spark: SparkSession, path: str) -> DataFrame:
    """The event log with its declared schema; every row, repeats included."""
    return spark.read.schema(ACTIONS_SCHEMA).parquet(path)


def read_users_raw(spark: SparkSession, path: str) -> DataFrame:
    """The user file with the registration date as text, whether it is stored as text or, after an import, as a date."""
    stored = spark.read.parquet(path)
    return stored.select(*[F.col(x.name).cast(x.dataType) for x in USERS_RAW_SCHEMA])


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """The user file with ``registered`` parsed to a date, NULL when not a valid yyyy-MM-dd date."""
    raw = read_users_raw(spark, path)
    return raw.withColumn("registered", parse_iso_date("registered"))


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRODUCTS_SCHEMA).parquet(path)


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REVIEWS_SCHEMA).parquet(path)


@dataclass(frozen=True)
class ShopTables:
    """The four shop tables of one folder, read lazily with explicit schemas."""

    spark: SparkSession
    folder: str

    @property
    def actions(self) -> DataFrame:
        return read_actions(self.spark, table_path(self.folder, ACTIONS))

    @property
    def users_raw(self) -> DataFrame:
        return read_users_raw(self.spark, table_path(self.folder, USERS))

    @property
    def users(self) -> DataFrame:
        return read_users(self.spark, table_path(self.folder, USERS))

    @property
    def products(self) -> DataFrame:
        return read_products(self.spark, table_path(self.folder, PRODUCTS))

    @property
    def reviews(self) -> DataFrame:
        return read_reviews(self.spark, table_path(self.folder, REVIEWS))
