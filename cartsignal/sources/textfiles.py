"""Delimited text files in any encoding, as shop systems export them, and their import into typed tables.

Fields that hold the separator, quotes or line ends are quoted, and quotes inside are doubled. A NULL is an empty field, and so
is an empty text, which therefore comes back as NULL. White space is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartsignal.functions.columns import parse_iso_date
from cartsignal.sources.schemas import ACTIONS_SCHEMA, PRODUCTS_SCHEMA, REVIEWS_SCHEMA, USERS_RAW_SCHEMA

FORMATS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "dateFormat": "yyyy-MM-dd", "escape": '"', "lineSep": "\n"}


@contextmanager
def _all_encodings(spark: SparkSession) -> Iterator[None]:
    """Lets Spark use encodings such as GBK, and replace characters that an encoding lacks instead of failing."""
    names = ("spark.sql.legacy.javaCharsets", "spark.sql.legacy.codingErrorAction")
    before = {k: spark.conf.get(k) for k in names}
    try:
        for k in names:
            spark.conf.set(k, "true")
        yield
    finally:
        for k, value in before.items():
            spark.conf.set(k, value)


def split_by_encoding(df: DataFrame, columns: Sequence[str], encoding: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose texts in ``columns`` the encoding can hold, and all others."""
    with _all_encodings(df.sparkSession):
        same = F.lit(True)
        for c in columns:
            same &= F.decode(F.encode(c, encoding), encoding).eqNullSafe(F.col(c))
        marked = df.withColumn("_held", same)
        return marked.where("_held").drop("_held"), marked.where("NOT _held").drop("_held")


def write_text(df: DataFrame, path: str, encoding: str = "UTF-8", sep: str = ",", by: Sequence[str] = ()) -> None:
    """Write ``df`` as delimited text with a header; ``by`` names columns that choose a row's folder and are not written."""
    keep = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "emptyValue": "", "header": "true"}
    with _all_encodings(df.sparkSession):
        df.write.options(sep=sep, encoding=encoding, **keep, **FORMATS).partitionBy(*by).csv(path)


def _read(spark: SparkSession, path: str, encoding: str, schema: StructType, sep: str) -> DataFrame:
    # a file can only be split among tasks where no field holds a line end
    lines = any(isinstance(x.dataType, StringType) for x in schema if x.name not in _NUMBERS_AS_TEXT)
    options = {"header": "true", "recursiveFileLookup": "true", "multiLine": str(lines).lower()}
    return spark.read.schema(schema).options(sep=sep, encoding=encoding, **options, **FORMATS).csv(path)


def import_text(
    spark: SparkSession,
    files: Sequence[tuple[str, str]],
    schema: StructType,
    typed: Callable[[DataFrame], DataFrame],
    target: str,
    sep: str = ",",
) -> DataFrame:
    """Store the rows of all ``files`` (path and encoding of each) as one Parquet table and return it.

    ``schema`` is that of the files, and ``typed`` turns their columns into those of the table. A value that does not fit its
    type becomes NULL.
    """
    with _all_encodings(spark):
        rows = _read(spark, *files[0], schema, sep)
        for path, encoding in files[1:]:
            rows = rows.unionByName(_read(spark, path, encoding, schema, sep))
        texts = {x.name: F.nullif(F.col(x.name), F.lit("")) for x in schema if isinstance(x.dataType, StringType)}
        rows = typed(rows.withColumns(texts) if texts else rows)
        rows.write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def whole_number(text: str | Column) -> Column:
    """A whole number from text such as ``200001`` or ``200001.0``; NULL for anything else."""
    digits = F.regexp_extract(text, r"^\s*(-?[0-9]+)(?:\.0*)?\s*$", 1)
    return F.nullif(digits, F.lit("")).try_cast("long")


#: Ids that some exports write with a decimal point.
_NUMBERS_AS_TEXT = ("user_id",)


def import_actions(spark: SparkSession, files: Sequence[tuple[str, str]], target: str) -> DataFrame:
    """The event log from any number of files."""
    text = [StructField(x.name, StringType()) if x.name in _NUMBERS_AS_TEXT else x for x in ACTIONS_SCHEMA]
    return import_text(spark, files, StructType(text), lambda rows: rows.withColumn("user_id", whole_number("user_id")), target)


def import_users(spark: SparkSession, files: Sequence[tuple[str, str]], target: str) -> DataFrame:
    """The user file; ``registered`` becomes a date, NULL where it is no valid one."""
    return import_text(spark, files, USERS_RAW_SCHEMA, lambda rows: rows.withColumn("registered", parse_iso_date("registered")), target)


def import_products(spark: SparkSession, files: Sequence[tuple[str, str]], target: str) -> DataFrame:
    return import_text(spark, files, PRODUCTS_SCHEMA, lambda rows: rows, target)


def import_reviews(spark: SparkSession, files: Sequence[tuple[str, str]], target: str) -> DataFrame:
    return import_text(spark, files, REVIEWS_SCHEMA, lambda rows: rows, target)
