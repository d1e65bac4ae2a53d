"""One-hot encoding of attributes that is fitted once, saved, and used again for scoring.

A feature is one value of one attribute, such as ``brand=214``, never a quantity. Features are numbered in the order of their
texts. Rows that are encoded later can hold values that the fit never saw; these match no feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.operators.joins import single_row


def _features_of(attributes: Sequence[str]) -> Column:
    return F.array(*[F.concat(F.lit(f"{x}="), F.col(x).cast("string")) for x in attributes])


def fit_encoding(rows: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """``feature`` and its ``number``, from 0, for every value that the attributes have in ``rows``; NULL is no value.

    The features are few, as attributes are codes; one task numbers them.
    """
    features = rows.select(F.explode(_features_of(attributes)).alias("feature")).where("feature IS NOT NULL").distinct()
    return features.withColumn("number", (F.row_number().over(Window.orderBy("feature")) - 1).cast("int"))


def encode(rows: DataFrame, key: str, attributes: Sequence[str], encoding: DataFrame) -> DataFrame:
    """``key``, the ascending numbers of the ``features`` that each row matches, and the ``width`` of the encoding.

    ``key`` is different in each row.
    """
    width = single_row(encoding.agg(F.count("*").cast("int").alias("n")))["n"]
    found = rows.select(key, F.explode(_features_of(attributes)).alias("feature")).join(encoding, "feature", "left")
    # collect_list leaves out the NULLs of values that match nothing
    return found.groupBy(key).agg(F.array_sort(F.collect_list("number")).alias("features")).withColumn("width", width)
