"""Recommendations from the tastes of users who acted on the same items (matrix factorisation).

The number of items is that of a catalogue: it does not grow with the log, so all items' factors fit in a task. Users are
scored batch by batch, and each is shown only items they have not touched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.sources.ingest import materialize


def numbered(df: DataFrame, key: str, path: str) -> DataFrame:
    """The different values of ``key``, in order, with a ``number`` from 0, stored in ``path``.

    Values are sorted over all tasks; only the tasks' counts are added up in one place.
    """
    ordered = df.select(key).distinct().repartitionByRange(key).sortWithinPartitions(key)
    ordered = materialize(ordered.withColumn("_row", F.monotonically_increasing_id()), path)
    ordered = ordered.withColumn("_task", F.shiftright("_row", 33))
    tasks = ordered.groupBy("_task").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_task")) - F.col("_n") - F.col("_first")
    tasks = tasks.select("_task", before.alias("_shift"))
    return ordered.join(tasks, "_task").select(key, (F.col("_row") + F.col("_shift")).cast("int").alias("number"))


def fit_tastes(interest: DataFrame, rank: int = 8, penalty: float = 0.3, iterations: int = 10, seed: int = 2017) -> ALSModel:
    """Factors of users and items from ``user``, ``item`` (whole numbers from 0) and ``strength`` (the more, the surer)."""
    als = ALS(
        userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True, alpha=2.0,
        rank=rank, regParam=penalty, maxIter=iterations, seed=seed,
    )
    return als.fit(interest)


def untouched_items(model: ALSModel, interest: DataFrame, k: int) -> DataFrame:
    """For each ``user`` the ``k`` best ``item`` numbers that they have no interest in yet, with ``rank`` and ``score``.

    Scores are rounded to six places, and equal scores go to the lower number.
    """
    rows = model.itemFactors.orderBy("id").collect()  # one row for each item of the catalogue
    items = np.array([x["id"] for x in rows], dtype=np.int64)
    factors = np.array([x["features"] for x in rows], dtype=np.float64)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256]
                scores = np.round(np.stack(part["features"].to_numpy()).astype(np.float64) @ factors.T, 6) + 0.0
                for user, own, touched in zip(part["user"], scores, part["touched"], strict=True):
                    own[np.searchsorted(items, touched)] = -np.inf
                    order = np.argsort(-own, kind="stable")[:k]
                    order = order[np.isfinite(own[order])]
                    yield pd.DataFrame({"user": user, "rank": np.arange(1, len(order) + 1), "item": items[order], "score": own[order]})

    touched = interest.groupBy("user").agg(F.collect_set("item").alias("touched"))
    users = model.userFactors.withColumnRenamed("id", "user").join(touched, "user")
    return users.mapInPandas(best, "user int, rank int, item int, score double")
