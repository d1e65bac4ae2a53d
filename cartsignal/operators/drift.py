"""Whether features at a later cutoff are still distributed as those that a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.functions.frame import Frame
from cartsignal.operators.activity import action_counts, conversion_rates
from cartsignal.operators.intent import INTENT_COLUMNS, pair_intent_features
from cartsignal.operators.labels import candidate_pairs

#: Stands for the share of a bin without pairs.
LEAST_SHARE = 0.0001


def value_counts(table: DataFrame, columns: Sequence[str], weight: str) -> DataFrame:
    """``feature``, ``value`` and the sum of ``weight`` as ``pairs``, for each value of each column."""
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    return table.select(weight, F.inline(cells)).groupBy("feature", "value").agg(F.sum(weight).alias("pairs"))


def pair_feature_counts(actions: DataFrame, frame: Frame, target: int) -> tuple[DataFrame, list[str]]:
    """Value counts of the pair model's features over the candidate pairs at the cutoff, and the names of the features.

    Item features are counted once for each item, weighted with its pairs.
    """
    pairs = candidate_pairs(actions, frame, target)
    measures = pairs.join(pair_intent_features(actions, frame, target), ["user_id", "item_id"], "left").withColumn("_pairs", F.lit(1))
    items = pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("_pairs"))
    items = items.join(action_counts(actions, frame), "item_id", "left").join(conversion_rates(actions, frame), "item_id", "left")
    names = [c for c in items.columns if c not in ("item_id", "_pairs")]
    counts = value_counts(measures, INTENT_COLUMNS, "_pairs").union(value_counts(items, names, "_pairs"))
    return counts, [*INTENT_COLUMNS, *names]


def stability(train: DataFrame, score: DataFrame, features: Sequence[str]) -> DataFrame:
    """Population stability index of each feature, from value counts of the training and the scoring rows.

    Tenths of the training values are the bins; a value that fills several tenths closes one bin. NULL is a bin of its own.
    """
    zero = F.lit(0).cast("long")
    both = train.select("feature", "value", F.col("pairs").alias("p"), zero.alias("q"))
    both = both.union(score.select("feature", "value", zero, "pairs")).groupBy("feature", "value").agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
    # one row for each distinct value of a feature
    own = Window.partitionBy("feature", F.col("value").isNull())
    earlier = F.coalesce(F.sum("p").over(own.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)), zero)
    tenth = F.coalesce(F.least(F.lit(9), F.floor(F.try_divide(earlier * 10, F.sum("p").over(own)))), zero)
    bins = both.withColumn("bin", F.when(F.col("value").isNotNull(), tenth)).groupBy("feature", "bin")
    bins = bins.agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
    every = Window.partitionBy("feature")
    for side in ("p", "q"):
        share = F.try_divide(F.col(side).cast("double"), F.sum(side).over(every))
        bins = bins.withColumn(f"{side}_share", F.when(share == 0, LEAST_SHARE).otherwise(share))
    change = (F.col("q_share") - F.col("p_share")) * F.ln(F.col("q_share") / F.col("p_share"))
    nulls = lambda side: F.sum(F.when(F.col("bin").isNull(), F.col(side)).otherwise(0))
    found = bins.groupBy("feature").agg(
        F.sum("p").alias("train_pairs"),
        F.sum("q").alias("score_pairs"),
        nulls("p").alias("train_nulls"),
        nulls("q").alias("score_nulls"),
        F.sum(change).alias("psi"),
    )
    names = train.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature"))
    return names.join(found, "feature", "left").fillna(0, ["train_pairs", "score_pairs", "train_nulls", "score_nulls"])
