"""Transparent baseline scorers and the per-user prediction table.

The baselines need no training: a user's buy probability is the target
category's share of their last week of events, and their most probable item is
the vocabulary item they touched most.  They serve as reference points for the
learned models and exercise the evaluation path end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.functions.columns import count_where, ratio
from cartsignal.functions.frame import Frame
from cartsignal.operators.timesplit import history


def recent_share_scores(actions: DataFrame, frame: Frame, target: int, days: int = 7) -> DataFrame:
    """Per history user: target-category share of their events in the last ``days`` (0 when none)."""
    recent = F.col("ts") >= frame.lit_start(days)
    return (
        history(actions, frame)
        .groupBy("user_id")
        .agg(count_where(recent & (F.col("category") == target)).alias("_t"), count_where(recent).alias("_n"))
        .select("user_id", F.coalesce(ratio("_t", "_n"), F.lit(0.0)).alias("buy_prob"))
    )


def vocabulary_item_scores(actions: DataFrame, frame: Frame, vocab: DataFrame) -> DataFrame:
    """Per user with history rows on vocabulary items: the most touched item and its share of those rows.

    ``vocab`` (value, index) has a bounded size and is broadcast.
    """
    items = F.broadcast(vocab.select(F.col("value").alias("item_id")))
    per_item = history(actions, frame).join(items, "item_id", "left_semi").groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    best = F.max(F.struct(F.col("_n").alias("n"), (-F.col("item_id")).alias("ni")))
    return per_item.groupBy("user_id").agg(best.alias("_b"), F.sum("_n").alias("_total")).select(
        "user_id", (-F.col("_b.ni")).alias("best_item"), ratio("_b.n", "_total").alias("item_prob")
    )


def combine_predictions(
    user_labels: DataFrame, buy_scores: DataFrame, item_scores: DataFrame, first_items: DataFrame
) -> DataFrame:
    """Per labelled user: label, buy probability, true first item, best item, its probability, hit flag."""
    return (
        user_labels.join(buy_scores, "user_id", "left")
        .join(item_scores, "user_id", "left")
        .join(first_items.select("user_id", F.col("first_item").alias("true_item")), "user_id", "left")
        .select(
            "user_id",
            F.col("label").cast("int").alias("label"),
            F.coalesce("buy_prob", F.lit(0.0)).alias("buy_prob"),
            F.coalesce("true_item", F.lit(-1)).cast("long").alias("true_item"),
            F.coalesce("best_item", F.lit(-1)).cast("long").alias("best_item"),
            F.coalesce("item_prob", F.lit(0.0)).alias("item_prob"),
        )
        .withColumn(
            "hit", F.when((F.col("true_item") != -1) & (F.col("best_item") == F.col("true_item")), 1).otherwise(0)
        )
    )
