"""One recommendation per user: best item by score, cutoffs, rule-selected users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.operators.joins import single_row


def best_item_per_user(scores: DataFrame, score: str = "score", item: str = "item_id") -> DataFrame:
    """Highest-scoring item per user; equal scores go to the lowest item id.

    ``max`` over a (score, −item) struct is a plain aggregate: it combines
    map-side, so a user with many items never gathers them in one task.
    """
    best = F.max(F.struct(F.col(score).alias("s"), (-F.col(item)).alias("ni")))
    return scores.groupBy("user_id").agg(best.alias("_b")).select(
        "user_id", (-F.col("_b.ni")).alias(item), F.col("_b.s").alias(score)
    )


def recommend_above(predictions: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Users with ``buy_prob >= cutoff`` and a best item, with that item; ``cutoff`` is a one-row frame."""
    threshold = single_row(cutoff.select("cutoff"))["cutoff"]
    return predictions.where((F.col("buy_prob") >= threshold) & (F.col("best_item") != -1)).select(
        "user_id", F.col("best_item").alias("item_id"), "buy_prob"
    )


def recommend_by_rules(selected_users: DataFrame, pair_scores: DataFrame, score: str = "score") -> DataFrame:
    """Each rule-selected user with the best of their scored items; users without items give no row."""
    chosen = selected_users.where(F.col("selected") == 1).select("user_id")
    scored = pair_scores.join(chosen, "user_id", "left_semi")
    return best_item_per_user(scored, score)
