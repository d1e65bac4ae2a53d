"""Evaluation jobs over the baseline predictions at the training cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.operators import baseline, labels, metrics, recommend
from cartsignal.operators.timesplit import label_window
from cartsignal.plans.defaults import TARGET_CATEGORY, train_frame
from cartsignal.session import fresh_dir
from cartsignal.sources.ingest import publish
from cartsignal.sources.tables import ShopTables


def _buy_scores(actions: DataFrame) -> DataFrame:
    frame = train_frame()
    lab = labels.user_labels(actions, frame, TARGET_CATEGORY)
    return lab.join(baseline.recent_share_scores(actions, frame, TARGET_CATEGORY), "user_id", "left").fillna(
        {"buy_prob": 0.0}
    )


def combine_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Per history user: label, baseline buy probability, true first item, most touched vocabulary item, hit."""
    actions = ShopTables(spark, folder).actions
    frame = train_frame()
    vocab = labels.item_vocabulary(actions, frame, TARGET_CATEGORY, 100)
    return baseline.combine_predictions(
        labels.user_labels(actions, frame, TARGET_CATEGORY),
        baseline.recent_share_scores(actions, frame, TARGET_CATEGORY),
        baseline.vocabulary_item_scores(actions, frame, vocab),
        labels.first_orders(actions, frame, TARGET_CATEGORY),
    )


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """True and false positive counts and rates of the baseline buy score at every distinct score."""
    return metrics.roc_curve(_buy_scores(ShopTables(spark, folder).actions), "buy_prob", "label")


def item_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a higher item probability means that the predicted item is right, over buyers of vocabulary items only."""
    vocabulary = labels.item_vocabulary(ShopTables(spark, folder).actions, train_frame(), TARGET_CATEGORY, 100)
    known = vocabulary.select(F.col("value").alias("true_item"))
    return metrics.roc_curve(combine_predictions(spark, folder).join(known, "true_item", "left_semi"), "item_prob", "hit")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact area under the ROC curve of the baseline buy score."""
    return metrics.roc_auc(_buy_scores(ShopTables(spark, folder).actions), "buy_prob", "label")


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of the baseline buy score from 10,000 score bins."""
    return metrics.binned_roc_auc(_buy_scores(ShopTables(spark, folder).actions), "buy_prob", "label")


def accuracy_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and mean cross-entropy of the baseline buy probability."""
    return metrics.accuracy_and_log_loss(_buy_scores(ShopTables(spark, folder).actions), "buy_prob", "label")


def _truth(actions: DataFrame):
    return metrics.truth_sets(label_window(actions, train_frame()), TARGET_CATEGORY)


def best_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Probability cutoff on a 0.0001 grid maximizing the blended score of the baseline predictions."""
    actions = ShopTables(spark, folder).actions
    buyers, pairs = _truth(actions)
    return metrics.best_cutoff(combine_predictions(spark, folder), buyers, pairs)


def recommend_above_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Users at or above the best cutoff with their most probable item; also written as CSV, most probable first."""
    actions = ShopTables(spark, folder).actions
    buyers, pairs = _truth(actions)
    preds = combine_predictions(spark, folder)
    cutoff = metrics.best_cutoff(preds, buyers, pairs)
    recs = recommend.recommend_above(preds, cutoff)
    return publish(recs, fresh_dir(spark, "recommendations"), [F.desc("buy_prob"), "user_id"])
