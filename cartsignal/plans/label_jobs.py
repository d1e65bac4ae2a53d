"""Label, spine, vocabulary and split jobs at the training cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartsignal.operators import activity, labels
from cartsignal.operators.joins import restrict_to_cohort
from cartsignal.operators.timesplit import history
from cartsignal.plans.defaults import SEED, TARGET_CATEGORY, train_frame
from cartsignal.sources.tables import ShopTables


def pair_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Target-category pairs active in the label window, 1 when ordered there."""
    return labels.pair_labels(ShopTables(spark, folder).actions, train_frame(), TARGET_CATEGORY)


def user_labels(spark: SparkSession, folder: str) -> DataFrame:
    """History users, 1 when they order in the target category in the label window."""
    return labels.user_labels(ShopTables(spark, folder).actions, train_frame(), TARGET_CATEGORY)


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Target-category pairs active in the 16 days before the cutoff: the scoring spine."""
    return labels.candidate_pairs(ShopTables(spark, folder).actions, train_frame(), TARGET_CATEGORY, 16)


def top_k_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most ordered target items and the 20 busiest brands in history."""
    return labels.top_k_vocabulary(ShopTables(spark, folder).actions, train_frame(), TARGET_CATEGORY)


def first_order_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Per history user: first target item ordered in the label window and its vocabulary one-hot."""
    actions = ShopTables(spark, folder).actions
    frame = train_frame()
    vocab = labels.item_vocabulary(actions, frame, TARGET_CATEGORY, 100)
    return labels.first_order_labels(actions, frame, TARGET_CATEGORY, vocab)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every history user in a seeded, repeatable train or test half."""
    users = labels.history_users(ShopTables(spark, folder).actions, train_frame())
    return labels.split_train_test(users, "user_id", 0.5, SEED)


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, positives, negatives and positive rate of the pair labels, overall and per user split."""
    pairs = pair_labels(spark, folder)
    return labels.label_balance(labels.split_train_test(pairs, "user_id", 0.5, SEED), "split")


def cohort_events(spark: SparkSession, folder: str) -> DataFrame:
    """History events of users that appear in the pair labels."""
    actions = ShopTables(spark, folder).actions
    frame = train_frame()
    cohort = labels.pair_labels(actions, frame, TARGET_CATEGORY)
    return restrict_to_cohort(history(actions, frame), cohort, "user_id")


def pair_features(spark: SparkSession, folder: str) -> DataFrame:
    """Count, share, conversion and daypart families per (user, item) for the label cohort, windows all, 3 and 7 days."""
    actions = ShopTables(spark, folder).actions
    frame = train_frame((3, 7, None))
    cohort = labels.pair_labels(actions, frame, TARGET_CATEGORY)
    return activity.pair_features(actions, cohort, frame)
