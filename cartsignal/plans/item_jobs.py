"""Item-, brand- and category-grain feature jobs at the training cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartsignal.operators import activity
from cartsignal.plans.defaults import train_frame
from cartsignal.sources.tables import ShopTables


def action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: events of each action in the 3 to 60-day windows and the whole history."""
    return activity.action_counts(ShopTables(spark, folder).actions, train_frame())


def action_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: each action's windowed count over the item's whole-history count."""
    return activity.action_shares(ShopTables(spark, folder).actions, train_frame())


def conversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per item and window: orders over each other action's count."""
    return activity.conversion_rates(ShopTables(spark, folder).actions, train_frame())


def daypart_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: events of each action in each daypart, per window."""
    return activity.daypart_counts(ShopTables(spark, folder).actions, train_frame())


def daypart_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: share of each action's windowed events that fall in each daypart."""
    return activity.daypart_shares(ShopTables(spark, folder).actions, train_frame())


def user_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per item and window: exact distinct users per action."""
    return activity.user_reach(ShopTables(spark, folder).actions, train_frame())


def reach_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per item and window: distinct users per action over the item's distinct users in the window."""
    return activity.reach_shares(ShopTables(spark, folder).actions, train_frame())


def reach_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per item and window: distinct buyers over distinct users of each other action."""
    return activity.reach_conversion(ShopTables(spark, folder).actions, train_frame())


def entity_features(spark: SparkSession, folder: str) -> DataFrame:
    """All activity, share, conversion, daypart and reach families for the item grain."""
    return activity.entity_features(ShopTables(spark, folder).actions, train_frame(), "item")


def brand_features(spark: SparkSession, folder: str) -> DataFrame:
    """The same families per brand."""
    return activity.entity_features(ShopTables(spark, folder).actions, train_frame(), "brand")


def category_features(spark: SparkSession, folder: str) -> DataFrame:
    """The same families per category."""
    return activity.entity_features(ShopTables(spark, folder).actions, train_frame(), "category")


def ratio_to_max(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-history counts, shares and conversions per item over their maxima across items."""
    frame = train_frame((None,))
    base = activity.activity_features(
        ShopTables(spark, folder).actions, ["item_id"], frame, "item", ["counts", "shares", "conversions"]
    )
    cols = [c for c in base.columns if c != "item_id"]
    return activity.ratio_to_max(base, ["item_id"], cols)
