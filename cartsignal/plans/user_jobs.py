"""User-grain feature jobs at the training cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartsignal.operators import activity, audience, labels, users
from cartsignal.plans.defaults import TARGET_CATEGORY, train_frame
from cartsignal.sources.tables import ShopTables

WINDOWS = users.USER_WINDOWS


def scope_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: events inside and outside the target category per window, and shares of all history events."""
    return users.scope_event_features(ShopTables(spark, folder).actions, train_frame(WINDOWS), TARGET_CATEGORY, ["activity"])


def scope_action_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: events of each action inside and outside the target category per window, with shares."""
    return users.scope_event_features(ShopTables(spark, folder).actions, train_frame(WINDOWS), TARGET_CATEGORY, ["action"])


def scope_daypart_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: events in each daypart inside and outside the target category per window, with shares."""
    return users.scope_event_features(ShopTables(spark, folder).actions, train_frame(WINDOWS), TARGET_CATEGORY, ["daypart"])


def scope_weekday_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: events on each weekday inside and outside the target category per window, with shares."""
    return users.scope_event_features(ShopTables(spark, folder).actions, train_frame(WINDOWS), TARGET_CATEGORY, ["weekday"])


def session_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and window: sessions touching the target category and others, with shares of the window's sessions."""
    return users.scope_session_features(
        ShopTables(spark, folder).actions, train_frame(WINDOWS), TARGET_CATEGORY, ["sessions"]
    )


def session_daypart_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and window: sessions with scope activity in each daypart, counts and shares."""
    return users.scope_session_features(
        ShopTables(spark, folder).actions, train_frame(WINDOWS), TARGET_CATEGORY, ["session_daypart"]
    )


def session_weekday_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and window: sessions with scope activity on each weekday, counts and shares."""
    return users.scope_session_features(
        ShopTables(spark, folder).actions, train_frame(WINDOWS), TARGET_CATEGORY, ["session_weekday"]
    )


def user_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Tenure with every event and session family in and out of the target category, one row per history user."""
    t = ShopTables(spark, folder)
    return users.user_features(t.actions, t.users, train_frame(WINDOWS), TARGET_CATEGORY)


def user_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per history user: target-category features, all-category funnel, profile and the five-day purchase label."""
    t = ShopTables(spark, folder)
    frame = train_frame(WINDOWS)
    target_part = users.scope_event_features(t.actions, frame, TARGET_CATEGORY, users.EVENT_FAMILIES, ["target"])
    funnel = activity.activity_features(
        t.actions, ["user_id"], train_frame((3, 7, 15, None)), "user", ["counts", "conversions"]
    )
    tenure = audience.user_tenure(t.users, frame)
    label = labels.user_labels(t.actions, frame, TARGET_CATEGORY)
    return (
        target_part.join(funnel, "user_id")
        .join(tenure, "user_id", "left")
        .join(label, "user_id", "left")
        .fillna({"label": 0})
    )
