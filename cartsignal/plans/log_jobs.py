"""Event-log jobs: ingestion, time split, sessions, enrichment, profiles and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartsignal.operators import audience, enrich, profile, reviews, sessions, timesplit
from cartsignal.plans.defaults import TARGET_CATEGORY, train_frame
from cartsignal.session import fresh_dir, table_path
from cartsignal.sources import ingest
from cartsignal.sources.tables import ACTIONS, PRODUCTS, REVIEWS, USERS, ShopTables


def ingest_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the event log typed and partitioned by event date; every row kept."""
    return ingest.ingest_actions(spark, table_path(folder, ACTIONS), fresh_dir(spark, "actions_by_date"))


def ingest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Store the user file typed, with invalid registration dates as NULL."""
    return ingest.ingest_users(spark, table_path(folder, USERS), fresh_dir(spark, "users"))


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Events before the end of the five-day label window, tagged history or label."""
    return timesplit.split_time(ShopTables(spark, folder).actions, train_frame())


def sessionize(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with its per-user session number (new session after a gap over 30 minutes)."""
    return sessions.sessionize(ShopTables(spark, folder).actions, 1800)


def weekly_review_attach(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with its item's review snapshot of the Monday of the event's week."""
    t = ShopTables(spark, folder)
    return enrich.attach_weekly_reviews(t.actions, t.reviews)


def enrich_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched event log, written partitioned by event date and read back."""
    t = ShopTables(spark, folder)
    log = enrich.enrich_events(t.actions, t.users, t.products, t.reviews)
    path = fresh_dir(spark, "enriched_log")
    ingest.write_by_date(log, path)
    return spark.read.schema(log.schema).parquet(path).select(*enrich.ENRICHED_COLUMNS)


def item_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (item, brand, category) combinations of the event log with their event counts."""
    return enrich.item_lookup(ShopTables(spark, folder).actions)


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Type, row count, exact distinct count and NULL count of every column of the four tables."""
    t = ShopTables(spark, folder)
    parts = [
        profile.profile_table(t.actions, ACTIONS),
        profile.profile_table(t.users_raw, USERS),
        profile.profile_table(t.products, PRODUCTS),
        profile.profile_table(t.reviews, REVIEWS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of the categorical columns of the event log and the user file."""
    t = ShopTables(spark, folder)
    return profile.value_counts(t.actions, ACTIONS, ["module_id", "action", "category", "brand"]).unionByName(
        profile.value_counts(t.users_raw, USERS, ["age", "sex", "level"])
    )


def grain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows against distinct keys of each table and of the item lookup."""
    t = ShopTables(spark, folder)
    lookup = t.actions.select("item_id", "brand", "category").distinct()
    parts = [
        profile.grain_audit(t.users_raw, USERS, ["user_id"]),
        profile.grain_audit(t.products, PRODUCTS, ["item_id"]),
        profile.grain_audit(t.reviews, REVIEWS, ["snapshot_date", "item_id"]),
        profile.grain_audit(t.actions, ACTIONS, enrich.EVENT_COLUMNS),
        profile.grain_audit(lookup, "item_lookup", ["item_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Target-category orders per item over the whole log, with totals."""
    return profile.order_profile(ShopTables(spark, folder).actions, TARGET_CATEGORY)


def activity_vs_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per history user: all events, events of the last 28 days, target orders in the label window."""
    return profile.activity_vs_orders(ShopTables(spark, folder).actions, train_frame(), TARGET_CATEGORY)


def review_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Review state of every reviewed item on 2016-04-04."""
    return reviews.review_snapshot(ShopTables(spark, folder).reviews, "2016-04-04")


def review_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Worst review state per item over 7 to 35-day lookbacks ending on the cutoff date."""
    return reviews.review_trends(ShopTables(spark, folder).reviews, train_frame().cutoff)


def order_daypart_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows per category and daypart over the whole log."""
    return audience.order_daypart_distribution(ShopTables(spark, folder).actions, "category")


def repurchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per item, brand and category: users, repeat buyers and their ratio in history."""
    return audience.repurchase_rate(ShopTables(spark, folder).actions, train_frame())


def audience_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: tenure, age band, level and sex mix of the users acting on it."""
    t = ShopTables(spark, folder)
    return audience.audience_mix(t.actions, t.users, train_frame())


def normalize_age(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal age code per user."""
    return audience.normalize_age(ShopTables(spark, folder).users_raw)


def user_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Profile codes, months registered and recent-registration flags at the cutoff."""
    return audience.user_tenure(ShopTables(spark, folder).users, train_frame())


def incremental_enrich_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched event log built one event date per run, resumable after a stop."""
    from cartsignal.operators import incremental

    t = ShopTables(spark, folder)
    root = fresh_dir(spark, "enriched_by_day")
    actions, users, products, reviews = t.actions, t.users, t.products, t.reviews
    incremental.build_by_day(spark, actions, users, products, reviews, root)
    schema = enrich.enrich_events(actions, users, products, reviews).schema
    return incremental.read_by_day(spark, root, schema)
