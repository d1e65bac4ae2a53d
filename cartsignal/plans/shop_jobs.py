"""Checks of the inputs, what users left undone, and recommendations from tastes and over past weeks."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.operators import baskets, drift, encoding, journeys, labels, models, patterns, prepare, tastes, validate
from cartsignal.operators.intent import INTENT_COLUMNS
from cartsignal.operators.replay import Replay
from cartsignal.operators.timesplit import history
from cartsignal.plans.defaults import TARGET_CATEGORY, score_frame, train_frame
from cartsignal.session import fresh_dir
from cartsignal.sources.ingest import materialize
from cartsignal.sources.tables import ACTIONS, PRODUCTS, REVIEWS, USERS, ShopTables

ATTRIBUTES = ["a1", "a2", "a3", "brand", "category"]


def validate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and invalid values of every coded column; clean and quarantined rows are stored apart."""
    t, path, rules = ShopTables(spark, folder), fresh_dir(spark, "validated"), validate.shop_rules()
    parts = []
    for name, table in ((ACTIONS, t.actions), (USERS, t.users_raw), (PRODUCTS, t.products), (REVIEWS, t.reviews)):
        clean, bad = validate.quarantine(table, rules[name], f"{path}/{name}")
        parts.append(validate.validity(clean, bad, name, list(rules[name])))
    return reduce(DataFrame.union, parts)


def encode_pair_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The item attributes of the scoring pairs, one-hot encoded as fitted on the training pairs; the encoding is saved."""
    t = ShopTables(spark, folder)

    def items_of(pairs: DataFrame) -> DataFrame:
        return pairs.select("item_id").distinct().join(t.products, "item_id", "left").fillna(-1, ATTRIBUTES)

    train, score = (labels.candidate_pairs(t.actions, frame, TARGET_CATEGORY) for frame in (train_frame(), score_frame()))
    fitted = materialize(encoding.fit_encoding(items_of(train), ATTRIBUTES), fresh_dir(spark, "attribute_encoding"))
    encoded = encoding.encode(items_of(score), "item_id", ATTRIBUTES, fitted)
    return score.join(encoded, "item_id").select("user_id", "item_id", "features", "width")


def collaborative_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """For each user the ten target items they have not touched that suit the tastes of users like them; the model is saved."""
    base = fresh_dir(spark, "tastes")
    rows = history(ShopTables(spark, folder).actions, train_frame()).where(F.col("category") == TARGET_CATEGORY)
    return recommend_untouched(rows, base, 10)


def recommend_untouched(events: DataFrame, path: str, k: int) -> DataFrame:
    """``k`` items for each user of ``events``; the model and the numbers of users and items are stored in ``path``."""
    users, items = (tastes.numbered(events, key, f"{path}/{key}") for key in ("user_id", "item_id"))
    users = materialize(users.withColumnRenamed("number", "user"), f"{path}/users")
    items = materialize(items.withColumnRenamed("number", "item"), f"{path}/items")
    strength = F.log1p(F.count(F.lit(1)).cast("double")).alias("strength")
    interest = events.groupBy("user_id", "item_id").agg(strength).join(users, "user_id").join(items, "item_id")
    interest = materialize(interest.select("user", "item", "strength"), f"{path}/interest")
    if interest.isEmpty():
        return events.select("user_id", F.lit(1).alias("rank"), "item_id", F.lit(0.0).alias("score")).where("false")
    tastes.fit_tastes(interest).write().save(f"{path}/model")
    return recommend_from(path, k)


def recommend_from(path: str, k: int) -> DataFrame:
    """The items that a stored model recommends to each of its users."""
    model = ALSModel.load(f"{path}/model")
    spark = model.userFactors.sparkSession
    users, items, interest = (spark.read.parquet(f"{path}/{x}") for x in ("users", "items", "interest"))
    best = tastes.untouched_items(model, interest, k)
    return best.join(users, "user").join(items, "item").select("user_id", "rank", "item_id", "score")


def backtest_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Blended scores of the rule and the activity recommendations at every Saturday from 2016-02-20 to 2016-04-09."""
    return _replay(spark, folder).scores()


def _replay(spark: SparkSession, folder: str) -> Replay:
    t = ShopTables(spark, folder)
    last = train_frame().cutoff
    cutoffs = [last - timedelta(weeks=i) for i in range((last - datetime(2016, 2, 20)).days // 7 + 1)]
    return Replay(t.actions, t.users, cutoffs, TARGET_CATEGORY)


def rolling_training_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate pairs of the same Saturdays with intent measures and labels: more buyers to learn from than one week has."""
    return materialize(_replay(spark, folder).training_pairs(), fresh_dir(spark, "rolling_training_pairs"), ["cutoff"])


def cart_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: items in the cart that were neither removed nor ordered by the cutoff."""
    return baskets.abandoned_carts(ShopTables(spark, folder).actions, train_frame(), TARGET_CATEGORY)


def candidate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of later buyers and bought pairs among the candidate pairs, for lookbacks of 1 to 60 days."""
    return baskets.candidate_coverage(ShopTables(spark, folder).actions, train_frame(), TARGET_CATEGORY)


def user_item_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from each pair's latest view, cart add and follow to the cutoff."""
    return baskets.user_item_recency(ShopTables(spark, folder).actions, train_frame())


def brand_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each user acts on each of the 20 busiest brands than all users do."""
    return baskets.brand_affinity(ShopTables(spark, folder).actions, train_frame())


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many viewed items of each week and category were put in the cart and then ordered."""
    return baskets.purchase_funnel(ShopTables(spark, folder).actions)


def purchase_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent orders of actions over users' recent sessions, and how much more often those users buy.

    The patterns, and which of them each user matches, are stored as features for the sequence models.
    """
    actions, base = ShopTables(spark, folder).actions, fresh_dir(spark, "purchase_patterns")
    sequences = materialize(patterns.session_sequences(actions, train_frame(), TARGET_CATEGORY), f"{base}/sequences")
    frequent = materialize(patterns.frequent_patterns(sequences), f"{base}/patterns")
    matched = materialize(patterns.matched_patterns(sequences, frequent), f"{base}/users")
    return patterns.pattern_lift(matched, labels.user_labels(actions, train_frame(), TARGET_CATEGORY))


def related_items(spark: SparkSession, folder: str) -> DataFrame:
    """For each target item, the ten items that users most often look at in the same sessions."""
    return journeys.related_items(ShopTables(spark, folder).actions, TARGET_CATEGORY)


def module_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The page modules through which users first and last clicked on the items that they ordered."""
    return journeys.module_attribution(ShopTables(spark, folder).actions)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the pair model's features have moved between the training and the scoring cutoff."""
    actions, base = ShopTables(spark, folder).actions, fresh_dir(spark, "feature_drift")
    (train, names), (score, _) = (drift.pair_feature_counts(actions, x, TARGET_CATEGORY) for x in (train_frame(), score_frame()))
    return drift.stability(materialize(train, f"{base}/train"), materialize(score, f"{base}/score"), names)


def tune_pair_model(spark: SparkSession, folder: str) -> DataFrame:
    """Nine settings of the logistic pair model, compared by how well they rank the buyers of the last three weekly cutoffs.

    The chosen one is fitted on all cutoffs and saved with its feature order; without any buyers there is nothing to choose.
    """
    base, last = fresh_dir(spark, "tuned_pair_model"), train_frame().cutoff.date()
    pairs = prepare.clean_features(_replay(spark, folder).training_pairs(), INTENT_COLUMNS, -1.0)
    pairs = materialize(pairs.select("cutoff", "label", *INTENT_COLUMNS), f"{base}/pairs")
    settings = [(strength, weight) for strength in (0.1, 1.0, 10.0) for weight in (1, 30, 100)]
    tests = [last - timedelta(weeks=i) for i in (2, 1, 0)]
    rows = models.replay_settings(pairs, INTENT_COLUMNS, settings, tests, f"{base}/scores")
    best = models.best_setting(rows)
    if best is not None:
        model = models.fit_pair_logistic(pairs, INTENT_COLUMNS, inverse_strength=best[0], positive_weight=float(best[1]))
        models.save_model(model, f"{base}/model")
    names = "inverse_strength double, positive_weight int, cutoff date, train_pairs long, train_positives long, test_pairs long"
    schema = f"{names}, test_positives long, auc double, chosen int"
    return spark.createDataFrame([(*row, int(row[:2] == best)) for row in rows], schema)
