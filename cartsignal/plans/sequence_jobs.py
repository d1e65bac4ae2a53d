"""Event-sequence jobs: newest events, gaps, sequences, encodings and the sequence models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.functions.frame import Frame
from cartsignal.operators import labels, metrics, models, recommend, sequences
from cartsignal.operators.joins import restrict_to_cohort
from cartsignal.operators.timesplit import history, label_window
from cartsignal.plans.defaults import SEED, TARGET_CATEGORY, score_frame, train_frame
from cartsignal.session import fresh_dir
from cartsignal.sources.ingest import materialize, publish
from cartsignal.sources.tables import ShopTables

N_STEPS = 500


def latest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's 500 newest events before the cutoff, rank 1 newest."""
    hist = history(ShopTables(spark, folder).actions, train_frame())
    return sequences.latest_events(hist, N_STEPS)


def event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from each of a user's newest 500 events to the next newer one and to the newest event overall."""
    hist = history(ShopTables(spark, folder).actions, train_frame())
    gaps = sequences.event_gaps(sequences.latest_events(hist, N_STEPS), sequences.newest_timestamp(hist))
    return gaps.select("user_id", "rank", "ts", "seconds_to_next", "seconds_to_end")


def event_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: the newest 500 history events as a fixed-length newest-first sequence."""
    t = ShopTables(spark, folder)
    return sequences.history_sequences(t.actions, t.products, train_frame(), N_STEPS)


def _vocabularies(actions: DataFrame, frame: Frame):
    return (
        labels.item_vocabulary(actions, frame, TARGET_CATEGORY, 100),
        labels.brand_vocabulary(actions, frame, 20),
    )


def encode_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encoding of each user's sequence over history item and brand vocabularies."""
    t = ShopTables(spark, folder)
    frame = train_frame()
    items, brands = _vocabularies(t.actions, frame)
    seqs = sequences.history_sequences(t.actions, t.products, frame, N_STEPS)
    return sequences.encode_sequences(seqs, items, brands)


def _pooled(actions: DataFrame, products: DataFrame, frame: Frame, items: DataFrame, brands: DataFrame) -> DataFrame:
    seqs = sequences.history_sequences(actions, products, frame, N_STEPS)
    return sequences.pooled_features(sequences.encode_sequences(seqs, items, brands))


def _training_set(spark: SparkSession, folder: str):
    t = ShopTables(spark, folder)
    frame = train_frame()
    items, brands = _vocabularies(t.actions, frame)
    pooled = _pooled(t.actions, t.products, frame, items, brands)
    lab = labels.user_labels(t.actions, frame, TARGET_CATEGORY)
    data = labels.split_train_test(pooled.join(lab, "user_id"), "user_id", 0.5, SEED)
    # iterative solvers pass over the data many times: read it from storage, not from its lineage
    data = materialize(data, fresh_dir(spark, "sequence_training_set"))
    items = materialize(items, fresh_dir(spark, "item_vocabulary"))
    brands = materialize(brands, fresh_dir(spark, "brand_vocabulary"))
    return t, frame, items, brands, data


def _propensity(spark: SparkSession, data: DataFrame, base: str):
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")

    def test_auc(model):
        probs = models.sequence_probabilities(model, test).select("user_id", F.col("probs")[1].alias("buy_prob"))
        # the curve compares each score with many bounds: it reads stored scores, or the model would run for every comparison
        scored = materialize(probs.join(test.select("user_id", "label"), "user_id"), fresh_dir(spark, "test_scores"))
        return metrics.roc_auc(scored, "buy_prob", "label").first()["auc"]

    model, curve = models.fit_sequence_propensity(train, seed=SEED, evaluate=test_auc)
    model = models.save_model(model, f"{base}/propensity")
    spark.createDataFrame(curve, "round int, test_auc double").write.mode("overwrite").parquet(f"{base}/learning_curve")
    return model


def sequence_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Buy probability of each test-half user from their encoded sequence; test AUC recorded per round."""
    _, _, _, _, data = _training_set(spark, folder)
    model = _propensity(spark, data, fresh_dir(spark, "sequence_models"))
    test = data.where(F.col("split") == "test")
    probs = models.sequence_probabilities(model, test)
    return probs.join(test.select("user_id", "label"), "user_id").select(
        "user_id", "label", F.col("probs")[1].alias("buy_prob")
    )


def _item_model(t, frame, items, data, base: str):
    examples = models.item_examples(data, labels.first_orders(t.actions, frame, TARGET_CATEGORY), items)
    examples = materialize(examples, f"{base}/item_examples")
    return models.save_model(models.fit_sequence_item(examples, items.count()), f"{base}/item")


def _best_items(model, pooled: DataFrame, items: DataFrame) -> DataFrame:
    """Item probabilities per user and the vocabulary item of the largest (ties to the lowest item).

    The vocabulary is a top-k list (k = 100), so its values travel as one literal array.
    """
    vocab = [r["value"] for r in items.select("value").orderBy("value").collect()]
    values = F.array(*[F.lit(v).cast("long") for v in vocab])
    probs = models.sequence_probabilities(model, pooled)
    best = F.array_position("probs", F.array_max("probs"))
    return probs.select(
        "user_id",
        F.col("probs").alias("item_probs"),
        F.element_at(values, best.cast("int")).alias("best_item"),
        F.array_max("probs").alias("item_prob"),
    )


def sequence_item_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per history user: probability of each vocabulary item being their first target order, and the best item."""
    t, frame, items, _, data = _training_set(spark, folder)
    model = _item_model(t, frame, items, data, fresh_dir(spark, "sequence_models"))
    return _best_items(model, data, items)


def sequence_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence-model buyers and items above the blended-score-maximizing cutoff, scored on the whole log."""
    t, frame, items, brands, data = _training_set(spark, folder)
    base = fresh_dir(spark, "sequence_models")
    buy_model = _propensity(spark, data, base)
    item_model = _item_model(t, frame, items, data, base)

    test = data.where(F.col("split") == "test")
    test_pred = (
        models.sequence_probabilities(buy_model, test)
        .select("user_id", F.col("probs")[1].alias("buy_prob"))
        .join(_best_items(item_model, test, items).select("user_id", "best_item"), "user_id")
    )
    seen = restrict_to_cohort(label_window(t.actions, frame), test)
    buyers, pairs = metrics.truth_sets(seen, TARGET_CATEGORY)
    cutoff = metrics.best_cutoff(test_pred, buyers, pairs)
    cutoff.write.mode("overwrite").parquet(f"{base}/cutoff")
    cutoff = spark.read.parquet(f"{base}/cutoff")

    scoring = score_frame()
    pooled = materialize(_pooled(t.actions, t.products, scoring, items, brands), f"{base}/scoring_set")
    pred = (
        models.sequence_probabilities(buy_model, pooled)
        .select("user_id", F.col("probs")[1].alias("buy_prob"))
        .join(_best_items(item_model, pooled, items).select("user_id", "best_item"), "user_id")
    )
    recs = recommend.recommend_above(pred, cutoff)
    return publish(recs, f"{base}/recommendations", [F.desc("buy_prob"), "user_id"])
