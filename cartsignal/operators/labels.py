"""Labels, candidate spines, vocabularies and the user split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.functions.columns import ORDER, count_where
from cartsignal.functions.frame import Frame
from cartsignal.operators.joins import single_row
from cartsignal.operators.timesplit import history, label_window


def pair_labels(actions: DataFrame, frame: Frame, target: int) -> DataFrame:
    """Every target-category (user, item) active in the label window; 1 if ordered there."""
    return (
        label_window(actions, frame)
        .where(F.col("category") == target)
        .groupBy("user_id", "item_id")
        .agg(F.max(F.when(F.col("action") == ORDER, 1).otherwise(0)).cast("int").alias("label"))
    )


def user_labels(actions: DataFrame, frame: Frame, target: int) -> DataFrame:
    """Every user with history; 1 if they order in the target category during the label window.

    One aggregation over events before the window's end: no distinct-then-join.
    """
    before_end = actions.where(F.col("ts") < frame.lit_horizon_end())
    in_label = F.col("ts") >= frame.lit_cutoff()
    bought = in_label & (F.col("action") == ORDER) & (F.col("category") == target)
    return (
        before_end.groupBy("user_id")
        .agg(
            F.max(F.when(~in_label, 1).otherwise(0)).alias("_hist"),
            F.max(F.when(bought, 1).otherwise(0)).cast("int").alias("label"),
        )
        .where(F.col("_hist") == 1)
        .select("user_id", "label")
    )


def history_users(actions: DataFrame, frame: Frame) -> DataFrame:
    """Distinct users with at least one event before the cutoff."""
    return history(actions, frame).select("user_id").distinct()


def candidate_pairs(actions: DataFrame, frame: Frame, target: int, days: int = 16) -> DataFrame:
    """Distinct target-category (user, item) pairs active in the ``days`` before the cutoff."""
    return history(actions, frame, days).where(F.col("category") == target).select("user_id", "item_id").distinct()


def split_train_test(df: DataFrame, key: str = "user_id", test_share: float = 0.5, seed: int = 2017) -> DataFrame:
    """Adds ``split`` ('train' or 'test') from a seeded hash of the key.

    The draw depends only on the key and the seed, so reruns, repartitioning and
    new keys change no existing assignment.
    """
    u = F.pmod(F.xxhash64(F.col(key).cast("long"), F.lit(seed)), F.lit(1_000_003)) / F.lit(1_000_003.0)
    return df.withColumn("split", F.when(u < test_share, F.lit("test")).otherwise(F.lit("train")))


def top_k(counts: DataFrame, value: str, k: int) -> DataFrame:
    """The ``k`` values with the largest ``count`` (ties to the lower value), indexed by ascending value.

    ``orderBy().limit()`` plans as a distributed top-k; only ``k`` rows reach the
    final single-partition ranking.
    """
    best = counts.orderBy(F.col("count").desc(), F.col(value).asc()).limit(k)
    return best.withColumn("index", (F.row_number().over(Window.orderBy(value)) - 1).cast("int"))


def item_vocabulary(actions: DataFrame, frame: Frame, target: int, k: int = 100) -> DataFrame:
    """Top ``k`` items by target-category order rows before the cutoff: (value, count, index)."""
    counts = (
        history(actions, frame)
        .where((F.col("action") == ORDER) & (F.col("category") == target))
        .groupBy(F.col("item_id").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return top_k(counts, "value", k)


def brand_vocabulary(actions: DataFrame, frame: Frame, k: int = 20) -> DataFrame:
    """Top ``k`` brands by all events before the cutoff: (value, count, index)."""
    counts = history(actions, frame).groupBy(F.col("brand").cast("long").alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return top_k(counts, "value", k)


def top_k_vocabulary(actions: DataFrame, frame: Frame, target: int, items: int = 100, brands: int = 20) -> DataFrame:
    item_v = item_vocabulary(actions, frame, target, items).select(F.lit("item").alias("vocab"), "value", "count", "index")
    brand_v = brand_vocabulary(actions, frame, brands).select(F.lit("brand").alias("vocab"), "value", "count", "index")
    return item_v.unionByName(brand_v)


def first_orders(actions: DataFrame, frame: Frame, target: int) -> DataFrame:
    """Per buyer: the earliest target-category order in the label window (ties to the lowest item)."""
    orders = label_window(actions, frame).where((F.col("action") == ORDER) & (F.col("category") == target))
    first = F.min(F.struct(F.col("ts").alias("ts"), F.col("item_id").alias("item_id")))
    return orders.groupBy("user_id").agg(first.alias("_f")).select("user_id", F.col("_f.item_id").alias("first_item"))


def one_hot(position: F.Column, size: F.Column) -> F.Column:
    """An int array of ``size`` zeros with a 1 at the 0-based ``position`` (all zeros when NULL)."""
    return F.transform(
        F.array_repeat(F.lit(0), size.cast("int")),
        lambda x, i: F.when(i == position, F.lit(1)).otherwise(F.lit(0)),
    )


def first_order_labels(actions: DataFrame, frame: Frame, target: int, vocab: DataFrame) -> DataFrame:
    """Per history user: first target item ordered in the label window (−1 if none) and its one-hot.

    ``vocab`` is a (value, index) frame of bounded size; it is broadcast, and its
    size is read as a scalar subquery.
    """
    users = history_users(actions, frame)
    firsts = first_orders(actions, frame, target)
    size = single_row(vocab.agg(F.count(F.lit(1)).alias("_k")))["_k"]
    positions = vocab.select(F.col("value").alias("first_item"), F.col("index").alias("_pos"))
    return (
        users.join(firsts, "user_id", "left")
        .withColumn("first_item", F.coalesce(F.col("first_item"), F.lit(-1)).cast("long"))
        .join(F.broadcast(positions), "first_item", "left")
        .withColumn("_k", size)
        .select("user_id", "first_item", one_hot(F.col("_pos"), F.col("_k")).alias("one_hot"))
    )


def label_balance(labels: DataFrame, by: str | None = None, values=("train", "test")) -> DataFrame:
    """Rows, positives, negatives and positive rate, overall (``split = 'all'``) and per ``by`` value.

    One aggregation pass computes every group; the single result row is then
    exploded, so each listed value gets a row even when it has no labels.
    """
    groups = [("all", F.lit(True))] + ([(v, F.col(by) == v) for v in values] if by is not None else [])
    aggs = []
    for i, (_, cond) in enumerate(groups):
        aggs += [
            count_where(cond).alias(f"r{i}"),
            count_where(cond & (F.col("label") == 1)).alias(f"p{i}"),
            count_where(cond & (F.col("label") == 0)).alias(f"n{i}"),
        ]
    one = labels.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("split"),
                F.col(f"r{i}").alias("rows"),
                F.col(f"p{i}").alias("positives"),
                F.col(f"n{i}").alias("negatives"),
            )
            for i, (name, _) in enumerate(groups)
        ]
    )
    return one.select(F.explode(rows).alias("g")).select(
        "g.split",
        "g.rows",
        "g.positives",
        "g.negatives",
        F.try_divide(F.col("g.positives").cast("double"), F.col("g.rows").cast("double")).alias("positive_rate"),
    )
