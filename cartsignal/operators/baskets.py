"""What users last did with an item: carts left behind, recency, liking of brands, and the reach of candidate pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.functions.columns import ACTION_CODE, ORDER, count_where, monday_of, ratio, seconds_between
from cartsignal.functions.frame import Frame
from cartsignal.operators.joins import single_row
from cartsignal.operators.labels import brand_vocabulary
from cartsignal.operators.metrics import truth_sets
from cartsignal.operators.timesplit import history, label_window

CART, UNCART = ACTION_CODE["cart"], ACTION_CODE["uncart"]


def abandoned_carts(actions: DataFrame, frame: Frame, target: int) -> DataFrame:
    """Per user with history: the items last added to the cart after any removal or order of them.

    Two latest times decide for each user and item, so no user's events are sorted or gathered; a list holds at most the
    items of the catalogue.
    """
    action, latest = F.col("action"), lambda cond: F.max(F.when(cond, F.col("ts")))
    items = history(actions, frame).groupBy("user_id", "item_id").agg(
        latest(action == CART).alias("added"),
        latest(action.isin(UNCART, ORDER)).alias("closed"),
        F.coalesce(F.bool_or((action == CART) & (F.col("category") == target)), F.lit(False)).alias("in_target"),
    )
    left = F.col("added").isNotNull() & (F.col("closed").isNull() | (F.col("closed") < F.col("added")))
    return items.groupBy("user_id").agg(
        F.count("added").alias("carted_items"),
        count_where(left).alias("abandoned_items"),
        count_where(left & F.col("in_target")).alias("abandoned_target_items"),
        F.array_sort(F.collect_list(F.when(left, F.col("item_id")))).alias("item_ids"),
    )


def user_item_recency(actions: DataFrame, frame: Frame) -> DataFrame:
    """Per user and item: hours from their latest view, cart add and follow to the cutoff."""
    hours = lambda name: seconds_between(F.max(F.when(F.col("action") == ACTION_CODE[name], F.col("ts"))), frame.lit_cutoff()) / 3600.0
    return history(actions, frame).groupBy("user_id", "item_id").agg(
        *[hours(name).alias(f"hours_since_{name}") for name in ("view", "cart", "follow")]
    )


def brand_affinity(actions: DataFrame, frame: Frame, brands: int = 20) -> DataFrame:
    """Per user and top brand: the brand's share of the user's events, and how that compares with its share of all events."""
    hist = history(actions, frame)
    # a short list, which Spark sends to all tasks
    top = brand_vocabulary(actions, frame, brands).select(F.col("value").cast("int").alias("brand"), F.col("count").alias("brand_events"))
    users = hist.groupBy("user_id").agg(F.count(F.lit(1)).alias("all_events"))
    own = hist.groupBy("user_id", "brand").agg(F.count(F.lit(1)).alias("events"))
    total = single_row(hist.agg(F.count(F.lit(1)).alias("n")))["n"]
    listed = single_row(top.agg(F.collect_list(F.struct("brand", "brand_events")).alias("brands")))["brands"]
    grid = users.select("user_id", "all_events", F.inline(listed))
    found = grid.join(own, ["user_id", "brand"], "left").withColumn("events", F.coalesce("events", F.lit(0).cast("long")))
    found = found.withColumns({"user_share": ratio("events", "all_events"), "brand_share": ratio(F.col("brand_events"), total)})
    return found.select("user_id", "brand", "events", "user_share", "brand_share", ratio("user_share", "brand_share").alias("affinity"))


def candidate_coverage(actions: DataFrame, frame: Frame, target: int, longest: int = 60) -> DataFrame:
    """For lookbacks of 1 to ``longest`` days: candidate pairs, and the later buyers and bought pairs among them.

    Each pair enters with the shortest lookback that reaches its latest event, so one pass serves all of them; only the
    counts by day are added up.
    """
    buyers, bought = truth_sets(label_window(actions, frame), target)
    seconds = F.min(seconds_between("ts", frame.lit_cutoff()))
    pairs = history(actions, frame, longest).where(F.col("category") == target).groupBy("user_id", "item_id")
    pairs = pairs.agg(F.ceil(seconds / 86400).cast("int").alias("days"))
    pairs = pairs.join(bought.withColumn("bought", F.lit(1)), ["user_id", "item_id"], "left")
    reached = pairs.groupBy("user_id").agg(F.min("days").alias("days")).join(buyers, "user_id", "left_semi")
    none = F.lit(0).cast("long")
    counts = pairs.groupBy("days").agg(F.count(F.lit(1)).alias("candidates"), F.count("bought").alias("bought_candidates"), none.alias("covered_buyers"))
    counts = counts.union(reached.groupBy("days").agg(none.alias("a"), none.alias("b"), F.count(F.lit(1)).alias("c")))
    counts = counts.union(actions.sparkSession.range(1, longest + 1).select(F.col("id").cast("int"), none, none, none))
    names = ["candidates", "bought_candidates", "covered_buyers"]
    counts = counts.groupBy("days").agg(*[F.sum(c).alias(c) for c in names])
    upto = Window.orderBy("days")  # one row for each day
    counts = counts.select("days", *[F.sum(c).over(upto).alias(c) for c in names])
    all_pairs, all_buyers = (single_row(x.agg(F.count(F.lit(1)).alias("n")))["n"] for x in (bought, buyers))
    return counts.select(
        "days",
        "candidates",
        "bought_candidates",
        ratio(F.col("bought_candidates"), all_pairs).alias("pair_coverage"),
        "covered_buyers",
        ratio(F.col("covered_buyers"), all_buyers).alias("buyer_coverage"),
    )


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Per category and week of first view: how many pairs go on from view to cart to order, and how long that takes.

    Each step keeps the first event that does not come before the step before it. Only cart adds and orders, which are few, are
    joined to the first views, so no pair's events are sorted.
    """
    pair, ts = ["user_id", "item_id", "category"], F.col("ts")
    rows = lambda action: actions.where(F.col("action") == action).select(*pair, "ts")
    viewed = rows(ACTION_CODE["view"]).groupBy(pair).agg(F.min("ts").alias("viewed"))
    carted = rows(CART).join(viewed, pair).where(ts >= F.col("viewed")).groupBy(pair).agg(F.min("ts").alias("carted"))
    ordered = rows(ORDER).join(viewed, pair).where(ts >= F.col("viewed")).join(carted, pair, "left")
    ordered = ordered.groupBy(pair).agg(F.min(F.when(ts >= F.col("carted"), ts)).alias("ordered"), F.lit(1).alias("bought"))
    steps = viewed.join(carted, pair, "left").join(ordered, pair, "left")
    found = steps.groupBy("category", monday_of("viewed").alias("week_start")).agg(
        F.count(F.lit(1)).alias("viewed"),
        F.count("carted").alias("carted"),
        F.count("ordered").alias("ordered"),
        count_where(F.col("ordered").isNull() & F.col("bought").isNotNull()).alias("direct_orders"),
        F.median(seconds_between("viewed", "ordered") / 3600.0).alias("median_hours"),
    )
    rates = {"cart_rate": ratio("carted", "viewed"), "order_rate": ratio("ordered", "carted")}
    return found.withColumns(rates).select(
        "category", "week_start", "viewed", "carted", "ordered", "direct_orders", "cart_rate", "order_rate", "median_hours"
    )
