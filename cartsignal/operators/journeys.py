"""What users look at together, and the page modules that lead them to an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.functions.columns import ACTION_CODE, ORDER, ratio
from cartsignal.operators.sessions import session_index

CLICK = ACTION_CODE["click"]


def related_items(actions: DataFrame, target: int, k: int = 10, least: int = 2) -> DataFrame:
    """Per target item the ``k`` items most similar by the sessions that hold both, over those that hold either.

    Most sessions hold one of few sets of items. Each set is counted once with the number of its sessions, so the pairs grow with
    the catalogue's variety and not with the log.
    """
    rows = actions.where(F.col("category") == target).select("user_id", "ts", "item_id").distinct()
    sessions = rows.join(session_index(actions), ["user_id", "ts"]).groupBy("user_id", "session_id")
    baskets = sessions.agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    baskets = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("sessions"))
    single = baskets.select(F.explode("items").alias("item_id"), "sessions").groupBy("item_id").agg(F.sum("sessions").alias("own"))
    pairs = baskets.where(F.size("items") > 1).select("items", "sessions", F.posexplode("items").alias("place", "item_id"))
    later = F.expr("slice(items, place + 2, size(items))")
    pairs = pairs.select("item_id", "sessions", F.explode(later).alias("related_item_id")).groupBy("item_id", "related_item_id")
    pairs = pairs.agg(F.sum("sessions").alias("shared_sessions")).where(F.col("shared_sessions") >= least)
    other = single.select(F.col("item_id").alias("related_item_id"), F.col("own").alias("others"))
    pairs = pairs.join(single, "item_id").join(other, "related_item_id")
    similarity = ratio("shared_sessions", F.col("own") + F.col("others") - F.col("shared_sessions"))
    pairs = pairs.select("item_id", "related_item_id", "shared_sessions", similarity.alias("similarity"))
    both = pairs.union(pairs.select("related_item_id", "item_id", "shared_sessions", "similarity"))
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), F.desc("shared_sessions"), "related_item_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "related_item_id", "shared_sessions", "similarity")


def module_attribution(actions: DataFrame) -> DataFrame:
    """Per page module: its clicks and users, and the orders whose last or first click on the item came through it.

    Orders are rare, so only clicks on items that the user ordered are put in time order. Orders without clicks are counted in a
    row without module. Of modules clicked in the same second, the lowest counts.
    """
    pair = ["user_id", "item_id"]
    clicks = actions.where((F.col("action") == CLICK) & F.col("module_id").isNotNull()).select(*pair, "ts", "module_id").distinct()
    orders = actions.where(F.col("action") == ORDER).select(*pair, "ts").distinct()
    usage = clicks.groupBy("module_id").agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users"))
    none = F.lit(None).cast("int")
    steps = clicks.join(orders, pair, "left_semi").select(*pair, "ts", "module_id", F.lit(0).alias("ordered"))
    steps = steps.union(orders.select(*pair, "ts", none, F.lit(1))).groupBy(*pair, "ts")
    steps = steps.agg(F.min("module_id").alias("module_id"), F.max("ordered").alias("ordered"))
    before = Window.partitionBy(pair).orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credited = steps.select(
        "ordered",
        F.last("module_id", ignorenulls=True).over(before).alias("last"),
        F.first("module_id", ignorenulls=True).over(before).alias("first"),
    ).where("ordered = 1")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    credits = F.array(
        F.struct(F.col("last").alias("module_id"), one.alias("last_click_orders"), zero.alias("first_click_orders")),
        F.struct(F.col("first").alias("module_id"), zero.alias("last_click_orders"), one.alias("first_click_orders")),
    )
    rows = credited.select(F.inline(credits)).withColumns({"clicks": zero, "users": zero})
    names = ["clicks", "users", "last_click_orders", "first_click_orders"]
    rows = rows.unionByName(usage.withColumns({"last_click_orders": zero, "first_click_orders": zero}))
    return rows.groupBy("module_id").agg(*[F.sum(c).alias(c) for c in names])
