"""Recommendation methods replayed at many past cutoffs and scored against what users then bought.

All cutoffs are handled together: each event is read once for a measure and counted for every cutoff that it precedes, so the
number of cutoffs adds rows to the results and no passes over the log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.functions.columns import ORDER, count_where, ntz, ratio
from cartsignal.functions.frame import TS_FORMAT
from cartsignal.operators.intent import (
    CART,
    CLICK,
    FOLLOW,
    INTENT_COLUMNS,
    default_guards,
    default_triggers,
    intent_probability,
    select_by_rules,
)
from cartsignal.operators.metrics import blended_parts
from cartsignal.operators.sessions import sessionize

PAIR = ["cutoff", "user_id", "item_id"]


def _days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


class Replay:
    """Events of ``actions`` seen from several ``cutoffs``; ``target`` is the category to recommend from."""

    def __init__(self, actions: DataFrame, users: DataFrame, cutoffs: Sequence[datetime], target: int, horizon_days: int = 5) -> None:
        self.actions, self.users, self.target, self.horizon = actions, users, target, horizon_days
        self.cutoffs = [ntz(x.strftime(TS_FORMAT)) for x in sorted(cutoffs)]

    def _at_cutoffs(self, events: DataFrame, near: Callable[[Column], Column]) -> DataFrame:
        """Each of ``events`` once for every ``cutoff`` that it is ``near``; plain comparisons are compiled, a filter of an array is not."""
        found = F.array(*[F.when(near(c), c) for c in self.cutoffs])
        return events.select("*", F.explode(found).alias("cutoff")).where("cutoff IS NOT NULL")

    def _before(self, days: int) -> DataFrame:
        """The events of the ``days`` before each ``cutoff``; one event can precede several."""
        bounded = self.actions.where((F.col("ts") < self.cutoffs[-1]) & (F.col("ts") >= self.cutoffs[0] - _days(days)))
        return self._at_cutoffs(bounded, lambda c: (F.col("ts") < c) & (F.col("ts") >= c - _days(days)))

    def _within(self, days: int) -> Column:
        """Whether an event lies in the ``days`` before its row's ``cutoff``; the bound is looked up, as calendar arithmetic on every row is slow."""
        bounds = [F.when(F.col("cutoff") == c, c - _days(days)) for c in self.cutoffs]
        return F.col("ts") >= F.coalesce(*bounds)

    def touched(self) -> DataFrame:
        """Per cutoff, the target items that each user acted on before, with the number of ``events``."""
        mine = self.actions.where((F.col("ts") < self.cutoffs[-1]) & (F.col("category") == self.target))
        counts = [count_where(F.col("ts") < c).alias(f"n{i}") for i, c in enumerate(self.cutoffs)]
        rows = F.array(*[F.struct(c.alias("cutoff"), F.col(f"n{i}").alias("events")) for i, c in enumerate(self.cutoffs)])
        return mine.groupBy("user_id", "item_id").agg(*counts).select("user_id", "item_id", F.inline(rows)).where("events > 0")

    def rule_users(self, touched: DataFrame) -> DataFrame:
        """``cutoff`` and ``user_id`` of the users whom the default purchase rule picks."""
        action, last5 = F.col("action"), self._within(5)
        recent = self._before(6).where(F.col("category") == self.target).groupBy("cutoff", "user_id").agg(
            count_where(last5 & (action == CART)).alias("carts5"),
            count_where(last5 & (action == FOLLOW)).alias("follows5"),
            count_where(action == CART).alias("carts6"),
            count_where(action == FOLLOW).alias("follows6"),
            count_where(action == CLICK).alias("clicks6"),
            F.count_distinct("item_id").alias("items6"),
        )
        known = touched.select("cutoff", "user_id").distinct().join(recent, ["cutoff", "user_id"], "left").fillna(0)
        known = known.join(self.users.select("user_id", "level", "registered"), "user_id", "left")
        new = F.datediff(F.to_date("cutoff"), "registered") <= 10
        known = known.withColumn("reg_within_10d", F.when(new, 1).otherwise(0))
        return select_by_rules(known, default_triggers(), default_guards()).where("selected = 1").select("cutoff", "user_id")

    def intent_measures(self) -> DataFrame:
        """The recent-intent measures of each pair with events in the 15 days before a cutoff."""
        last3, last7, afternoon = self._within(3), self._within(7), F.hour("ts").between(13, 18)
        counts = self._before(15).groupBy(PAIR).agg(
            count_where(F.col("action") == FOLLOW).alias("follows15"),
            count_where(last3).alias("events3"),
            count_where(last3 & afternoon).alias("pm_events3"),
            ratio(count_where(last7 & (F.dayofweek("ts") == 6)), count_where(last7)).alias("fri_share7"),
        )
        sessions = sessionize(self._before(7).select(*PAIR, "ts")).where(afternoon & F.col("session_id").isNotNull())
        sessions = sessions.groupBy(*PAIR, "session_id").agg(F.max("ts").alias("ts")).groupBy(PAIR)
        sessions = sessions.agg(count_where(last3).alias("pm_sessions3"), F.count(F.lit(1)).alias("pm_sessions7"))
        return counts.join(sessions, PAIR, "left")

    def recommendations(self) -> DataFrame:
        """``cutoff``, ``method``, ``user_id`` and ``item_id`` of the lists of both methods.

        ``activity`` gives each user the item they acted on most; ``rule`` gives the users whom the rule picks the item with the
        highest intent score. Equal scores go to the lowest item.
        """
        touched = self.touched()
        chosen = touched.join(self.rule_users(touched), ["cutoff", "user_id"], "left_semi")
        scored = chosen.join(self.intent_measures(), PAIR, "left").withColumn("score", intent_probability())
        methods = {"activity": touched.withColumn("score", F.col("events").cast("double")), "rule": scored}
        lists = [
            rows.groupBy("cutoff", "user_id").agg(F.max(F.struct("score", (-F.col("item_id")).alias("item"))).alias("best"))
            .select("cutoff", F.lit(name).alias("method"), "user_id", (-F.col("best.item")).alias("item_id"))
            for name, rows in methods.items()
        ]
        return lists[0].union(lists[1])

    def bought(self) -> DataFrame:
        """The pairs ordered in the target category within the horizon after each cutoff."""
        orders = self.actions.where((F.col("action") == ORDER) & (F.col("category") == self.target))
        later = self._at_cutoffs(orders, lambda c: (F.col("ts") >= c) & (F.col("ts") < c + _days(self.horizon)))
        return later.select(PAIR).distinct()

    def training_pairs(self, days: int = 16) -> DataFrame:
        """Per cutoff, the target pairs active in the ``days`` before it, with their intent measures and whether they were bought."""
        pairs = self._before(days).where(F.col("category") == self.target).select(PAIR).distinct()
        rows = pairs.join(self.intent_measures(), PAIR, "left").join(self.bought().withColumn("label", F.lit(1)), PAIR, "left")
        rows = rows.fillna(0, [c for c in (*INTENT_COLUMNS, "label") if c != "fri_share7"])
        return rows.select(F.to_date("cutoff").alias("cutoff"), "user_id", "item_id", *INTENT_COLUMNS, "label")

    def scores(self) -> DataFrame:
        """One row per cutoff and method with the blended score of its list and the counts behind it."""
        bought = self.bought()
        buyers = bought.groupBy("cutoff", "user_id").agg(F.lit(1).alias("buyer"))
        found = self.recommendations().join(buyers, ["cutoff", "user_id"], "left").join(bought.withColumn("hit", F.lit(1)), PAIR, "left")
        found = found.groupBy("cutoff", "method").agg(
            F.count(F.lit(1)).alias("predicted"), F.count("buyer").alias("user_hits"), F.count("hit").alias("pair_hits")
        )
        grid = self.actions.sparkSession.range(1).select(F.explode(F.array(*self.cutoffs)).alias("cutoff"))
        grid = grid.select("cutoff", F.explode(F.array(F.lit("activity"), F.lit("rule"))).alias("method"))
        rows = grid.join(found, ["cutoff", "method"], "left")
        rows = rows.join(buyers.groupBy("cutoff").agg(F.count(F.lit(1)).alias("buyers")), "cutoff", "left").fillna(0)
        parts = blended_parts(*[F.col(c) for c in ("predicted", "buyers", "user_hits", "pair_hits")])
        named = [x.alias(name) for x, name in zip(parts, ("f11", "f12", "score"), strict=True)]
        return rows.select(F.to_date("cutoff").alias("cutoff"), "method", "predicted", "buyers", "user_hits", "pair_hits", *named)
