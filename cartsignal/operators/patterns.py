"""Frequent orders of actions over a user's sessions, and the features that they make for the sequence models.

A pattern is a series of action sets. A user matches it if their sessions hold, in the same order, a separate session for each
set that contains it whole. MLlib's PrefixSpan finds the frequent patterns; as there are few kinds of actions, they form a short
list, with which every user is then compared in one pass.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.functions.columns import ratio
from cartsignal.functions.frame import Frame
from cartsignal.operators.joins import single_row
from cartsignal.operators.sessions import session_index
from cartsignal.operators.timesplit import history


def session_sequences(actions: DataFrame, frame: Frame, target: int, days: int = 16) -> DataFrame:
    """Per user with target-category events in the ``days`` before the cutoff: ``sessions``, each the set of its actions there.

    Whether two events share a session depends on no earlier event, so only these days are numbered. A user has at most as many
    sessions as the days have half hours.
    """
    recent = history(actions, frame, days)
    rows = recent.where(F.col("category") == target).select("user_id", "ts", "action").distinct()
    sets = rows.join(session_index(recent), ["user_id", "ts"]).groupBy("user_id", "session_id")
    sets = sets.agg(F.array_sort(F.collect_set("action")).alias("actions"))
    ordered = F.array_sort(F.collect_list(F.struct("session_id", "actions")))
    return sets.groupBy("user_id").agg(F.transform(ordered, lambda x: x["actions"]).alias("sessions"))


def frequent_patterns(sequences: DataFrame, percent: int = 5, most_actions: int = 3) -> DataFrame:
    """``pattern`` (such as ``1+2>4``) and its ``sets``, for patterns that at least ``percent`` % of the users match."""
    # a little below the limit, which rounding would else miss; the exact limit follows
    span = PrefixSpan(minSupport=percent / 100 * (1 - 1e-9), maxPatternLength=most_actions, sequenceCol="sessions")
    found = span.findFrequentSequentialPatterns(sequences)
    users = single_row(sequences.agg(F.count(F.lit(1)).alias("n")))["n"]
    sets = F.transform("sequence", lambda x: F.array_sort(x))
    name = F.array_join(F.transform(sets, lambda x: F.array_join(x.cast("array<string>"), "+")), ">")
    return found.where(F.col("freq") * 100 >= users * percent).select(name.alias("pattern"), sets.alias("sets"))


def _matches(sessions: Column, sets: Column) -> Column:
    """Whether the sessions hold the sets in order: each session that contains the next set settles it."""

    def step(done: Column, session: Column) -> Column:
        held = F.forall(F.get(sets, done), lambda action: F.array_contains(session, action))
        return done + F.when(held, 1).otherwise(0)

    return F.aggregate(sessions, F.lit(0), step) == F.size(sets)


def matched_patterns(sequences: DataFrame, patterns: DataFrame) -> DataFrame:
    """Per user the ``patterns`` that their sessions match, in the order of their names."""
    listed = single_row(patterns.agg(F.array_sort(F.collect_list(F.struct("pattern", "sets"))).alias("all")))["all"]
    rows = sequences.select("user_id", "sessions", listed.alias("listed"))
    matched = F.filter("listed", lambda p: _matches(F.col("sessions"), p["sets"]))
    return rows.select("user_id", F.transform(matched, lambda p: p["pattern"]).alias("patterns"))


def pattern_lift(matched: DataFrame, labels: DataFrame) -> DataFrame:
    """Per pattern: the users who match it, the buyers among them, and their share over that of all users of ``matched``."""
    known = matched.join(labels.select("user_id", "label"), "user_id", "left").withColumn("label", F.coalesce("label", F.lit(0)))
    share = single_row(known.agg(ratio(F.sum("label"), F.count(F.lit(1))).alias("share")))["share"]
    counts = known.select(F.explode("patterns").alias("pattern"), "label").groupBy("pattern")
    counts = counts.agg(F.count(F.lit(1)).alias("users"), F.sum("label").cast("long").alias("buyers"))
    return counts.withColumn("lift", ratio(ratio("buyers", "users"), share))


def with_patterns(pooled: DataFrame, matched: DataFrame, patterns: DataFrame) -> DataFrame:
    """Pooled sequence vectors, each with a further entry for every pattern: 1 if the user matches it, else 0.

    Entries follow the order of the pattern names, so stored patterns give the same features to training and scoring.
    """
    names = single_row(patterns.agg(F.array_sort(F.collect_list("pattern")).alias("names")))["names"]
    rows = pooled.join(matched.select("user_id", "patterns"), "user_id", "left").withColumn("names", names)
    own = F.coalesce("patterns", F.array().cast("array<string>"))
    flags = F.transform("names", lambda name: F.when(F.array_contains(own, name), 1.0).otherwise(0.0))
    return rows.withColumn("pooled", F.concat("pooled", flags)).select(pooled.columns)
