"""Evaluation: precision, recall, F measures, ROC, AUC, log loss, blended score, cutoff search.

Curves and searches never sort all rows in one task.  Exact ROC figures use a
distributed prefix sum over the distinct scores (quantile buckets, per-bucket
totals broadcast as offsets); threshold grids are bounded (10 or 10,000 points),
so only the grid is ever ranked in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.functions.columns import count_where, ratio
from cartsignal.operators.joins import single_row


def f_measure(p: Column, r: Column, beta2: float) -> Column:
    """Weighted F: ``(1 + β²)·P·R / (β²·P + R)``; 0 when P or R is 0, NULL when either is NULL."""
    return (
        F.when(p.isNull() | r.isNull(), F.lit(None).cast("double"))
        .when((p == 0) | (r == 0), F.lit(0.0))
        .otherwise(F.lit(1.0 + beta2) * p * r / (F.lit(beta2) * p + r))
    )


def f11(p: Column, r: Column) -> Column:
    """``6PR / (5R + P)``: F with β² = 0.2, precision-weighted."""
    return (
        F.when(p.isNull() | r.isNull(), F.lit(None).cast("double"))
        .when((p == 0) | (r == 0), F.lit(0.0))
        .otherwise(F.lit(6.0) * p * r / (F.lit(5.0) * r + p))
    )


def f12(p: Column, r: Column) -> Column:
    """``5PR / (2R + 3P)``: F with β² = 1.5, recall-weighted."""
    return (
        F.when(p.isNull() | r.isNull(), F.lit(None).cast("double"))
        .when((p == 0) | (r == 0), F.lit(0.0))
        .otherwise(F.lit(5.0) * p * r / (F.lit(2.0) * r + F.lit(3.0) * p))
    )


def precision_recall_f(df: DataFrame, pred: str = "prediction", label: str = "label") -> DataFrame:
    """One row: tp, fp, fn, precision, recall and ``f = 6PR / (5R + P)`` of a 0/1 prediction."""
    p1, l1 = F.col(pred) == 1, F.col(label) == 1
    counts = df.agg(
        count_where(p1 & l1).alias("tp"), count_where(p1 & ~l1).alias("fp"), count_where(~p1 & l1).alias("fn")
    )
    prec = ratio("tp", F.col("tp") + F.col("fp"))
    rec = ratio("tp", F.col("tp") + F.col("fn"))
    return counts.select("tp", "fp", "fn", prec.alias("precision"), rec.alias("recall")).withColumn(
        "f", f11(F.col("precision"), F.col("recall"))
    )


def threshold_sweep(
    df: DataFrame, score: str = "score", label: str = "label", by: str = "split", thresholds: Sequence[float] | None = None,
    groups: Sequence[str] = ("train", "test"),
) -> DataFrame:
    """Precision, recall, F11 and F12 of ``score >= t`` per group and threshold, in one aggregation pass."""
    grid = list(thresholds if thresholds is not None else [i / 10 for i in range(10)])
    l1 = F.col(label) == 1
    aggs = []
    for g in groups:
        in_g = F.col(by) == g
        for i, t in enumerate(grid):
            hit = F.col(score) >= F.lit(t)
            aggs += [
                count_where(in_g & hit & l1).alias(f"tp_{g}_{i}"),
                count_where(in_g & hit & ~l1).alias(f"fp_{g}_{i}"),
                count_where(in_g & ~hit & l1).alias(f"fn_{g}_{i}"),
            ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(g).alias("split"),
                F.lit(t).cast("double").alias("threshold"),
                F.col(f"tp_{g}_{i}").alias("tp"),
                F.col(f"fp_{g}_{i}").alias("fp"),
                F.col(f"fn_{g}_{i}").alias("fn"),
            )
            for g in groups
            for i, t in enumerate(grid)
        ]
    )
    out = one.select(F.explode(rows).alias("r")).select("r.*")
    prec = ratio("tp", F.col("tp") + F.col("fp"))
    rec = ratio("tp", F.col("tp") + F.col("fn"))
    out = out.withColumn("precision", prec).withColumn("recall", rec)
    return out.withColumn("f11", f11(F.col("precision"), F.col("recall"))).withColumn(
        "f12", f12(F.col("precision"), F.col("recall"))
    )


def descending_cumsum(df: DataFrame, key: str, columns: Sequence[str], buckets: int = 256) -> DataFrame:
    """For rows with distinct ``key``: running sums of ``columns`` over all rows with key >= this key.

    Distributed prefix sum: approximate quantiles cut the keys into ``buckets``
    ranges, each range is summed within its own partition, and the per-range
    totals (``buckets`` rows) are broadcast back as offsets.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = single_row(df.agg(F.percentile_approx(key, fractions, 10_000).alias("_bounds")))["_bounds"]
    b = (
        df.withColumn("_bounds", bounds)
        .withColumn("_bucket", F.size(F.filter("_bounds", lambda x: x > F.col(key))))
        .drop("_bounds")
    )
    totals = b.groupBy("_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in columns])
    order = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(order), F.lit(0)).alias(f"_o_{c}") for c in columns]
    )
    inside = Window.partitionBy("_bucket").orderBy(F.col(key).desc()).rowsBetween(Window.unboundedPreceding, 0)
    running = b.select(key, "_bucket", *columns, *[F.sum(c).over(inside).alias(f"_r_{c}") for c in columns])
    return running.join(F.broadcast(offsets), "_bucket").select(
        key, *columns, *[(F.col(f"_r_{c}") + F.col(f"_o_{c}")).alias(f"cum_{c}") for c in columns]
    )


def _class_counts(df: DataFrame, score: str, label: str, copies: str | None = None) -> DataFrame:
    """Positives and others per score; a row counts as often as its ``copies`` say."""
    n = F.lit(1) if copies is None else F.col(copies)
    pos, neg = (F.coalesce(F.sum(F.when(x, n)), F.lit(0)) for x in (F.col(label) == 1, F.col(label) != 1))
    return df.groupBy(F.col(score).alias("threshold")).agg(pos.alias("pos"), neg.alias("neg"))


def roc_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """True and false positives and their rates at every distinct score ``t`` (predicted: score >= t)."""
    per = _class_counts(df, score, label)
    totals = single_row(per.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N")))
    cum = descending_cumsum(per, "threshold", ["pos", "neg"])
    return cum.select(
        "threshold",
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        ratio("cum_pos", totals["_P"]).alias("tpr"),
        ratio("cum_neg", totals["_N"]).alias("fpr"),
    )


def roc_auc(df: DataFrame, score: str = "score", label: str = "label", copies: str | None = None) -> DataFrame:
    """Exact AUC: P(positive scores above negative), ties worth one half; NULL with an empty class.

    ``copies`` names a column that says for how many equal rows a row stands.
    """
    per = _class_counts(df, score, label, copies)
    totals = single_row(
        per.agg(
            F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
            F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
        )
    )
    cum = descending_cumsum(per, "threshold", ["pos", "neg"])
    # negatives strictly below a score = all negatives - negatives at or above it
    below = totals["negatives"] - F.col("cum_neg")
    weight = cum.agg(F.sum(F.col("pos") * (below + F.col("neg") * F.lit(0.5))).alias("_w"))
    return weight.select(
        F.try_divide(F.col("_w"), totals["positives"].cast("double") * totals["negatives"]).alias("auc"),
        totals["positives"].alias("positives"),
        totals["negatives"].alias("negatives"),
    )


def binned_roc_auc(df: DataFrame, score: str = "score", label: str = "label", bins: int = 10_000, low: float = 0.0, high: float = 1.0) -> DataFrame:
    """Approximate AUC from ``bins`` equal-width score bins (pairs within a bin count as ties)."""
    width = (high - low) / bins
    b = F.least(F.greatest(F.floor((F.col(score) - F.lit(low)) / F.lit(width)), F.lit(0)), F.lit(bins - 1)).cast("int")
    per = df.groupBy(b.alias("_bin")).agg(
        count_where(F.col(label) == 1).alias("pos"), count_where(F.col(label) != 1).alias("neg")
    )
    below = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    w = per.select("pos", "neg", F.coalesce(F.sum("neg").over(below), F.lit(0)).alias("_neg_below"))
    agg = w.agg(
        F.sum(F.col("pos") * (F.col("_neg_below") + F.col("neg") * F.lit(0.5))).alias("_w"),
        F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("negatives"),
    )
    return agg.select(
        F.try_divide(F.col("_w"), F.col("positives").cast("double") * F.col("negatives")).alias("auc"),
        F.col("positives").cast("long"),
        F.col("negatives").cast("long"),
    )


def accuracy_and_log_loss(df: DataFrame, prob: str = "buy_prob", label: str = "label", eps: float = 1e-15) -> DataFrame:
    """Users, accuracy of ``prob > 0.5`` and mean cross-entropy with probabilities clipped to [eps, 1 - eps]."""
    q = F.when(F.col(label) == 1, F.col(prob)).otherwise(F.lit(1.0) - F.col(prob))
    q = F.least(F.greatest(q, F.lit(eps)), F.lit(1.0 - eps))
    predicted = F.when(F.col(prob) > 0.5, 1).otherwise(0)
    return df.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.when(predicted == F.col(label), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(-F.log(q)).alias("log_loss"),
    )


def blended_parts(predicted: Column, buyers: Column, user_hits: Column, pair_hits: Column) -> tuple[Column, Column, Column]:
    """F11 on users, F12 on pairs and ``0.4·F11 + 0.6·F12``; an F is 0 when its hits or predictions are 0."""
    p, b = predicted.cast("double"), buyers.cast("double")
    u, h = user_hits.cast("double"), pair_hits.cast("double")
    f_users = F.when((u == 0) | (p == 0), F.lit(0.0)).otherwise(f11(u / p, u / b))
    f_pairs = F.when((h == 0) | (p == 0), F.lit(0.0)).otherwise(f12(h / p, h / b))
    return f_users, f_pairs, F.lit(0.4) * f_users + F.lit(0.6) * f_pairs


def truth_sets(label_events: DataFrame, target: int) -> tuple[DataFrame, DataFrame]:
    """Buyers and their true (user, item) pairs from label-window events."""
    orders = label_events.where((F.col("action") == 4) & (F.col("category") == target))
    pairs = orders.select("user_id", "item_id").distinct()
    buyers = orders.select("user_id").distinct()
    return buyers, pairs


def blended_score(recommendations: DataFrame, buyers: DataFrame, true_pairs: DataFrame) -> DataFrame:
    """Blended score of a one-item-per-user list against buyers and their true pairs."""
    tagged = (
        recommendations.select("user_id", "item_id")
        .join(buyers.select("user_id", F.lit(1).alias("_buyer")), "user_id", "left")
        .join(true_pairs.select("user_id", "item_id", F.lit(1).alias("_pair")), ["user_id", "item_id"], "left")
    )
    counts = tagged.agg(
        F.count(F.lit(1)).alias("predicted"),
        count_where(F.col("_buyer") == 1).alias("user_hits"),
        count_where(F.col("_pair") == 1).alias("pair_hits"),
    )
    n_buyers = single_row(buyers.agg(F.count(F.lit(1)).alias("buyers")))["buyers"]
    fu, fp, score = blended_parts(F.col("predicted"), n_buyers, F.col("user_hits"), F.col("pair_hits"))
    return counts.select(
        "predicted", n_buyers.alias("buyers"), "user_hits", "pair_hits", fu.alias("f11"), fp.alias("f12"), score.alias("score")
    )


def best_cutoff(predictions: DataFrame, buyers: DataFrame, true_pairs: DataFrame, steps: int = 10_000) -> DataFrame:
    """The threshold ``t = i / steps`` maximizing the blended score of users with prob >= t; ties to the highest t.

    Each user contributes to every threshold at or below their probability, so
    users are counted once per highest reachable grid index and the grid is then
    summed from the top: one aggregation plus a window over ``steps`` rows.
    """
    spark = predictions.sparkSession
    prob = F.col("buy_prob")
    i0 = F.floor(prob * F.lit(steps)).cast("long")
    # correct floating-point edges with the actual comparison against i / steps
    i1 = F.when((i0 + 1) / F.lit(float(steps)) <= prob, i0 + 1).when(i0 / F.lit(float(steps)) > prob, i0 - 1).otherwise(i0)
    idx = F.least(F.greatest(i1, F.lit(0)), F.lit(steps))
    tagged = (
        predictions.where(F.col("best_item") != -1)
        .select("user_id", F.col("best_item").alias("item_id"), idx.alias("_i"))
        .join(buyers.select("user_id", F.lit(1).alias("_buyer")), "user_id", "left")
        .join(true_pairs.select("user_id", "item_id", F.lit(1).alias("_pair")), ["user_id", "item_id"], "left")
    )
    per = tagged.where(F.col("_i") >= 1).groupBy("_i").agg(
        F.count(F.lit(1)).alias("_p"), count_where(F.col("_buyer") == 1).alias("_u"), count_where(F.col("_pair") == 1).alias("_h")
    )
    grid = spark.range(1, steps + 1).select(F.col("id").alias("_i")).join(per, "_i", "left").fillna(0)
    down = Window.orderBy(F.col("_i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = grid.select("_i", *[F.sum(c).over(down).alias(c) for c in ("_p", "_u", "_h")])
    n_buyers = single_row(buyers.agg(F.count(F.lit(1)).alias("_b")))["_b"]
    _, _, score = blended_parts(F.col("_p"), n_buyers, F.col("_u"), F.col("_h"))
    scored = cum.select((F.col("_i") / F.lit(float(steps))).alias("cutoff"), score.alias("score"), F.col("_p").alias("users"))
    best = scored.agg(F.max(F.struct("score", "cutoff", "users")).alias("b"))
    return best.select("b.cutoff", "b.score", "b.users")
