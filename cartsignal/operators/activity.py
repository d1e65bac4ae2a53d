"""Multi-window activity features at any grain: item, brand, category, user or user-item.

For every key with history before the cutoff the builder computes, per lookback
window:

* ``counts``            events of each action
* ``shares``            those counts over the key's whole-history event count
* ``conversions``       orders over each other action's count (not a funnel; may exceed 1)
* ``daypart_counts``    events of each action in each daypart
* ``daypart_shares``    daypart counts over the action's count in the same window
* ``reach``             distinct users per action
* ``reach_shares``      distinct users per action over distinct users in the window
* ``reach_conversion``  distinct buyers over distinct users of each other action

Plan shape.  Every event belongs to one *cell*: its kind (action and daypart) and
its bucket, the shortest window that still contains it.  Events are counted per
(key, cell), which combines map-side, so a hot key costs no more than a cold one.
The cells that a key has are then gathered in a map, so that only they are shuffled
and held in memory, and not a row as wide as the result; they are spread over columns
last, and the nested windows are sums of neighbouring cells.  Distinct-user measures need no
distinct aggregate: since every window ends at the cutoff, a user is counted once,
in the bucket of the latest such event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartsignal.functions.columns import ACTIONS, DAYPARTS, ORDER, daypart_number, named, named_ratio, ratio
from cartsignal.functions.frame import Frame, window_label
from cartsignal.operators.joins import restrict_to_cohort, single_row
from cartsignal.operators.timesplit import history

COUNT_FAMILIES = ("counts", "shares", "conversions", "daypart_counts", "daypart_shares")
REACH_FAMILIES = ("reach", "reach_shares", "reach_conversion")
FAMILIES = COUNT_FAMILIES + REACH_FAMILIES


def window_bucket(frame: Frame, ts: str = "ts") -> Column:
    """Index of the shortest finite window holding ``ts``; ``len(windows)`` for older events."""
    finite = frame.finite_windows
    expr = None
    for i, days in enumerate(finite):
        cond = F.col(ts) >= frame.lit_start(days)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.lit(len(finite)) if expr is None else expr.otherwise(F.lit(len(finite)))


def position(column: Column, values: Sequence) -> Column:
    """Place of ``column`` in ``values``, from 0; NULL where it is not among them."""
    return F.nullif(F.array_position(F.lit(list(values)), column), F.lit(0)) - 1


def cell(frame: Frame, kind: Column | int, bucket: Column) -> Column:
    """Number of the cell of a kind and a window bucket, for :func:`window_counts`."""
    kind = F.lit(kind) if isinstance(kind, int) else kind
    return (kind * (len(frame.finite_windows) + 1) + bucket).cast("int")


def window_counts(rows: DataFrame, keys: Sequence[str], frame: Frame, kinds: Sequence[str], cells: Sequence[Column]) -> DataFrame:
    """Per key the columns ``{kind}__{window}``: how many ``rows`` have a cell of that kind within the window.

    ``cells`` are the cells that a row counts in; NULL counts nowhere.  Whole-history counts are always included.
    """
    windows = (*frame.finite_windows, None)
    numbers = range(len(kinds) * len(windows))
    counted = rows.select(*keys, (cells[0] if len(cells) == 1 else F.explode(F.array(*cells))).alias("_cell"))
    if len(cells) > 1:
        counted = counted.where("_cell IS NOT NULL")
    counts = counted.groupBy(*keys, "_cell").agg(F.count(F.lit(1)).alias("_n"))
    filled = F.collect_list(F.when(F.col("_cell").isNotNull(), F.struct("_cell", "_n")))
    counts = counts.groupBy(*keys).agg(F.map_from_entries(filled).alias("_cells"))
    quoted = [f"`{key}`" for key in keys]
    counts = counts.selectExpr(*quoted, *[f"coalesce(try_element_at(_cells, {i}), 0) AS `{i}`" for i in numbers])
    sums = []
    for i, kind in enumerate(kinds):
        first = i * len(windows)
        for j, w in enumerate(windows):
            nested = " + ".join(f"`{first + k}`" for k in range(j + 1))
            sums.append(f"{nested} AS `{kind}__{window_label(w)}`")
    return counts.selectExpr(*quoted, *sums)


def total(names: Sequence[str]) -> Column:
    """Sum of some columns."""
    return F.expr(" + ".join(f"`{name}`" for name in names))


def _n(action: str, w: int | None, part: str | None = None) -> str:
    return f"_n__{action}__{part or 'any'}__{window_label(w)}"


def _u(action: str, w: int | None) -> str:
    return f"_u__{action}__{window_label(w)}"


def _count_table(hist: DataFrame, keys: Sequence[str], frame: Frame, by_daypart: bool) -> DataFrame:
    """Counts per key, action (and daypart) and window, and the number of all events."""
    names, parts = [a for a, _ in ACTIONS], [p for p, _, _ in DAYPARTS] if by_daypart else ["any"]
    kind = position(F.col("action"), [code for _, code in ACTIONS])
    if by_daypart:
        kind = kind * len(parts) + daypart_number("ts")
    kinds = [f"_n__{a}__{p}" for a in names for p in parts] + ["_n__unknown"]
    known = F.coalesce(kind, F.lit(len(kinds) - 1))
    table = window_counts(hist, keys, frame, kinds, [cell(frame, known, window_bucket(frame))])
    sums = {"_total": total([f"{k}__all" for k in kinds])}
    if by_daypart:
        sums |= {_n(a, w): total([_n(a, w, p) for p in parts]) for a in names for w in frame.ordered_windows}
    return table.withColumns(sums)


def _reach_table(hist: DataFrame, keys: Sequence[str], frame: Frame) -> DataFrame:
    """Distinct users per key, action and window, each counted where the latest such event lies."""
    hist = hist.withColumn("_b", window_bucket(frame))
    latest = hist.groupBy(*keys, "user_id").agg(
        F.min("_b").alias("any"), *[F.min(F.when(F.col("action") == code, F.col("_b"))).alias(name) for name, code in ACTIONS]
    )
    names = ["any"] + [a for a, _ in ACTIONS]
    cells = [cell(frame, i, F.col(name)) for i, name in enumerate(names)]
    return window_counts(latest, keys, frame, [f"_u__{name}" for name in names], cells)


def _family_columns(prefix: str, family: str, frame: Frame) -> list[str]:
    """SQL text of a family's columns."""
    out: list[str] = []
    others = [a for a, code in ACTIONS if code != ORDER]
    for w in frame.ordered_windows:
        wl = window_label(w)
        if family == "counts":
            out += [named(_n(a, w), f"{prefix}_{a}_count_{wl}") for a, _ in ACTIONS]
        elif family == "shares":
            out += [named_ratio(_n(a, w), "_total", f"{prefix}_{a}_share_{wl}") for a, _ in ACTIONS]
        elif family == "conversions":
            out += [named_ratio(_n("order", w), _n(a, w), f"{prefix}_order_per_{a}_{wl}") for a in others]
        elif family == "daypart_counts":
            out += [
                named(_n(a, w, p), f"{prefix}_{a}_{p}_count_{wl}") for a, _ in ACTIONS for p, _, _ in DAYPARTS
            ]
        elif family == "daypart_shares":
            out += [
                named_ratio(_n(a, w, p), _n(a, w), f"{prefix}_{a}_{p}_share_{wl}")
                for a, _ in ACTIONS
                for p, _, _ in DAYPARTS
            ]
        elif family == "reach":
            out += [named(_u(a, w), f"{prefix}_{a}_users_{wl}") for a, _ in ACTIONS]
        elif family == "reach_shares":
            out += [named_ratio(_u(a, w), _u("any", w), f"{prefix}_{a}_user_share_{wl}") for a, _ in ACTIONS]
        elif family == "reach_conversion":
            out += [named_ratio(_u("order", w), _u(a, w), f"{prefix}_order_users_per_{a}_{wl}") for a in others]
        else:
            raise ValueError(f"unknown feature family {family!r}")
    return out


def activity_features(
    actions: DataFrame,
    keys: Sequence[str],
    frame: Frame,
    prefix: str,
    families: Sequence[str] = FAMILIES,
) -> DataFrame:
    """Selected feature families per key, one row per key with history before the cutoff."""
    keys = list(keys)
    families = list(families)
    hist = history(actions, frame)
    parts: list[DataFrame] = []
    count_fams = [f for f in families if f in COUNT_FAMILIES]
    reach_fams = [f for f in families if f in REACH_FAMILIES]
    if count_fams:
        by_daypart = any(f.startswith("daypart") for f in count_fams)
        table = _count_table(hist, keys, frame, by_daypart)
        cols = [c for f in count_fams for c in _family_columns(prefix, f, frame)]
        parts.append(table.selectExpr(*[f"`{key}`" for key in keys], *cols))
    if reach_fams:
        if "user_id" in keys:
            raise ValueError("distinct-user families need a grain other than the user")
        table = _reach_table(hist, keys, frame)
        cols = [c for f in reach_fams for c in _family_columns(prefix, f, frame)]
        parts.append(table.selectExpr(*[f"`{key}`" for key in keys], *cols))
    result = parts[0]
    for part in parts[1:]:
        result = result.join(part, keys, "inner")
    return result


GRAIN_KEYS = {"item": ["item_id"], "brand": ["brand"], "category": ["category"], "user": ["user_id"]}


def action_counts(actions: DataFrame, frame: Frame, grain: str = "item") -> DataFrame:
    return activity_features(actions, GRAIN_KEYS[grain], frame, grain, ["counts"])


def action_shares(actions: DataFrame, frame: Frame, grain: str = "item") -> DataFrame:
    return activity_features(actions, GRAIN_KEYS[grain], frame, grain, ["shares"])


def conversion_rates(actions: DataFrame, frame: Frame, grain: str = "item") -> DataFrame:
    return activity_features(actions, GRAIN_KEYS[grain], frame, grain, ["conversions"])


def daypart_counts(actions: DataFrame, frame: Frame, grain: str = "item") -> DataFrame:
    return activity_features(actions, GRAIN_KEYS[grain], frame, grain, ["daypart_counts"])


def daypart_shares(actions: DataFrame, frame: Frame, grain: str = "item") -> DataFrame:
    return activity_features(actions, GRAIN_KEYS[grain], frame, grain, ["daypart_shares"])


def user_reach(actions: DataFrame, frame: Frame, grain: str = "item") -> DataFrame:
    return activity_features(actions, GRAIN_KEYS[grain], frame, grain, ["reach"])


def reach_shares(actions: DataFrame, frame: Frame, grain: str = "item") -> DataFrame:
    return activity_features(actions, GRAIN_KEYS[grain], frame, grain, ["reach_shares"])


def reach_conversion(actions: DataFrame, frame: Frame, grain: str = "item") -> DataFrame:
    return activity_features(actions, GRAIN_KEYS[grain], frame, grain, ["reach_conversion"])


def entity_features(actions: DataFrame, frame: Frame, grain: str = "item") -> DataFrame:
    """All eight families for an item, brand or category grain."""
    return activity_features(actions, GRAIN_KEYS[grain], frame, grain, FAMILIES)


PAIR_FAMILIES = ("counts", "shares", "conversions", "daypart_counts", "daypart_shares")


def pair_features(
    actions: DataFrame, cohort: DataFrame, frame: Frame, families: Sequence[str] = PAIR_FAMILIES, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Count families per (user, item) for users of ``cohort`` (a frame with ``user_id``).

    The cohort restriction is a left-semi join, so a user with many cohort rows
    does not multiply events; items of every category are kept.  With
    ``by=("user_id", "item_id")`` only the pairs of the cohort are built.
    """
    events = restrict_to_cohort(actions, cohort, list(by))
    return activity_features(events, ["user_id", "item_id"], frame, "pair", families)


def ratio_to_max(features: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each column over its maximum across all rows, plus the maxima themselves.

    The maxima are one global aggregate read as a scalar subquery, so the
    operator costs one extra aggregation pass and no shuffle of the table.
    """
    maxima = single_row(features.agg(*[F.max(F.col(c)).cast("double").alias(f"{c}_max") for c in columns]))
    return features.select(
        *keys,
        *[ratio(c, maxima[f"{c}_max"]).alias(f"{c}_to_max") for c in columns],
        *[maxima[f"{c}_max"].alias(f"{c}_max") for c in columns],
    )
