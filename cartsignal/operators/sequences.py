"""Newest-first event sequences per user, their time gaps, one-hot encoding and pooled vectors.

Plan shape.  Spark limits each map partition's rows per window group before the
shuffle if ``n`` is at most ``GROUP_LIMIT``, so even a crawler-like user holding a
large share of all rows reaches the ranking task with at most ``n`` rows per task
before it, and the log is shuffled once.  Longer sequences take a two-stage top-n:
first per (user, salt) with the salt a hash of the row, then per user.  Sequences
are collected only after that cap, so no group is unbounded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cartsignal.functions.columns import seconds_between
from cartsignal.functions.frame import Frame
from cartsignal.operators.joins import single_row
from cartsignal.operators.timesplit import history

EVENT_ORDER = ("ts", "item_id", "action", "module_id", "category", "brand")
LAST_GAP = 9_999_999
SALTS = 32
GROUP_LIMIT = 1000  # Spark's default for spark.sql.optimizer.windowGroupLimitThreshold

STEP_TYPE = StructType(
    [
        StructField("item_id", LongType()),
        StructField("module_id", IntegerType()),
        StructField("action", IntegerType()),
        StructField("category", IntegerType()),
        StructField("brand", IntegerType()),
        StructField("a1", IntegerType()),
        StructField("a2", IntegerType()),
        StructField("a3", IntegerType()),
        StructField("seconds_to_next", LongType()),
        StructField("seconds_to_end", LongType()),
    ]
)


def _newest_first() -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in EVENT_ORDER]


def latest_events(events: DataFrame, n: int = 500, salts: int | None = None) -> DataFrame:
    """Each user's ``n`` newest events with ``rank`` 1 for the newest; fully equal rows rank in any order.

    ``salts`` splits each user's events for a first cut; by default only if ``n`` is too large for Spark to cut them before the shuffle.
    """
    salts = salts or (1 if n <= GROUP_LIMIT else SALTS)
    if salts > 1:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in events.columns]), F.lit(salts))
        first = Window.partitionBy("user_id", "_salt").orderBy(*_newest_first())
        events = events.withColumn("_salt", salt).withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n).drop("_r", "_salt")
    final = Window.partitionBy("user_id").orderBy(*_newest_first())
    return events.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= n)


def event_gaps(latest: DataFrame, end_ts: DataFrame) -> DataFrame:
    """Adds seconds to the user's next newer event (``LAST_GAP`` for rank 1) and to ``end_ts``.

    ``end_ts`` is a one-row frame with column ``end_ts``, read as a scalar
    subquery; the window over a user's ranks is bounded by ``n`` rows.
    """
    by_rank = Window.partitionBy("user_id").orderBy("rank")
    newer = F.lag("ts").over(by_rank)
    end = single_row(end_ts)["end_ts"]
    return latest.select(
        *latest.columns,
        F.when(newer.isNull(), F.lit(LAST_GAP).cast("long")).otherwise(seconds_between("ts", newer)).alias("seconds_to_next"),
        seconds_between("ts", end).alias("seconds_to_end"),
    )


def newest_timestamp(events: DataFrame) -> DataFrame:
    return events.agg(F.max("ts").alias("end_ts"))


def event_sequences(events: DataFrame, products: DataFrame, n: int = 500) -> DataFrame:
    """Per user: a fixed-length newest-first array of ``n`` steps (zero-padded) and the true length.

    A missing module becomes −1 and missing product attributes 0.
    """
    latest = latest_events(events, n)
    gaps = event_gaps(latest, newest_timestamp(events))
    attrs = products.select("item_id", "a1", "a2", "a3")
    rows = gaps.join(attrs, "item_id", "left")
    step = F.struct(
        F.col("item_id").cast("long").alias("item_id"),
        F.coalesce("module_id", F.lit(-1)).cast("int").alias("module_id"),
        F.col("action").cast("int").alias("action"),
        F.col("category").cast("int").alias("category"),
        F.col("brand").cast("int").alias("brand"),
        F.coalesce("a1", F.lit(0)).cast("int").alias("a1"),
        F.coalesce("a2", F.lit(0)).cast("int").alias("a2"),
        F.coalesce("a3", F.lit(0)).cast("int").alias("a3"),
        F.col("seconds_to_next").cast("long").alias("seconds_to_next"),
        F.col("seconds_to_end").cast("long").alias("seconds_to_end"),
    )
    zero = F.struct(
        *[F.lit(0).cast(f.dataType).alias(f.name) for f in STEP_TYPE.fields]
    )
    grouped = rows.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct(F.col("rank"), step.alias("s")))).alias("_steps"))
    real = F.col("_steps.s")
    return grouped.select(
        "user_id",
        F.size("_steps").cast("int").alias("seq_len"),
        F.concat(real, F.array_repeat(zero, F.lit(n) - F.size("_steps"))).alias("steps"),
    )


def history_sequences(actions: DataFrame, products: DataFrame, frame: Frame, n: int = 500) -> DataFrame:
    return event_sequences(history(actions, frame), products, n)


# One-hot layout of a step: blocks in this order, each ending with an "other" slot.
MODULE_SLOTS = 6  # module 0, then hundreds 0-99, 100-199, 200-299, 300-399, then other
ACTION_VALUES = (1, 2, 3, 4, 5, 6)
CATEGORY_VALUES = (4, 5, 6, 7, 8, 9)
A1_VALUES = (-1, 1, 2, 3)
A23_VALUES = (-1, 1, 2)


def _slots(values: pa.Array, known: Sequence[int]) -> np.ndarray:
    """0-based positions of ``values`` in ``known``, or the length of ``known`` for those that are not there."""
    return pc.index_in(values.cast("int64"), value_set=pa.array(known, "int64")).fill_null(len(known)).to_numpy()


def _module_slots(modules: pa.Array) -> np.ndarray:
    m = modules.fill_null(-1).to_numpy()
    return np.where(m == 0, 0, np.where((m >= 1) & (m < 100 * (MODULE_SLOTS - 2)), m // 100 + 1, MODULE_SLOTS - 1))


def _lists(values: pa.Array, width: int) -> pa.ListArray:
    """``values`` cut into lists of ``width``."""
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, width, dtype=np.int32), values)


def block_widths(items: int, brands: int) -> list[tuple[str, int]]:
    return [
        ("item", items + 1),
        ("module", MODULE_SLOTS),
        ("action", len(ACTION_VALUES) + 1),
        ("category", len(CATEGORY_VALUES) + 1),
        ("brand", brands + 1),
        ("a1", len(A1_VALUES) + 1),
        ("a2", len(A23_VALUES) + 1),
        ("a3", len(A23_VALUES) + 1),
    ]


def encode_sequences(sequences: DataFrame, item_vocab: DataFrame, brand_vocab: DataFrame) -> DataFrame:
    """Sparse one-hot steps: per real step the 8 active slot offsets and the two scaled gaps.

    Width of a dense step = item vocabulary + 1, 6 module, 7 action, 7 category,
    brand vocabulary + 1, 5 + 4 + 4 attribute slots, plus 2 gaps (each over
    ``LAST_GAP``).  Vocabularies are (value, index) frames of bounded size,
    broadcast as arrays; only the first ``seq_len`` steps are encoded.
    """
    items = single_row(item_vocab.agg(F.sort_array(F.collect_list(F.col("value").cast("long"))).alias("v")))["v"]
    brands = single_row(brand_vocab.agg(F.sort_array(F.collect_list(F.col("value").cast("long"))).alias("v")))["v"]
    real = F.slice("steps", 1, F.col("seq_len")).alias("steps")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(i, 256) for batch in batches for i in range(0, len(batch), 256)):
            vocabularies = [part.column(c)[0].as_py() for c in ("items", "brands")]
            blocks = block_widths(*map(len, vocabularies))
            known = dict(zip(("item", "brand"), vocabularies), action=ACTION_VALUES, category=CATEGORY_VALUES, a1=A1_VALUES, a2=A23_VALUES, a3=A23_VALUES)
            steps = part.column("steps").flatten()
            slots, width = [], 0
            for name, size in blocks:
                values = steps.field("item_id" if name == "item" else "module_id" if name == "module" else name)
                slots.append(width + (_module_slots(values) if name == "module" else _slots(values, known[name])))
                width += size
            gaps = [steps.field(c).cast("float64").to_numpy(zero_copy_only=False) / LAST_GAP for c in ("seconds_to_next", "seconds_to_end")]
            indices = _lists(pa.array(np.column_stack(slots).ravel(), "int32"), len(slots))
            gaps = _lists(pa.array(np.column_stack(gaps).ravel(), from_pandas=True), len(gaps))
            ends = np.append(0, np.cumsum(part.column("seq_len").to_numpy())).astype(np.int32)
            encoded = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([indices, gaps], ["indices", "gaps"]))
            widths = pa.array(np.full(len(part), width + 2), "int32")
            yield pa.RecordBatch.from_arrays(
                [part.column("user_id"), part.column("seq_len"), widths, encoded], ["user_id", "seq_len", "step_width", "steps"]
            )

    rows = sequences.select("user_id", "seq_len", real, items.alias("items"), brands.alias("brands"))
    return rows.mapInArrow(encode, "user_id long, seq_len int, step_width int, steps array<struct<indices: array<int>, gaps: array<double>>>")


def pooled_features(encoded: DataFrame, decay: float = 0.9) -> DataFrame:
    """Per user a dense array: the newest step, then the recency-weighted mean of all steps.

    Step ``k`` (0 = newest) has weight ``decay^k``.  All steps of a user are in one row, so nothing is shuffled: each task adds up
    the slots of some users at a time.
    """

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(i, 256) for batch in batches for i in range(0, len(batch), 256)):
            users, lengths, width = len(part), part.column("seq_len").to_numpy(), part.column("step_width")[0].as_py()
            first = np.cumsum(lengths) - lengths
            owner = np.repeat(np.arange(users), lengths)
            weight = decay ** (np.arange(len(owner)) - first[owner])
            steps = part.column("steps").flatten()
            slots, gaps = (steps.field(c).flatten().to_numpy(zero_copy_only=False).reshape(len(owner), -1) for c in ("indices", "gaps"))
            last = width - gaps.shape[1]
            pooled = np.zeros((users, 2, width))
            for slot in slots.T:
                pooled[:, 0] += np.eye(width)[slot[first]]
                pooled[:, 1] += np.bincount(owner * width + slot, weight, users * width).reshape(users, width)
            for i, gap in enumerate(gaps.T, last):
                pooled[:, 0, i] += gap[first]
                pooled[:, 1, i] += np.bincount(owner, weight * gap, users)
            pooled[:, 1] /= np.bincount(owner, weight, users)[:, None]
            ends = np.arange(0, (users + 1) * 2 * width, 2 * width, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([part.column("user_id"), pa.ListArray.from_arrays(ends, pooled.ravel())], ["user_id", "pooled"])

    rows = encoded.where("user_id IS NOT NULL AND seq_len > 0").select("user_id", "seq_len", "step_width", "steps")
    return rows.mapInArrow(pool, "user_id long, pooled array<double>")
