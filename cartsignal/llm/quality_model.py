"""A quality score for documents, learnt from labelled ones.

1. Each text becomes a few statistics: its length, the shares of kinds of characters, and how much it repeats itself.
2. Random Fourier features of the statistics approximate a Gaussian kernel, so a linear model of them is a smooth one of
   the statistics.
3. Labelled rows are summed up to normal equations, one set for each fold, of a size that does not depend on the number of
   rows. Ridge regression solves them. The penalty is that with the least error on folds that were left out.
4. Isotonic regression turns scores into probabilities. It learns from scores of left-out folds, counted in 1,000 bins.

All labelled rows are used, and every text is read once and whole.

Defined cases: a null or blank text has the statistics of an empty one and gets a score like others; a label that is null or
whose document is missing is ignored; without any label every score is 0.5; repeated rows get equal scores; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.repeats import kept_table
from cartsignal.llm.text import BYTE_VALUES, Spans, Words, groups, slices, texts

#: Random features of the kernel.
FEATURES = 300
#: The kernel's width, in standard deviations of a statistic.
WIDTH = 6.0
FOLDS = 4
PENALTIES = 10.0 ** np.arange(-3, 4)
BINS = 1000

#: Kinds of bytes whose shares are statistics; all others are another kind.
KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    bytes(range(128, 256)),
    b" \t\v\f\r",
    b"\n",
    b".,;:?'\"()-",
    b"!",
    b"#*$%&|<>{}[]\\/=_~^@+`",
)
_KIND = np.full(256, len(KINDS))
for _i, _bytes in enumerate(KINDS):
    _KIND[list(_bytes)] = _i


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n, size = len(offsets) - 1, np.diff(offsets)
    doc = np.repeat(np.arange(n), size)
    kinds = np.bincount(doc * (len(KINDS) + 1) + _KIND[data], minlength=n * (len(KINDS) + 1)).reshape(n, -1)
    words = Words(data, offsets)
    n_words = np.diff(words.first)
    owner = np.repeat(np.arange(n), n_words)
    spans = Spans(BYTE_VALUES[data])
    hashes = spans.hash(words.starts, words.ends)
    own = hashes + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    distinct = np.bincount(owner[np.unique(own, return_index=True)[1]], minlength=n)
    again = np.bincount(owner[1:][own[1:] == own[:-1]], minlength=n)

    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    line_doc = np.searchsorted(offsets, starts, side="right") - 1
    lines = np.bincount(line_doc, minlength=n)
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[line_doc + 1])
    keys = spans.hash(starts, ends) + line_doc.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    first = np.unique(keys, return_index=True)[1]
    same = size - np.bincount(line_doc[first], (ends - starts)[first], minlength=n)

    of_text, of_words = np.maximum(size, 1), np.maximum(n_words, 1)
    columns = [np.log1p(size), np.log1p(n_words), np.log1p(size / of_words), np.log1p(size / np.maximum(lines, 1))]
    columns += [distinct / of_words, again / of_words, same / of_text]
    return np.column_stack([*columns, kinds / of_text[:, None]])


def statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics for each text."""
    data, offsets = texts(column)
    parts = [_statistics(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in groups(offsets)]
    return np.concatenate([np.zeros((0, WIDE)), *parts])


#: Statistics of a text: its kinds of characters, the other kind, four lengths and three measures of repetition.
WIDE = len(KINDS) + 8


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``statistics`` in place of the text."""

    @F.arrow_udf("array<double>")
    def measured(column: pa.Array) -> pa.Array:
        ends = np.arange(len(column) + 1, dtype=np.int32) * WIDE
        return pa.ListArray.from_arrays(ends, pa.array(statistics(column).ravel()))

    return docs.withColumn("statistics", measured(text)).drop(text)


@dataclass
class QualityModel:
    """Scales of the statistics, the weights of their random features, and the steps from scores to probabilities."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        return np.interp(features(rows, self.mean, self.scale) @ self.weights, self.scores, self.chances)


def features(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """One and the random Fourier features of each row of statistics."""
    rng = np.random.default_rng(5)
    turn = rng.normal(size=(rows.shape[1], FEATURES)) / WIDTH
    waves = np.cos(np.clip((rows - mean) / scale, -8, 8) @ turn + rng.uniform(0, 2 * np.pi, FEATURES))
    return np.column_stack([np.ones(len(rows)), waves * np.sqrt(2 / FEATURES)])


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), WIDE)


def _normal_equations(labelled: DataFrame, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """For each fold the products of all features and the label with each other, summed up over the rows."""
    width = FEATURES + 2

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, width, width))
        for batch in batches:
            if len(batch):
                fold = batch.column("fold").to_numpy()
                rows = np.column_stack([features(_rows(batch.column("statistics")), mean, scale), batch.column("label").to_numpy()])
                for k in range(FOLDS):
                    total[k] += rows[fold == k].T @ rows[fold == k]
        lines = [x.tobytes() for x in total.reshape(-1, width)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(lines))), pa.array(lines, pa.binary())], ["line", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x) for x in table.column("sums").to_pylist()], axis=0)
        return pa.table({"line": table.column("line")[:1], "sums": pa.array([total.tobytes()], pa.binary())})

    schema = "line long, sums binary"
    lines = labelled.mapInArrow(products, schema).groupBy("line").applyInArrow(add, schema).orderBy("line").collect()
    return np.array([np.frombuffer(x["sums"]) for x in lines]).reshape(-1, width, width)


def _solve(sums: np.ndarray, penalty: float) -> np.ndarray:
    ridge = penalty * np.eye(len(sums) - 1)
    ridge[0, 0] = 1e-9  # the constant is free
    return np.linalg.solve(sums[:-1, :-1] + ridge, sums[:-1, -1])


def rising_means(total: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Means that never fall from one bin to the next and are closest to those of the bins (isotonic regression)."""
    blocks: list[list[float]] = []
    for s, n in zip(total.tolist(), count.tolist(), strict=True):
        blocks.append([s, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.repeat([s / n for s, n, _ in blocks], [k for *_, k in blocks])


def fit(labelled: DataFrame) -> QualityModel | None:
    """A model from ``statistics`` and ``label`` (0 or 1) of some documents; none without rows."""
    labelled = labelled.where("label IS NOT NULL AND statistics IS NOT NULL")
    labelled = labelled.select(
        "statistics", F.col("label").cast("double").alias("label"), F.pmod(F.xxhash64("statistics"), F.lit(FOLDS)).alias("fold")
    )
    labelled = kept_table(labelled, "labelled")
    value = [F.get("statistics", F.lit(i)) for i in range(WIDE)]
    moments = labelled.agg(*map(F.avg, value), *map(F.stddev_pop, value)).first()
    if moments[0] is None:
        return None
    mean, scale = np.array(moments, dtype=float).reshape(2, -1)
    scale = np.where(scale > 1e-12, scale, 1.0)

    sums = _normal_equations(labelled, mean, scale)
    others = sums.sum(axis=0) - sums
    error = lambda w, own: np.append(-w, 1.0) @ own @ np.append(-w, 1.0)
    tried = [[_solve(rest, penalty) for rest in others] for penalty in PENALTIES]
    best = int(np.argmin([sum(map(error, ws, sums)) for ws in tried]))
    left_out = np.array(tried[best])

    @F.arrow_udf("int")
    def score_bin(rows: pa.Array, fold: pa.Array) -> pa.Array:
        scores = np.einsum("ij,ij->i", features(_rows(rows), mean, scale), left_out[fold.to_numpy()])
        return pa.array(np.clip((scores + 0.5) * BINS / 2, 0, BINS - 1).astype(np.int32))

    bins = labelled.groupBy(score_bin("statistics", "fold").alias("bin")).agg(F.sum("label").alias("s"), F.count("*").alias("n"))
    number, total, count = np.array(bins.orderBy("bin").collect(), dtype=float).T
    return QualityModel(mean, scale, _solve(sums.sum(axis=0), PENALTIES[best]), (number + 0.5) * 2 / BINS - 0.5, rising_means(total, count))


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 in place of their ``statistics``."""

    @F.arrow_udf("double")
    def chance(rows: pa.Array) -> pa.Array:
        return pa.array(model.chance(_rows(rows)))

    return docs.withColumn("score", chance("statistics") if model else F.lit(0.5)).drop("statistics")


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """``doc_id`` and ``score`` of each document, learnt from the ``labels`` of some (``doc_id`` and ``label``)."""
    measured = kept_table(with_statistics(docs.select("doc_id", "text")), "statistics")
    known = labels.select("doc_id", F.col(label).alias("label"))
    return score(measured, fit(measured.join(known, "doc_id")))
