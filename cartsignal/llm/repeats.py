"""Finding every window of a fixed length that occurs more than once in a corpus, without listing all windows.

A window of ``length`` units (words or bytes) is represented by one *anchor*: of all half-length strings inside it,
the one with the smallest hash. Equal windows have equal anchors at equal offsets, and neighbouring windows mostly
share theirs, so a corpus has few anchors: each stands for a *run* of neighbouring windows.

1. Anchors are grouped by their string. A string found once ends all windows of its run there.
2. The windows of a run together form one longer string, its *span*. Equal spans settle whole runs at once.
3. Runs with equal anchors but different spans lie at the edge of a repeated passage. Only their windows are
   compared one by one, at the full length.

Each step groups by hashes with partial sums or joins on them, so no group is gathered in one task, however many
copies a passage has. Documents are told apart by ``key`` (their order) and ``version`` (a 64-bit hash of their text,
for tables in which many rows have one key or none). Rows equal in both share one set of runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.text import Spans, groups, slices, texts, window_minima
from cartsignal.session import fresh_dir

#: Turns the bytes and offsets of some texts into hashes of unit strings, and the first unit of each text.
Units = Callable[[np.ndarray, np.ndarray], tuple[Spans, np.ndarray]]

DOCUMENT = ["key", "version"]
_PLACE = np.uint64((1 << 32) - 1)


def keyed(docs: DataFrame, doc_id: str, text: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """``key``, ``version`` and ``text`` of each row, and columns to ``carry``.

    A null id sorts after all others, a null text is empty.
    """
    return docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1)).alias("key"),
        F.xxhash64(F.col(text)).alias("version"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        *carry,
    )


def _runs(spans: Spans, first: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Document, first window, number of windows, anchor string and span of each run."""
    half = length // 2
    n = int(first[-1])
    ends = np.repeat(first[1:], np.diff(first))
    starts = np.flatnonzero(np.arange(n) + length <= ends)
    if not len(starts):
        return tuple(np.zeros(0, dtype=x) for x in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    strings = spans.hash_all(half)
    keys = (strings & ~_PLACE) | np.arange(len(strings), dtype=np.uint64)
    anchors = (window_minima(keys, length - half + 1)[starts] & _PLACE).astype(np.int64)
    begin = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    count = np.diff(np.append(begin, len(starts)))
    start, anchor = starts[begin], anchors[begin]
    span = spans.hash(start, start + count + length - 1) + (anchor - start).astype(np.uint64)
    return np.searchsorted(first, start, side="right") - 1, start, count, strings[anchor], span


def anchored_runs(docs: DataFrame, units: Units, length: int) -> DataFrame:
    """All runs of all documents, kept in a table in the shared folder."""
    names = ["key", "version", "start", "count", "anchor", "span"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = texts(batch.column("text"))
            keys, versions = (batch.column(k).to_numpy() for k in DOCUMENT)
            for a, b in groups(offsets):
                spans, first = units(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                doc, start, count, anchor, span = _runs(spans, first, length)
                columns = [
                    keys[a + doc], versions[a + doc], (start - first[doc]).astype(np.int32), count.astype(np.int32),
                    anchor.view(np.int64), span.view(np.int64),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    spark = docs.sparkSession
    path = fresh_dir(spark, "runs")
    docs.mapInArrow(find, "key long, version long, start int, count int, anchor long, span long").write.parquet(path)
    return spark.read.parquet(path)


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read from there."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def shared_runs(runs: DataFrame, found: DataFrame, of_span: list) -> DataFrame:
    """The ``runs`` whose anchor is in ``found``, with columns summed up for each span.

    ``differs`` tells whether an anchor has several spans. Sums are kept in tables before rows are joined to them: so
    Spark can split a join on an anchor or span that very many rows have.
    """
    runs = kept_table(runs.join(kept_table(found, "anchors"), "anchor"), "shared-runs")
    several = runs.groupBy("anchor").agg((F.min("span") != F.max("span")).alias("differs"))
    spans = runs.groupBy("anchor", "span").agg(*of_span).join(several, "anchor")
    return runs.join(kept_table(spans, "spans"), ["anchor", "span"])


def windows_of(docs: DataFrame, runs: DataFrame, units: Units, length: int, carry: str) -> DataFrame:
    """``key``, ``version``, ``start``, the flag ``carry`` and the hash ``window`` of each window in ``runs``."""
    names = [*DOCUMENT, "start", carry, "window"]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            data, offsets = texts(batch.column("text"))
            spans, first = units(data, offsets)
            runs = batch.column("runs")
            doc = np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy()))
            flat = runs.flatten()
            start, count, flag = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            doc, flag, within = np.repeat(doc, count), np.repeat(flag, count), np.repeat(start, count)
            ends = np.cumsum(count)
            within = within + np.arange(len(within)) - np.repeat(ends - count, count)
            at = first[doc] + within
            columns = [*(batch.column(k).to_numpy()[doc] for k in DOCUMENT), within.astype(np.int32), flag]
            columns.append(spans.hash(at, at + length).view(np.int64))
            for a in range(0, len(doc), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(x[a : a + 100_000]) for x in columns], names)

    listed = runs.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("start", "count", carry)).alias("runs"))
    joined = docs.join(listed, DOCUMENT)
    return joined.mapInArrow(spell, f"key long, version long, start int, {carry} boolean, window long")


def covered_units(runs: pa.ListArray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Of texts with ``sizes`` units end to end, which units lie in a window of the runs listed for each text."""
    first = np.concatenate([[0], np.cumsum(sizes)])
    listed = pc.fill_null(pc.list_value_length(runs), 0).to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(runs)), listed)
    flat = runs.flatten()
    start = flat.field(0).to_numpy(zero_copy_only=False) + first[doc]
    end = start + flat.field(1).to_numpy(zero_copy_only=False) + length - 1
    steps = np.bincount(start, minlength=first[-1] + 1) - np.bincount(end, minlength=first[-1] + 1)
    return np.cumsum(steps)[:-1] > 0


def with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``docs`` with the list of their ``runs`` (``start`` and ``count``), null where there are none."""
    return docs.join(runs.groupBy(*DOCUMENT).agg(F.collect_set(F.struct("start", "count")).alias("runs")), DOCUMENT, "left")
