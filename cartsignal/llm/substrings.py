"""Removal of long byte strings that occur more than once, found by anchors that stand for many positions.

Each string of the threshold's length is represented by a string of half the length inside it. If that is unique, so are
all strings it stands for; the others are compared in full. Anchors are about one in a hundred positions (see
:mod:`cartsignal.llm.repeats`).

Every byte covered by a string of ``length`` bytes that also starts anywhere else goes, in all its places. Strings
never cross documents, and are judged on the input.

Defined cases: a null text is empty; repeated rows are copies of each other, so long texts in them vanish; the rest
of a text may begin or end inside a character, so it is returned as bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.repeats import anchored_runs, covered_units, keyed, shared_runs, windows_of, with_runs
from cartsignal.llm.text import BYTE_VALUES, Spans, slices, texts


def byte_units(data: np.ndarray, offsets: np.ndarray) -> tuple[Spans, np.ndarray]:
    return Spans(BYTE_VALUES[data]), offsets


def _repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs of windows that start anywhere else as well."""
    runs = anchored_runs(docs, byte_units, length)
    found = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    place = F.struct("key", "version", "start")
    runs = shared_runs(runs, found, [F.count("*").alias("n"), F.min(place).alias("chosen")])
    whole = runs.where("n > 1").select("key", "version", "start", "count")
    edges = runs.where("differs AND chosen = struct(key, version, start)").withColumn("single", F.expr("n = 1"))
    windows = windows_of(docs, edges, byte_units, length, "single")
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    single = windows.where("single").join(again, "window")
    return whole.union(single.select("key", "version", "start", F.lit(1).alias("count")))


def without_repeated_strings(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the bytes ``kept``, and ``n_bytes``, ``n_removed`` and ``n_spans`` (removed stretches)."""
    docs = keyed(docs, doc_id, text)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            data, offsets = texts(batch.column("text"))
            sizes = np.diff(offsets)
            gone = covered_units(batch.column("runs"), sizes, length)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = offsets[:-1][sizes > 0]
            begins[inner] = gone[inner]
            removed, stretches = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, begins))
            left = (offsets - removed).astype(np.int32)
            kept = pa.BinaryArray.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
            key = batch.column("key").to_numpy()
            columns = [pa.array(key, mask=key == (1 << 63) - 1), kept, *(pa.array(x) for x in (sizes, np.diff(removed), np.diff(stretches)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    marked = with_runs(docs, _repeated_runs(docs, length))
    return marked.mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
