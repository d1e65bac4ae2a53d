"""Removal of passages that an earlier document has already, found by anchors that stand for many word windows.

A passage counts from 50 words on. Each window of that length is represented by a string of half the length inside it;
only windows whose string is found in two documents are compared in full (see :mod:`cartsignal.llm.repeats`). The first document (by id) with a window
keeps it; every word covered by such a window in a later document goes. Windows are judged on the input.

Defined cases: a null or blank text has no words; repeated rows with one id are one document to this rule, so they
keep what only they share; a null id comes after all others; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.repeats import anchored_runs, covered_units, keyed, shared_runs, windows_of, with_runs
from cartsignal.llm.text import Spans, Words, groups, texts


def word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[Spans, np.ndarray]:
    words = Words(data, offsets)
    return Spans(words.hashes(data)), words.first


def _later_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs of windows that an earlier document has as well."""
    runs = anchored_runs(docs, word_units, length)
    found = runs.groupBy("anchor").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    runs = shared_runs(runs, found.where("first < last").drop("last"), [F.min("key").alias("owner")])
    whole = runs.where("key > owner").select("key", "version", "start", "count")
    edges = runs.where("key = owner AND differs").withColumn("later", F.expr("key > first"))
    windows = windows_of(docs, edges, word_units, length, "later")
    owners = windows.groupBy("window").agg(F.min("key").alias("owner"))
    single = windows.where("later").join(owners, "window").where("key > owner")
    return whole.union(single.select("key", "version", "start", F.lit(1).alias("count")))


def _cut(column: pa.Array, runs: pa.Array, length: int) -> pa.Array:
    """The texts without the words in ``runs``, with the numbers of words before and of those that went."""
    data, offsets = texts(column)
    words = Words(data, offsets)
    sizes = np.diff(words.first)
    gone = covered_units(runs, sizes, length)
    ends = np.minimum(np.append(words.starts[1:], len(data)), np.repeat(offsets[1:], sizes))
    steps = np.bincount(words.starts[gone], minlength=len(data) + 1) - np.bincount(ends[gone], minlength=len(data) + 1)
    kept = np.cumsum(steps[:-1]) == 0
    left = np.concatenate([[0], np.cumsum(kept)])[offsets].astype(np.int32)
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
    text = pa.StringArray.from_buffers(len(column), pa.py_buffer(left), pa.py_buffer(data[kept]))
    return pa.StructArray.from_arrays([text, pa.array(sizes), pa.array(removed)], ["text", "n_words", "n_removed"])


def without_shared_passages(
    docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()
) -> DataFrame:
    """``doc_id``, the ``text`` left, ``n_words`` of the input and ``n_removed`` of each document, and columns to ``carry``.

    A removed word goes with the white space after it, so the rest keeps its lines.
    """
    rows = keyed(docs, doc_id, text)

    @F.arrow_udf("struct<text: string, n_words: long, n_removed: long>")
    def cut(column: pa.Array, runs: pa.Array) -> pa.Array:
        sizes = pc.binary_length(column).to_numpy(zero_copy_only=False)
        parts = groups(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))
        done = [_cut(column.slice(a, b - a), runs.slice(a, b - a), length) for a, b in parts]
        return pa.concat_arrays(done) if done else _cut(column, runs, length)

    marked = with_runs(keyed(docs, doc_id, text, carry), _later_runs(rows, length))
    # a filter on the result would otherwise have Spark cut every text twice
    left = marked.withColumn("left", cut.asNondeterministic()("text", "runs"))
    return left.select(F.nullif("key", F.lit((1 << 63) - 1)).alias("doc_id"), "left.*", *carry)
