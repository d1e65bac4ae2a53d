"""Packing of documents into training sequences of one length, with next to no padding.

Harmonic packing: a piece of ``n`` tokens belongs to class ``k = capacity // n``, and a sequence of class k holds
exactly k pieces of that class. Each task fills sequences on its own, so nothing is shuffled. A document is cut so
that its pieces nearly fill their class: whole sequences first, then the largest ``capacity // k`` that fits, until
the rest is short or fits its class well. What the tasks have left in unfinished sequences (at most one for each
class and task) is joined end to end and cut at the capacity, so only the last sequence of all may be short.

Defined cases: a null or empty text is one piece with only the end id; repeated rows are packed as often as they
occur; an empty table gives no sequences. Columns of the input other than the id and the text are not carried on.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.llm.text import slices
from cartsignal.llm.tokens import SLICE_BYTES, encoder
from cartsignal.session import fresh_dir

#: A piece stays whole if its class fills at least this share of a sequence with pieces like it.
WELL_FILLED = 0.98
#: Shorter pieces are not cut further; they are a small share of all tokens.
SHORT = 64

_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
    "task long, task_offset long"
)


def cut_lengths(n: int, capacity: int) -> list[int]:
    """The lengths of the pieces of a document of n tokens."""
    out = [capacity] * (n // capacity)
    n %= capacity
    while n:
        per = capacity // n
        piece = n if n <= SHORT or per * n >= WELL_FILLED * capacity else capacity // (per + 1)
        out.append(piece)
        n -= piece
    return out


class _Filler:
    """Fills the sequences of one task; a piece is given out when its sequence is full."""

    def __init__(self, task: int, capacity: int) -> None:
        self.task, self.capacity, self.full = task, capacity, 0
        self.open: dict[int, list[tuple]] = {}

    def add(self, piece: tuple) -> Iterator[tuple]:
        per = self.capacity // piece[2]
        waiting = self.open.setdefault(per, [])
        waiting.append(piece)
        if len(waiting) == per:
            offset = 0
            for x in waiting:
                yield (*x, (self.task << 32) + self.full, offset, self.task, None)
                offset += x[2]
            self.full += 1
            del self.open[per]

    def rest(self) -> Iterator[tuple]:
        offset = 0
        for per in sorted(self.open):
            for x in self.open[per]:
                yield (*x, None, None, self.task, offset)
                offset += x[2]


def _filled(docs: DataFrame, vocabulary: str, end: int, capacity: int) -> DataFrame:
    """Every piece of every document; those of unfinished sequences have no sequence yet."""
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 5
    names = [x.split()[0] for x in _SCHEMA.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filler = _Filler(TaskContext.get().partitionId(), capacity)
        to_batch = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(column, type=kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names
        )
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, offsets = encoder(vocabulary).encode(batch.column("text"), end)
            rows = []
            for doc, lo, hi in zip(batch.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                at = lo
                for n in cut_lengths(hi - lo, capacity):
                    rows.extend(filler.add((doc, at - lo, n, ids[at : at + n].astype("<u4").tobytes(), hi - lo)))
                    at += n
            if rows:
                yield to_batch(rows)
        if filler.open:
            yield to_batch(list(filler.rest()))

    return docs.mapInArrow(pack, _SCHEMA)


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    capacity: int = 2048,
    end: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """The pieces of all documents with their sequence, their place in it and their token ids.

    ``vocabulary`` is a file of the ``tokenizers`` library (by default the byte-level one in ``TOKENIZER_DIR``); the
    id ``end`` follows each document. ``ids`` holds little-endian unsigned 32-bit ids. The pieces are kept in a table
    in the shared folder, as texts are encoded once. Sequences joined from what tasks had left have negative ids.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spark = docs.sparkSession
    path = fresh_dir(spark, "packed")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    _filled(docs, vocabulary, end, capacity).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    left = pieces.where("sequence_id IS NULL")
    tasks = left.groupBy("task").agg(F.sum("length").alias("total"))
    # one row for each task of the packing job
    before = F.coalesce(F.sum("total").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = left.join(tasks.select("task", before.alias("before")), "task").withColumn("at", F.expr("before + task_offset"))
    left = left.withColumn("part", F.explode(F.expr(f"sequence(at div {capacity}, (at + length - 1) div {capacity})")))
    left = left.withColumn("skip", F.expr(f"greatest(0L, part * {capacity} - at)"))
    left = left.withColumn("size", F.expr(f"least(at + length, (part + 1) * {capacity}) - at - skip"))
    joined = left.select(
        "doc_id",
        F.expr("start + skip").alias("start"),
        F.col("size").alias("length"),
        F.expr("substring(ids, cast(4 * skip + 1 as int), cast(4 * size as int))").alias("ids"),
        "doc_tokens",
        F.expr("-1 - part").alias("sequence_id"),
        F.expr(f"at + skip - part * {capacity}").alias("offset"),
    )
    return pieces.where("sequence_id IS NOT NULL").select(*columns).unionByName(joined)
