"""Token ids of a corpus in a compact binary format, with document boundaries in near-minimal space.

A corpus is written as blocks in ascending order of ``doc_id``. A block holds the ids of some documents end to end
(16 bits each where the vocabulary allows it) and an Elias-Fano code of where each document ends: the low bits of the
boundaries packed side by side, the high bits in unary, and the places of every 64th set bit, from which any boundary
is found without reading the others. That takes about ``2 + log2(mean document length)`` bits for each document.
Blocks are rows of a Parquet table, so any storage that Spark reaches can hold them.

Defined cases: a null or empty text has only the end id; rows with one ``doc_id`` stand side by side, ordered by text;
rows with a null ``doc_id`` come first; an empty table gives an empty corpus. Other columns are not written.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartsignal.llm.text import slices
from cartsignal.llm.tokens import encoder

#: Texts of a block take about so many bytes.
BLOCK_BYTES = 4 << 20
SAMPLE = 64

_BLOCK = "task long, block long, doc_ids binary, width int, ids binary, n_ids long, low_bits int, low binary, high binary, samples binary"


class EliasFano:
    """A non-decreasing sequence of whole numbers, each found on its own."""

    def __init__(self, low_bits: int, low: bytes, high: bytes, samples: bytes) -> None:
        self.low_bits, self.low, self.high, self.samples = low_bits, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        high[ones] = 1
        pack = lambda x: np.packbits(x.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(low_bits, pack(bits), pack(high), ones[::SAMPLE].astype("<u4").tobytes())

    def select(self, wanted: np.ndarray) -> np.ndarray:
        """The values at the places ``wanted``."""
        samples = np.frombuffer(self.samples, dtype="<u4").astype(np.int64)
        high = np.frombuffer(self.high, dtype=np.uint8)
        low = np.frombuffer(self.low, dtype=np.uint8)
        out = np.empty(len(wanted), dtype=np.int64)
        sample = wanted // SAMPLE
        for s in np.unique(sample):
            at = np.flatnonzero(sample == s)
            first = samples[s]
            last = samples[s + 1] if s + 1 < len(samples) else 8 * len(high)
            part = np.unpackbits(high[first // 8 : last // 8 + 1], bitorder="little")[first % 8 :]
            out[at] = first + np.flatnonzero(part)[wanted[at] % SAMPLE]
        out -= wanted
        places = wanted[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (low[places // 8] >> (places % 8).astype(np.uint8)) & 1 if self.low_bits else np.zeros((len(wanted), 0))
        return (out << self.low_bits) + (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)


def write_corpus(
    docs: DataFrame, path: str, vocabulary: str | None = None, end: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text, put the id ``end`` after it, and write all blocks to the new folder ``path``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
            coder = encoder(vocabulary)
            ids, offsets = coder.encode(batch.column("text"), end)
            width = 2 if coder.tokenizer.get_vocab_size() <= 1 << 16 and end < 1 << 16 else 4
            ends = EliasFano.of(offsets[1:])
            keys = batch.column("doc_id")
            keys = np.where(keys.is_null(), np.iinfo(np.int64).min, keys.fill_null(0).to_numpy(zero_copy_only=False))
            row = {
                "task": task, "block": number, "doc_ids": keys.astype("<i8").tobytes(), "width": width,
                "ids": ids.astype(f"<u{width}").tobytes(), "n_ids": len(ids), "low_bits": ends.low_bits,
                "low": ends.low, "high": ends.high, "samples": ends.samples,
            }
            kinds = {"width": pa.int32(), "low_bits": pa.int32()}
            yield pa.RecordBatch.from_pydict({k: pa.array([v], type=kinds.get(k)) for k, v in row.items()})

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, _BLOCK).write.option("compression", "zstd").parquet(path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit ids.
    """
    corpus = spark.read.parquet(path)
    tasks = corpus.groupBy("task").agg(F.sum("n_ids").alias("total"))
    # one row for each task of the writing job, then the blocks of each task on their own
    before = F.coalesce(F.sum("total").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = Window.partitionBy("task").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = corpus.select("task", "block", F.coalesce(F.sum("n_ids").over(own), F.lit(0)).alias("own"))
    starts = starts.join(tasks.select("task", before.alias("before")), "task")
    corpus = corpus.join(starts.select("task", "block", F.expr("before + own").alias("first")), ["task", "block"])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.frombuffer(row["doc_ids"], dtype="<i8")
                ids = np.frombuffer(row["ids"], dtype=f"<u{row['width']}").astype("<u4")
                ends = EliasFano(row["low_bits"], row["low"], row["high"], row["samples"]).select(np.arange(len(keys)))
                offsets = np.concatenate([[0], ends])
                values = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(keys), [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, mask=keys == np.iinfo(np.int64).min),
                        pa.array(row["first"] + offsets[:-1]),
                        pa.array(np.diff(offsets)),
                        values.cast(pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return corpus.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
