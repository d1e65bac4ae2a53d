"""Documents whose sets of word n-grams overlap, found with a token-group matrix.

1. Every text becomes its set of word n-grams. Equal sets are one entry from here on.
2. Sets that share a band of minimum hashes are brought into one cluster. The number of bands follows from the
   threshold: a pair at the threshold is missed with a probability below one in ten million.
3. Each cluster is split into groups of similar sets. Sets that share their first band go to one group, and a group with too
   many n-grams is split further by a hash, so a group's size stays near the limit however many copies a text has. A group is
   stored with the union of its n-grams, the matrix of groups and tokens.
4. A set is held against the union of a group first: no member can share more n-grams with it than the union does.
   Only groups that reach the threshold by this bound are opened, and their members compared exactly.

Groups report links that join sets not yet joined, never all pairs.

Defined cases: a text with fewer words than n has one n-gram, all its words; a null or blank text has none and is
linked with nothing; repeated rows are equal sets; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.components import components
from cartsignal.llm.repeats import DOCUMENT, kept_table, keyed
from cartsignal.llm.text import Spans, Words, groups, slices, texts

#: Minimum hashes in a band.
ROWS = 4
#: Chance to miss a pair at the threshold.
MISS = 1e-7
#: A group holds about so many n-grams.
GROUP_TOKENS = 100_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def ngram_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of each text, sorted, end to end; and where each text's begin."""
    data = _LOWER[data]
    words = Words(data, offsets)
    spans, first, n = Spans(words.hashes(data)), words.first, np.diff(words.first)
    starts = np.arange(first[-1])
    ends = np.repeat(first[1:], n)
    short = np.repeat(n < size, n)
    used = (starts + size <= ends) & ~short
    used[first[:-1][(n > 0) & (n < size)]] = True
    starts = starts[used]
    keys = spans.hash(starts, np.minimum(starts + size, ends[used]))
    first = np.searchsorted(starts, first)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        keys[a:b].sort()
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    new[first[:-1][first[:-1] < len(keys)]] = True
    return keys[new], np.concatenate([[0], np.cumsum(new)])[first]


def _sketches(docs: DataFrame, size: int, bands: int) -> DataFrame:
    """For each row the number of n-grams, a hash of the set, and its bands."""
    factors = np.random.default_rng(11).integers(1, 1 << 63, bands * ROWS, dtype=np.uint64) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = texts(batch.column("text"))
            counts, sets, keys = [], [], []
            for a, b in groups(offsets):
                tokens, first = ngram_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], size)
                n = np.diff(first)
                counts.append(n)
                full, starts = n > 0, first[:-1][n > 0]
                band = np.zeros((len(n), bands), dtype=np.uint64)
                whole = np.zeros(len(n), dtype=np.uint64)
                if len(starts):
                    whole[full] = np.add.reduceat(tokens * tokens + tokens, starts)
                    for i, factor in enumerate(factors):
                        least = np.minimum.reduceat(tokens * factor, starts)
                        band[full, i // ROWS] = (band[full, i // ROWS] + least) * np.uint64(0x9E3779B97F4A7C15)
                sets.append(whole)
                keys.append(band)
            band = np.concatenate(keys).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    batch.column("version"),
                    pa.array(np.concatenate(counts)),
                    pa.array(np.concatenate(sets).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, len(band) + 1, bands, dtype=np.int32), pa.array(band)),
                ],
                ["key", "version", "n", "set", "bands"],
            )

    return docs.mapInArrow(sketch, "key long, version long, n long, set long, bands array<long>")


def _tokens(docs: DataFrame, size: int) -> DataFrame:
    """The n-grams of each row as bytes."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            tokens, first = ngram_sets(*texts(batch.column("text")), size)
            ends = pa.py_buffer((8 * first).astype(np.int32))
            column = pa.BinaryArray.from_buffers(pa.binary(), len(batch), [None, ends, pa.py_buffer(tokens)])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in ("cluster", "group", "set")), column], ["cluster", "group", "set", "tokens"]
            )

    return docs.mapInArrow(spell, "cluster long, group long, set long, tokens binary")


class _Group:
    """Some sets with the union of their tokens."""

    def __init__(self, members: list[dict]) -> None:
        self.sets = np.array([x["set"] for x in members])
        self.tokens = [np.frombuffer(x["tokens"], dtype=np.uint64) for x in members]
        self.sizes = np.array([len(x) for x in self.tokens])
        flat = np.concatenate(self.tokens)
        order = np.argsort(flat, kind="stable")
        self.flat, self.owner = flat[order], np.repeat(np.arange(len(members)), self.sizes)[order]

    def links(self, other: _Group, percent: int) -> Iterator[tuple[int, int]]:
        """Links of the other group's sets to members, as far as they join what is still apart."""
        label = np.arange(len(self.sets))
        for one, tokens in zip(other.sets, other.tokens, strict=True):
            lo, hi = np.searchsorted(self.flat, tokens, "left"), np.searchsorted(self.flat, tokens, "right")
            if 100 * np.count_nonzero(hi > lo) < percent * len(tokens):
                continue  # the union shares too little
            n = hi - lo
            ends = np.cumsum(n)
            places = np.repeat(lo - (ends - n), n) + np.arange(ends[-1])
            shared = np.bincount(self.owner[places], minlength=len(label))
            linked = np.flatnonzero(100 * shared >= percent * (len(tokens) + self.sizes - shared))
            apart, first = np.unique(label[linked], return_index=True)
            for i in linked[first]:
                if self.sets[i] != one:
                    yield int(one), int(self.sets[i])
            if len(apart) > 1:
                label[np.isin(label, apart)] = apart[0]


def _links(rows: DataFrame, percent: int) -> DataFrame:
    """Links within ``members``, or between ``members`` and ``others`` where that column is given."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                group = _Group(row["members"])
                found = list(group.links(_Group(row["others"]) if "others" in row else group, percent))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], ["a", "b"])

    return rows.mapInArrow(compare, "a long, b long")


def _dealt(near: DataFrame) -> DataFrame:
    """``near`` with the ``group`` of each set within its cluster."""
    limit = lambda: F.ceil(F.sum("n") / GROUP_TOKENS)
    parts = near.groupBy("cluster").agg(limit().alias("parts"))
    near = near.join(parts, "cluster").withColumn("part", F.expr("pmod(bands[0], parts)"))
    splits = near.groupBy("cluster", "part").agg(limit().alias("splits"))
    return near.join(splits, ["cluster", "part"]).withColumn("group", F.expr("part + parts * pmod(xxhash64(set), splits)"))


def similar_documents(
    docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``version``, ``n_shingles``, ``component_id`` and ``chosen`` of each row.

    Two documents are linked when their sets share at least ``percent`` of their union. ``component_id`` is the
    smallest id that a document reaches over links, itself included; ``chosen`` is true for one document of those that
    reach each other. ``version`` is a hash of the text.
    """
    docs = keyed(docs, doc_id, text)
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS))
    sketches = kept_table(_sketches(docs, size, bands), "sketches")
    chosen = F.struct("key", "version", "n", "bands")
    sets = sketches.where("n > 0").groupBy("set").agg(F.min(chosen).alias("chosen")).select("set", "chosen.*")

    buckets = sets.select("set", F.posexplode("bands").alias("band", "value"))
    shared = buckets.groupBy("band", "value").agg(F.min("set").alias("hub"), F.max("set").alias("last")).where("hub < last")
    clusters = components(buckets.join(shared, ["band", "value"]).select("set", "hub"), "set", "hub")
    near = kept_table(
        clusters.withColumnRenamed("node", "set").withColumnRenamed("component", "cluster").join(sets, "set"), "near-sets"
    )
    near = _dealt(near).select(*DOCUMENT, "set", "cluster", "group")
    tokens = _tokens(docs.join(near, DOCUMENT), size)
    members = F.collect_list(F.struct("set", "tokens")).alias("members")
    grouped = kept_table(tokens.groupBy("cluster", "group").agg(members), "groups")

    other = grouped.select("cluster", F.col("group").alias("other"), F.col("members").alias("others"))
    pairs = grouped.join(other, "cluster").where("group < other")
    pairs = pairs.repartition("cluster", "group", "other").select("members", "others")  # a large cluster has many pairs
    links = _links(grouped.select("members"), percent).union(_links(pairs, percent))
    document = F.struct(*DOCUMENT)
    linked = components(links, "a", "b").join(sets.select(F.col("set").alias("node"), document.alias("own")), "node")
    smallest = linked.groupBy("component").agg(F.min("own").alias("least"))
    linked = linked.join(smallest, "component").select(F.col("node").alias("set"), "least")
    found = sets.select("set", document.alias("own")).join(linked, "set", "left")
    found = sketches.join(found.select("set", F.coalesce("least", "own").alias("least")), "set", "left")
    found = found.withColumn("least", F.coalesce("least", document))
    no_id = F.lit((1 << 63) - 1)
    return found.select(
        F.nullif("key", no_id).alias("doc_id"),
        "version",
        F.col("n").alias("n_shingles"),
        F.nullif("least.key", no_id).alias("component_id"),
        (F.col("least") == document).alias("chosen"),
    )
