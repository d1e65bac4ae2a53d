"""How the sources of a corpus differ in their choice of words.

1. The words in enough documents of a language are its vocabulary. It is sorted and cut into blocks of bounded size, each
   stored as a minimal acyclic transducer (:mod:`cartsignal.llm.vocabulary`), which gives a word its place in the order.
2. The texts are read again. Their words go through the transducer of their block, and each source's uses of each word
   are counted by the word's place.
3. For each block the smoothed shares of all sources are compared, and the results added up over the blocks.

A share is ``p = 1 + floor(10^9 * (uses + 1) / (all uses + words))``, and the divergence of p from q in a word is
``floor((p - q)^2 / q)``. All arithmetic is in whole numbers and exact.

Words are added up within a task before they are shuffled, so a common word or a large source costs no more than others.
Memory holds one block of words with its counts by source; the language's sources are compared in pairs, as the result
has a row for each pair.

Defined cases: a null language, source or text is an empty one; repeated rows count each time; a source without any
word of the vocabulary is compared as well; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.llm.repeats import kept_table
from cartsignal.llm.text import SPACE, Words, groups, slices, texts
from cartsignal.llm.vocabulary import Transducer, spans_of

#: Words in a block. Blocks are the unit of memory, and the driver keeps the first word of each.
BLOCK_WORDS = 1 << 14
#: Shares are compared for about so many words and sources at a time.
CELLS = 1 << 18

#: Words are runs of letters A to Z and of all characters beyond ASCII.
_GAP = np.ones_like(SPACE)
_GAP[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _codes(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """A number for each different row of some columns."""
    return pd.DataFrame({k: batch.column(k).to_pandas() for k in names}).groupby(names, sort=False).ngroup().to_numpy()


def tally(docs: DataFrame, by: list[str], once: bool) -> DataFrame:
    """``by``, ``word`` and ``n``: uses of each word, or with ``once`` the documents that have it; not added up fully."""
    names = [*by, "word", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = texts(batch.column("text"))
            data = _LOWER[data]
            hashes, starts, ends, docs = [], [], [], []
            for a, b in groups(offsets):
                part = data[offsets[a] : offsets[b]]
                words = Words(part, offsets[a : b + 1] - offsets[a], _GAP)
                hashes.append(words.hashes(part))
                starts.append(words.starts + offsets[a])
                ends.append(words.ends + offsets[a])
                docs.append(np.repeat(np.arange(a, b), np.diff(words.first)))
            if not hashes:
                continue
            hashes, starts, ends, docs = (np.concatenate(x) for x in (hashes, starts, ends, docs))
            if once:
                used = np.unique(hashes + docs.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), return_index=True)[1]
                hashes, starts, ends, docs = hashes[used], starts[used], ends[used], docs[used]
            owner = _codes(batch, by)[docs]
            which, found = pd.factorize(hashes + owner.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
            first = np.empty(len(found), dtype=np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            spelled, at = spans_of(data, starts[first], ends[first])
            word = pa.StringArray.from_buffers(len(found), pa.py_buffer(at.astype(np.int32)), pa.py_buffer(spelled))
            own = [batch.column(k).take(pa.array(docs[first])) for k in by]
            yield pa.RecordBatch.from_arrays([*own, word, pa.array(np.bincount(which, minlength=len(found)))], names)

    return docs.select(*by, "text").mapInArrow(count, ", ".join(f"{k} string" for k in by) + ", word string, n long")


def _in_blocks(words: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``part``: each language's words in their order, cut after every ``BLOCK_WORDS``.

    The words are sorted over all tasks. How many come before a task's follows from the counts of the tasks before it.
    """
    ordered = words.select("lang", "word").repartitionByRange("lang", "word").sortWithinPartitions("lang", "word")
    ordered = kept_table(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered-words")
    ordered = ordered.withColumn("task", F.shiftright("row", 33))
    tasks = ordered.groupBy("lang", "task").agg(F.count("*").alias("n"), F.min("row").alias("start"))
    before = F.sum("n").over(Window.partitionBy("lang").orderBy("task")) - F.col("n")
    tasks = tasks.select("lang", "task", (before - F.col("start")).alias("shift"))
    part = F.floor((F.col("row") + F.col("shift")) / BLOCK_WORDS)
    return ordered.join(tasks, ["lang", "task"]).select("lang", "word", part.alias("part"))


def build_vocabulary(words: DataFrame) -> DataFrame:
    """Transducers of the different words of each ``lang``: one row for each block of up to ``BLOCK_WORDS`` neighbours."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("word")
        data, offsets = texts(table.column("word"))
        row = {"lang": table.column("lang")[0].as_py(), "first": table.column("word")[0].as_py(), "words": len(table)}
        return pa.Table.from_pylist([row | Transducer.of(data, offsets).to_row()], schema)

    binary = [(k, pa.binary()) for k in ("arcs", "targets", "outputs", "final")]
    schema = pa.schema([("lang", pa.string()), ("first", pa.string()), ("words", pa.int64()), ("root", pa.int32()), *binary])
    blocks = _in_blocks(words).groupBy("lang", "part")
    return blocks.applyInArrow(build, f"lang string, first string, words long, {Transducer.COLUMNS}")


def _routed(words: DataFrame, starts: dict[str, tuple[list[str], list[int]]]) -> DataFrame:
    """``words`` with the ``block`` that would hold each, as far as there is one."""

    @F.arrow_udf("long")
    def block(lang: pa.Array, word: pa.Array) -> pa.Array:
        out = []
        for own, text in zip(lang.to_pylist(), word.to_pylist(), strict=True):
            firsts, numbers = starts.get(own, ((), ()))
            at = bisect_right(firsts, text.encode())
            out.append(numbers[at - 1] if at else None)
        return pa.array(out, pa.int64())

    starts = {k: ([x.encode() for x in firsts], numbers) for k, (firsts, numbers) in starts.items()}
    # else the filter would be applied before words are added up, to many more rows
    return words.withColumn("block", block.asNondeterministic()("lang", "word")).where("block IS NOT NULL")


def _recount(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``block``, ``source``, ``ordinal`` and ``n`` of the words that the transducer of their block accepts."""

    def look_up(found: pa.Table, transducers: pa.Table) -> pa.Table:
        column = found.column("word").combine_chunks()
        ordinals = Transducer.from_row(transducers.to_pylist()[0]).ordinals(*texts(column))
        known = ordinals >= 0
        return found.select(["block", "source", "n"]).append_column("ordinal", pa.array(ordinals)).filter(pa.array(known))

    both = words.groupBy("block").cogroup(vocabulary.groupBy("block"))
    return both.applyInArrow(look_up, "block long, source string, n long, ordinal long")


def _shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * counts / total)``, in two steps so that no product exceeds 64 bits."""
    whole, rest = np.divmod(counts * 32_000, total)
    return 1 + whole * 31_250 + rest * 31_250 // total


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compared(cells: DataFrame, top: int) -> DataFrame:
    """Divergences of each pair of sources within a block, and the ``top`` words by which each differs from its language.

    A row without ``ordinal`` tells all uses that a source makes of the vocabulary, and the vocabulary's size.
    """

    def compare(table: pa.Table) -> pa.Table:
        frame = table.to_pandas()
        named = frame["ordinal"].isna()
        sources = frame[named].sort_values("source")
        cells, names = frame[~named], sources["source"].to_numpy()
        n, words = len(names), int(sources["words"].iloc[0])
        total = sources["n"].to_numpy(dtype=np.int64)
        size = int(cells["ordinal"].max()) + 1 if len(cells) else 0
        row, ordinal = np.searchsorted(names, cells["source"]), cells["ordinal"].to_numpy(dtype=np.int64)
        order = np.argsort(ordinal, kind="stable")
        row, ordinal, uses = row[order], ordinal[order], cells["n"].to_numpy(dtype=np.int64)[order]
        sums = np.zeros((n, n), dtype=np.int64)
        best = [[] for _ in names]
        width = max(1, CELLS // n)
        for start in range(0, size, width):
            a, b = np.searchsorted(ordinal, [start, start + width])
            counts = np.zeros((n, min(width, size - start)), dtype=np.int64)
            counts[row[a:b], ordinal[a:b] - start] = uses[a:b]
            p = _shares(counts + 1, (total + words)[:, None])
            all_uses = _shares(counts.sum(axis=0) + 1, total.sum() + words)
            for i in range(n):
                sums[i] += _divergence(p[i], p).sum(axis=1)
                more = np.flatnonzero((counts[i] > 0) & (p[i] > all_uses))
                value = _divergence(p[i][more], all_uses[more])
                first = np.lexsort((more, -value))[:top]
                best[i].append((more[first] + start, value[first]))
        other = ~np.eye(n, dtype=bool)
        one, two = np.nonzero(other)
        parts = [pd.DataFrame({"source": names[one], "other": names[two], "ordinal": None, "value": sums[other]})]
        parts += [pd.DataFrame({"source": names[i], "other": None, "ordinal": o, "value": v}) for i in range(n) for o, v in best[i]]
        out = pd.concat([x for x in parts if len(x)] or parts[:1])
        columns = {k: table.column(k)[0].as_py() for k in ("lang", "block")}
        return pa.Table.from_pandas(out.assign(**columns)[schema.names], schema, preserve_index=False)

    schema = pa.schema(
        [("lang", pa.string()), ("block", pa.int64()), ("source", pa.string()), ("other", pa.string()), ("ordinal", pa.int64()), ("value", pa.int64())]
    )
    return cells.groupBy("lang", "block").applyInArrow(
        compare, "lang string, block long, source string, other string, ordinal long, value long"
    )


def _spelled(places: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``places`` with the word at ``block`` and ``ordinal`` as ``item``."""

    def spell(found: pa.Table, transducers: pa.Table) -> pa.Table:
        if not len(found):
            return found.append_column("item", pa.array([], pa.string()))
        words = Transducer.from_row(transducers.to_pylist()[0]).words(found.column("ordinal").to_numpy())
        return found.append_column("item", pa.array([x.decode() for x in words], pa.string()))

    both = places.groupBy("block").cogroup(vocabulary.groupBy("block"))
    return both.applyInArrow(spell, "block long, lang string, source string, ordinal long, value long, rank int, item string")


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` has a row for each other source of the language (``item``) with the divergence from it. Part ``term``
    has the ``top`` words that the source uses more than its language does. Ranks go by falling value, then by item.
    """
    docs = docs.select(*(F.coalesce(F.col(k).cast("string"), F.lit("")).alias(k) for k in ("lang", "source", "text")))
    spread = tally(docs, ["lang"], once=True).groupBy("lang", "word").agg(F.sum("n").alias("docs"))
    kept = kept_table(spread.where(F.col("docs") >= min_docs).select("lang", "word"), "kept-words")
    vocabulary = kept_table(build_vocabulary(kept), "vocabulary")
    # one short row for each block of words
    blocks = vocabulary.select("lang", "first", "words").withColumn("block", F.row_number().over(Window.orderBy("lang", "first")).cast("long"))
    blocks = kept_table(blocks, "vocabulary-blocks")
    starts: dict[str, tuple[list[str], list[int]]] = {}
    for x in blocks.orderBy("block").collect():
        firsts, numbers = starts.setdefault(x["lang"], ([], []))
        firsts.append(x["first"])
        numbers.append(x["block"])
    vocabulary = vocabulary.join(blocks.select("lang", "first", "block"), ["lang", "first"]).drop("lang", "first", "words")

    uses = tally(docs, ["lang", "source"], once=False).groupBy("lang", "source", "word").agg(F.sum("n").alias("n"))
    counts = kept_table(_recount(_routed(uses, starts).drop("lang"), vocabulary), "word-uses")
    counts = counts.join(blocks.select("lang", "block"), "block")
    total = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = blocks.groupBy("lang").agg(F.sum("words").alias("words"))
    sources = docs.select("lang", "source").distinct().join(total, ["lang", "source"], "left").join(sizes, "lang", "left")
    sources = sources.join(blocks.select("lang", "block"), "lang", "left").fillna(0, ["n", "words", "block"])
    empty = F.lit(None).cast("long")
    cells = counts.select("lang", "block", "source", "ordinal", "n", empty.alias("words")).union(
        sources.select("lang", "block", "source", empty.alias("ordinal"), "n", "words")
    )
    found = kept_table(_compared(cells, top), "divergences")

    ranked = lambda *ties: F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), *ties))
    names = ["lang", "source", "part", "item", "value", "rank"]
    pairs = found.where("other IS NOT NULL").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    pairs = pairs.withColumn("part", F.lit("pair")).withColumn("rank", ranked("item")).select(names)
    words = found.where("ordinal IS NOT NULL").withColumn("rank", ranked("block", "ordinal")).where(F.col("rank") <= top)
    words = _spelled(words.select("block", "lang", "source", "ordinal", "value", "rank"), vocabulary)
    return pairs.union(words.withColumn("part", F.lit("term")).select(names))
