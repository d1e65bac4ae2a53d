"""The tree of common beginnings of conversations that are put together from others.

A conversation is rebuilt as the head of a base conversation and its own turns after a cut. Rebuilt texts are never written
out: every stored turn has a fingerprint of the turns up to it, and fingerprints of sequences form a monoid, so that of
"this head, then those turns" follows from the fingerprints of both parts.

1. Each turn is stored as a reference (the SHA-256 of role and text), its size, and the fingerprint of its beginning.
2. Each beginning of a rebuilt conversation is a row of a few numbers. Rows with equal length and fingerprint are a node.
3. Every node is verified: its beginnings must end with one and the same stored turn. As this holds at every depth, equal
   fingerprints then mean equal sequences. If it ever fails, the tree is built anew with other fingerprints.
4. A node belongs to its smallest conversation. Sums over a subtree are sums over the conversations that pass its top, each
   of which answers for the nodes that belong to it.

Nodes are found by partial sums, and the conversations that end in one are listed in short stretches and hashed one stretch
after the other, so the copies of a conversation or a common first turn never have to fit in memory.

Defined cases: a null role or text is empty; turns with a null number come first, and turns with equal numbers are ordered
by their reference; a conversation whose base does not exist has only its own turns; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cartsignal.llm.repeats import kept_table
from cartsignal.llm.text import BASE, mix

#: A beginning has two independent 64-bit fingerprints.
PRINTS = ("a", "b")
NODE = ["depth", *PRINTS]


def _power(exponents: np.ndarray) -> np.ndarray:
    """``BASE ** exponents`` modulo 2**64, also for exponents below zero."""
    left = exponents.astype(np.int64).view(np.uint64) & np.uint64((1 << 62) - 1)  # the powers repeat after 2**62
    out, factor = np.ones(len(left), dtype=np.uint64), BASE
    while left.any():
        out = np.where(left & np.uint64(1), out * factor, out)
        left, factor = left >> np.uint64(1), np.multiply(factor, factor)
    return out


def _stored_turns(turns: DataFrame, seed: int) -> DataFrame:
    """Every turn with its ``place``, the fingerprints up to it, and those up to its conversation's cut (``skip_``)."""
    plain = ["conv_id", "base", "head", "ref", "size"]
    names = [*plain, "place", *PRINTS, *(f"skip_{k}" for k in PRINTS)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, place = None, 0
        state, skip = np.zeros(2, dtype=np.uint64), np.zeros(2, dtype=np.uint64)
        for batch in batches:
            if not len(batch):
                continue
            conv, head = batch.column("conv_id").to_numpy(), batch.column("head").to_numpy()
            first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
            sizes = np.diff(np.append(first, len(conv)))
            which = np.repeat(np.arange(len(first)), sizes)
            goes_on = last is not None and conv[0] == last
            before = np.zeros(len(first), dtype=np.int64)
            before[0] = place if goes_on else 0
            at = np.arange(len(conv)) - first[which] + before[which] + 1
            refs = np.frombuffer(b"".join(batch.column("ref").to_pylist()), dtype="<u8").reshape(len(conv), 4)
            columns, skips = [], []
            for i in range(2):
                steps = mix(refs[:, i] + np.uint64(seed)) * _power(at)
                total = np.cumsum(steps, dtype=np.uint64)
                base = (total - steps)[first]
                base[0] -= state[i] if goes_on else np.uint64(0)
                total = total - base[which]
                cut = np.zeros(len(first), dtype=np.uint64)
                cut[0] = skip[i] if goes_on else 0
                cut[which[at == head]] = total[at == head]
                columns.append(total)
                skips.append(cut[which])
                state[i], skip[i] = total[-1], cut[-1]
            last, place = conv[-1], int(at[-1])
            found = [pa.array(x.view(np.int64)) for x in (at, *columns, *skips)]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in plain), *found], names)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "ref").select(plain)
    longs = ", ".join(f"{k} long" for k in names[len(plain) :])
    return ordered.mapInArrow(add_up, f"conv_id long, base long, head long, ref binary, size long, {longs}")


@F.arrow_udf(LongType())
def _joined(head: pa.Array, skipped: pa.Array, own: pa.Array, shift: pa.Array) -> pa.Array:
    """The fingerprint of a head followed by the turns between two fingerprints, moved by ``shift`` places."""
    head, skipped, own = (x.to_numpy(zero_copy_only=False).view(np.uint64) for x in (head, skipped, own))
    return pa.array((head + (own - skipped) * _power(shift.to_numpy(zero_copy_only=False))).view(np.int64))


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row for each beginning of each rebuilt conversation, from that without turns on."""
    names = ["conv_id", *NODE, "ref", "size"]
    convs = turns.where("place = 1").select("conv_id", "base", "head")
    zero = F.lit(0).cast("long")
    roots = convs.select("conv_id", *(zero.alias(k) for k in NODE), F.lit(None).cast("binary").alias("ref"), zero.alias("size"))
    stored = turns.select(F.col("conv_id").alias("base"), F.col("place").alias("depth"), *PRINTS, "ref", "size")
    heads = convs.join(stored, "base").where("depth <= head").select(names)
    cuts = heads.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("cut"))
    own = turns.where("place > head").join(cuts, "conv_id", "left")
    part = lambda k: F.coalesce(F.col("cut")[k], zero)
    shift = part("depth") - F.col("head")
    prints = [_joined(part(k), f"skip_{k}", k, shift).alias(k) for k in PRINTS]
    own = own.select("conv_id", (F.col("place") + shift).alias("depth"), *prints, "ref", "size")
    path = Window.partitionBy("conv_id").orderBy("depth")
    return roots.union(heads).union(own).withColumns(
        {"last": F.lead("depth").over(path).isNull(), **{f"up_{k}": F.lag(k).over(path) for k in PRINTS}}
    )


def _end_hashes(paths: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ids, in order and joined by commas, of the conversations that end there."""
    names = [*NODE, "ends_sha256"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(k).to_pylist() for k in (*NODE, "ids")), strict=True):
                if key != node:
                    if node is not None:
                        done.append([*node, running.hexdigest()])
                    node, running = key, hashlib.sha256()
                else:
                    running.update(b",")
                running.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], names)
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, running.hexdigest())], names)

    # at most 512 ids in a stretch, as conversations have different ids
    stretches = paths.where("last").groupBy(*NODE, F.shiftright("conv_id", 9).alias("stretch"))
    stretches = stretches.agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = stretches.repartition(*NODE).sortWithinPartitions(*NODE, "stretch")
    return ordered.mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """The nodes of the tree of rebuilt conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Conversation by conversation, ``base`` names the one whose
    first ``head`` turns replace its own first ``head`` turns; both are expressions of ``conv_id``.

    Each node has its smallest ``conv_id``, its ``depth`` in turns, its parent's ``parent_conv_id``, the number of its
    conversations (``n_convs``), children (``n_children``) and childless nodes below or at it (``n_leaves``),
    ``saved_tokens``, the bytes of text that its subtree stores once instead of once for each conversation, and
    ``ends_sha256``, a hash of the conversations that end there.
    """
    role, text = (F.coalesce(F.col(k), F.lit("")) for k in ("role", "text"))
    turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.unhex(F.sha2(F.concat_ws("|", F.length(role).cast("string"), role, text), 256)).alias("ref"),
        F.octet_length(text).cast("long").alias("size"),
    ).withColumns({"base": base.cast("long"), "head": head.cast("long")})
    for seed in count():
        paths = kept_table(_beginnings(kept_table(_stored_turns(turns, seed), "turns")), "paths")
        nodes = paths.groupBy(*NODE).agg(
            F.count("*").alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
            F.count_if("last").alias("n_ends"),
            *(F.min(k).alias(k) for k in ("size", "up_a", "up_b")),
            (F.min("ref") != F.max("ref")).alias("mixed"),
        )
        nodes = kept_table(nodes, "nodes")
        if nodes.where("mixed").isEmpty():
            break

    value, leaf = F.expr("(n_convs - 1) * size"), F.expr("cast(n_convs = n_ends AS long)")
    own = nodes.select("conv_id", "depth", value.alias("value"), leaf.alias("leaf"))
    onwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    sums = paths.select("conv_id", *NODE).join(own, ["conv_id", "depth"], "left").fillna(0, ["value", "leaf"])
    sums = sums.withColumns({k: F.sum(k).over(onwards) for k in ("value", "leaf")})
    sums = sums.groupBy(*NODE).agg(F.sum("value").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))

    above = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(sums, NODE).join(children, NODE, "left").join(_end_hashes(paths), NODE, "left")
    # the root can have very many children, so they are not joined on it
    top = nodes.where("depth = 0").agg(F.min("conv_id")).scalar()
    found = found.join(parents.where("depth > 1"), ["depth", "up_a", "up_b"], "left")
    return found.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") == 1, top).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
