"""Nearest neighbours by inner product, with a hierarchical small-world graph for each shard.

Vectors are dealt to shards of a bounded size. Each shard is a graph of several layers: the bottom one holds all its
vectors, each layer above a sixteenth of the one below. Every vector is linked to near ones that lie in different
directions; links are flat arrays. A search starts from the top layer and follows links towards the query, many queries
at a time. The shards' results are merged. An extra coordinate makes inner product order equal to distance order, so
vectors of any length can be linked by nearness.

The graph only chooses candidates, in single precision, with vectors and queries scaled to a largest component of 1; their
scores are exact, in double precision. Among equal scores a search goes on with the smaller ids.

Defined cases: a vector that is null, zero, or has null or non-finite components takes no part, nor as a query; equal
vectors are one node, and ties go to smaller ids; repeated rows count once; vectors of different dimension are not
compared; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartsignal.llm.repeats import kept_table

#: Vectors in a shard, on average.
SHARD = 8192
#: Queries that are searched together.
BLOCK = 1024
#: Links of a node before the links back to it are added, and at most.
LINKS, MOST_LINKS = 20, 40
#: Near vectors among which links are chosen.
POOL = 60
#: Candidates kept in a search.
WIDTH = 96
_LAYER = 16


def _links(points: np.ndarray) -> np.ndarray:
    """Flat neighbour lists of points; -1 fills a list."""
    n = len(points)
    pool = min(POOL, n - 1)
    if pool <= 0:
        return np.full((n, 1), -1, dtype=np.int32)
    squares = (points**2).sum(axis=1)
    out = np.full((n, min(LINKS, pool)), -1, dtype=np.int32)
    far = np.full(out.shape, np.inf, dtype=np.float32)
    for a in range(0, n, 512):
        rows = np.arange(a, min(a + 512, n))
        distance = squares[rows, None] + squares - 2 * points[rows] @ points.T
        distance[np.arange(len(rows)), rows] = np.inf
        near = np.argpartition(distance, pool - 1, axis=1)[:, :pool]
        order = np.argsort(np.take_along_axis(distance, near, axis=1), axis=1, kind="stable")
        near = np.take_along_axis(near, order, axis=1)
        distance = np.take_along_axis(distance, near, axis=1)
        own = points[near]
        between = squares[near][:, :, None] + squares[near][:, None, :] - 2 * own @ own.transpose(0, 2, 1)
        chosen = np.zeros(near.shape, dtype=bool)
        for j in range(pool):  # a near vector is linked unless a linked one is nearer to it
            blocked = (chosen[:, :j] & (between[:, j, :j] < distance[:, j, None])).any(axis=1)
            chosen[:, j] = ~blocked & (chosen.sum(axis=1) < out.shape[1])
        missing = out.shape[1] - chosen.sum(axis=1)
        spare = ~chosen & (np.cumsum(~chosen, axis=1) <= missing[:, None])
        row, column = np.nonzero(chosen | spare)
        place = np.arange(len(row)) - np.searchsorted(row, row)
        out[rows[row], place] = near[row, column]
        far[rows[row], place] = distance[row, column]
    source = np.repeat(np.arange(n), out.shape[1])
    a, b, d = np.concatenate([source, out.ravel()]), np.concatenate([out.ravel(), source]), np.tile(far.ravel(), 2)
    keep = np.minimum(a, b) >= 0
    a, b, d = a[keep], b[keep], d[keep]
    back = np.repeat([0, 1], [len(source), len(source)])[keep]  # own links stay, then the nearest links back
    _, first = np.unique(a.astype(np.int64) * n + b, return_index=True)
    a, b, d, back = a[first], b[first], d[first], back[first]
    order = np.lexsort((d, back, a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    links = np.full((n, MOST_LINKS), -1, dtype=np.int32)
    links[a[place < MOST_LINKS], place[place < MOST_LINKS]] = b[place < MOST_LINKS]
    return links


def _scaled(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Vectors in single precision, divided by the largest component of all (or of each, along ``axis``)."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


class Graph:
    """The vectors of a shard, ordered so that each layer is a prefix, and the links of each layer.

    ``ranks`` says which of two vectors comes first if their scores are equal.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], ranks: np.ndarray | None = None) -> None:
        self.vectors, self.layers, self.single = vectors, layers, _scaled(vectors)
        self.ranks = np.arange(len(vectors)) if ranks is None else ranks

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """``vectors`` in random order."""
        single = _scaled(vectors)
        squares = (single**2).sum(axis=1)
        points = np.column_stack([single, np.sqrt(np.maximum(squares.max() - squares, 0))])
        sizes = [len(points)]
        while sizes[-1] > 2 * WIDTH:
            sizes.append(max(sizes[-1] // _LAYER, WIDTH))
        return cls(vectors, [_links(points[:n]) for n in sizes])

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the candidates for the nearest k of each query, in any order; -1 fills a row."""
        few = _scaled(queries, axis=1)
        width = max(WIDTH, 2 * k)
        top = len(self.layers[-1])
        found = np.tile(np.arange(top), (len(few), 1))
        order = _order(few @ self.single[:top].T, self.ranks[:top])
        for links in reversed(self.layers):
            found, order = self._follow(links, few, found, order, width)
        exact = np.einsum("qd,qkd->qk", queries, self.vectors[np.maximum(found, 0)])
        return found, exact

    def _follow(
        self, links: np.ndarray, queries: np.ndarray, found: np.ndarray, order: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow links from the candidates ``found`` until the first ``width`` in ``order`` have all been followed."""
        n, rows, step = len(links), np.arange(len(queries))[:, None], 4
        seen = np.zeros((len(queries), n + 1), dtype=bool)
        seen[:, n] = True
        if found.shape[1] > width:
            best = np.argpartition(order, width - 1, axis=1)[:, :width]
            found, order = np.take_along_axis(found, best, axis=1), np.take_along_axis(order, best, axis=1)
        seen[rows, np.where(found < 0, n, found)] = True
        followed = found < 0
        while not followed.all():
            next_ = np.argpartition(np.where(followed, _LAST, order), min(step, found.shape[1]) - 1, axis=1)[:, :step]
            use = ~np.take_along_axis(followed, next_, axis=1)
            np.put_along_axis(followed, next_, True, axis=1)
            near = np.where(use[:, :, None], links[np.take_along_axis(found, next_, axis=1)], -1).reshape(len(queries), -1)
            near = np.where(near < 0, n, near)
            near = np.where(seen[rows, near], n, near)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = n
            seen[rows, near] = True
            node = np.minimum(near, n - 1)
            new = _order(np.einsum("qd,qkd->qk", queries, self.single[node], optimize=False), self.ranks[node])
            new[near == n] = _LAST
            found = np.concatenate([found, np.where(near == n, -1, near)], axis=1)
            order = np.concatenate([order, new], axis=1)
            followed = np.concatenate([followed, near == n], axis=1)
            if found.shape[1] > width:
                best = np.argpartition(order, width - 1, axis=1)[:, :width]
                found, order, followed = (np.take_along_axis(x, best, axis=1) for x in (found, order, followed))
        return found, order


_LAST = np.iinfo(np.int64).max


def _order(score: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Whole numbers that rise as scores fall, and with the rank among equal scores."""
    bits = (score + np.float32(0)).view(np.int32).astype(np.int64)  # the sum makes -0 a 0
    return (np.where(bits < 0, bits + (1 << 31), -bits) << 32) + ranks


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """One row for each shard of the table ``vectors`` (``id``, ``vector``), kept in the shared folder.

    Of equal vectors only the k smallest ids can be among k neighbours, so a node holds no more.
    """
    same = Window.partitionBy("vector").orderBy("id")
    vectors = vectors.distinct().withColumn("place", F.row_number().over(same)).where(F.col("place") <= k)
    dims = vectors.groupBy(F.size("vector").alias("dim")).agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    vectors = vectors.withColumn("dim", F.size("vector")).join(F.broadcast(dims), "dim")  # one row for each dimension
    vectors = vectors.withColumn("shard", F.expr("cast(pmod(xxhash64(vector), shards) as int)"))

    def build(shard: pa.Table) -> pa.Table:
        column = shard.column("vector").combine_chunks()
        rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
        ids = shard.column("id").to_numpy()
        order = np.lexsort((ids, *rows.T[::-1]))
        rows, ids = rows[order], ids[order]
        first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1)))
        count = np.diff(np.append(first, len(ids)))
        mixed = np.random.default_rng(5).permutation(len(first))
        graph = Graph.build(rows[first[mixed]])
        count, start = count[mixed], first[mixed]
        listed = ids[np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())]
        row = {
            "dim": [shard.column("dim")[0].as_py()],
            "shard": [shard.column("shard")[0].as_py()],
            "ids": [listed.astype("<i8").tobytes()],
            "counts": [count.astype("<i4").tobytes()],
            "vectors": [graph.vectors.astype("<f8").tobytes()],
            "layers": [[x.astype("<i4").tobytes() for x in graph.layers]],
        }
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.binary())]
        return pa.table({k: pa.array(v, type=kind) for (k, v), kind in zip(row.items(), kinds, strict=True)})

    schema = "dim int, shard int, ids binary, counts binary, vectors binary, layers array<binary>"
    return kept_table(vectors.select("dim", "shard", "id", "vector").groupBy("dim", "shard").applyInArrow(build, schema), "index")


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The k nearest of ``vectors`` to each of ``queries`` (same columns), without the query's own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    finite = "forall({0}, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists({0}, x -> x <> 0)"

    def valid(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"))
        return rows.where("id IS NOT NULL AND vector IS NOT NULL").where(finite.format("vector"))

    index = build_index(valid(vectors), k + 1)
    asked = valid(queries).distinct().withColumn("dim", F.size("vector"))
    blocks = asked.groupBy("dim").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = blocks.join(index.groupBy("dim").agg(F.max("shard").alias("last")), "dim")
    # one row for each dimension
    asked = asked.join(F.broadcast(blocks), "dim").withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    asked = asked.groupBy("dim", "block", "last").agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    # each block of queries goes to every shard
    asked = asked.select("dim", "queries", F.explode(F.expr("sequence(0, last)")).alias("shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {x: batch.column(x)[i] for x in batch.schema.names}
                dim = row["dim"].as_py()
                count = np.frombuffer(row["counts"].as_py(), dtype="<i4")
                ids = np.frombuffer(row["ids"].as_py(), dtype="<i8")
                own = np.frombuffer(row["vectors"].as_py(), dtype="<f8").reshape(-1, dim)
                layers = [np.frombuffer(x.as_py(), dtype="<i4") for x in row["layers"]]
                sizes = [len(x) // (1 if len(own) == 1 else MOST_LINKS) for x in layers]
                start = np.cumsum(count) - count
                ranks = np.argsort(np.argsort(ids[start]))  # the ids of a node rise
                graph = Graph(own, [x.reshape(n, -1) for x, n in zip(layers, sizes, strict=True)], ranks)
                asked = row["queries"].values
                names = asked.field("id").to_numpy()
                few = asked.field("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
                for a in range(0, len(few), 256):
                    found, score = graph.search(few[a : a + 256], k + 1)
                    query, place = np.nonzero(found >= 0)
                    node = found[query, place]
                    n = count[node]
                    flat = np.repeat(start[node] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    query, value, near = np.repeat(query, n), np.repeat(score[query, place], n), ids[flat]
                    other = near != names[a + query]
                    query, value, near = query[other], value[other], near[other]
                    order = np.lexsort((near, -value, query))
                    query, value, near = query[order], value[order], near[order]
                    best = np.arange(len(query)) - np.searchsorted(query, query) < k
                    columns = [names[a + query[best]], near[best], value[best]]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])

    found = index.join(asked, ["dim", "shard"]).mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
