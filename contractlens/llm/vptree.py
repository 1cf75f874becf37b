"""Nearest neighbours by vantage-point trees, one for each shard of the vectors.

A tree node holds a vector and the median distance of its points to it; the
nearer half and the farther half are its children. By the triangle inequality, a
half can be skipped once it must lie farther away than the k-th neighbour found
so far. `factor` scales that bound: 1 skips only what can't matter, so the search
is exact; larger values skip more and may miss neighbours.

Shards have about `shard_rows` vectors however many there are, and each gets a copy
of every query. They are dealt out in turn, so tasks hold equally many. A task plants
one shard's tree at a time and searches it for the queries that follow, batch by
batch. Only k neighbours a query and shard go on to the final ranking.

Defined cases: vectors that are null, empty or zero, or hold null or non-finite
components, take no part; vectors are compared only with those of their length;
ties go to the smaller id; rows that repeat a query's id are not its neighbours, and
of queries that share an id the least vector is searched for."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class VantageTree:
    """Rows in the order of the leaves. `nodes` lists (first row, end, middle, vantage
    row, radius, near child, far child); a leaf's middle is -1."""

    ids: np.ndarray
    vectors: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = 64) -> VantageTree:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        order, nodes, todo = np.arange(len(ids)), [], [(0, len(ids), -1, 0)]
        vantages: list[int] = []
        while todo:
            first, end, parent, side = todo.pop()
            if parent >= 0:
                nodes[parent][5 + side] = len(nodes)
            node = [first, end, -1, 0, 0.0, -1, -1]
            nodes.append(node)
            vantages.append(-1)
            if end - first > leaf_rows:
                rows = order[first:end]
                start = distances(vectors[rows[:1]], vectors[rows])[0]
                vantage = rows[int(np.argmax(start))]
                far = distances(vectors[[vantage]], vectors[rows])[0]
                by = np.argsort(far, kind="stable")
                order[first:end] = rows[by]
                half = (end - first) // 2
                node[2], node[4] = first + half, far[by[half - 1]]
                vantages[-1] = vantage
                todo += [(first + half, end, len(nodes) - 1, 1), (first, first + half, len(nodes) - 1, 0)]
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        for node, vantage in zip(nodes, vantages):
            node[3] = place[vantage] if vantage >= 0 else -1
        return cls(ids[order], vectors[order], np.array(nodes, float).reshape(-1, 7))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the k nearest rows of each query; infinite if fewer."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        todo = [(0, np.arange(len(queries)), np.zeros(len(queries)))] if len(self.ids) else []
        while todo:
            at, asked, bound = todo.pop()
            asked = asked[bound * factor <= best[asked, -1]]
            if not len(asked):
                continue
            first, end, middle, vantage, radius, near, far = self.nodes[at]
            if middle < 0:
                rows = slice(int(first), int(end))
                away = distances(queries[asked], self.vectors[rows])
                away[query_ids[asked][:, None] == self.ids[rows][None, :]] = np.inf
                away = np.concatenate([best[asked], away], axis=1)
                ids = np.concatenate([found[asked], np.broadcast_to(self.ids[rows], (len(asked), int(end - first)))], axis=1)
                order = np.lexsort((ids, away), axis=-1)[:, :k]
                best[asked], found[asked] = np.take_along_axis(away, order, 1), np.take_along_axis(ids, order, 1)
                continue
            away = distances(queries[asked], self.vectors[int(vantage)][None, :])[:, 0]
            # Rounding must not skip a half that the query just touches.
            outside, inside = away - radius * (1 + 1e-12) - 1e-12, radius * (1 - 1e-12) - away - 1e-12
            within = away <= radius
            for mine, child, below in ((within, far, inside), (within, near, outside), (~within, near, outside), (~within, far, inside)):
                if mine.any():
                    todo.append((int(child), asked[mine], np.maximum(0, below[mine])))
        return best, found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of the rows of `a` to those of `b`, in double precision."""
    out = np.empty((len(a), len(b)))
    for i, row in enumerate(a):
        difference = b - row
        out[i] = np.sqrt(np.einsum("ij,ij->i", difference, difference))
    return out


def sound(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    factor: float = 1.0,
    shard_rows: int = 8_192,
) -> DataFrame:
    """The k nearest of `vectors` for each row of `queries`, both with an id and a
    vector: `query_id`, `rank` from 1, the neighbour's id, and `score`, the distance."""

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(sound(F.col("vector")) & F.col("id").isNotNull())

    rows = usable(vectors)
    shards = max(1, -(-rows.count() // shard_rows))
    held = rows.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)))
    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, planted, tree = None, [], None
        for part in _runs(batches):
            width, shard, is_query = (part.column(c)[0].as_py() for c in ("width", "shard", "is_query"))
            if here != (width, shard):
                here, planted, tree = (width, shard), [], None
            ids = part.column("id").to_numpy()
            points = part.column("vector").flatten().to_numpy().reshape(-1, width)
            if not is_query:
                planted.append((ids, points))
                continue
            if tree is None and planted:
                tree = VantageTree.build(*map(np.concatenate, zip(*planted)))
            if tree is not None:
                away, near = tree.search(ids, points, k, factor)
                real = np.isfinite(away)
                yield pa.record_batch([pa.array(np.repeat(ids, real.sum(axis=1))), pa.array(near[real]), pa.array(away[real])], ["query_id", "id", "score"])

    both = held.withColumn("is_query", F.lit(False)).unionByName(asked.withColumn("is_query", F.lit(True))).withColumn("width", F.size("vector"))
    parts = min(shards, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = both.repartitionById(parts, (F.col("shard") % parts).cast("int")).sortWithinPartitions("width", "shard", "is_query")
    found = dealt.mapInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut where the tree, or the kind of row, changes."""
    for batch in batches:
        keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("width", "shard", "is_query")])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
        for first, end in zip(cuts, cuts[1:]):
            if end > first:
                yield batch.slice(first, end - first)
