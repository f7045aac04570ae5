"""Approximate nearest neighbours by inner product, in a graph over each shard of the vectors.

A shard's graph links every vector to a few others.  Greedy searches on the
growing graph propose the neighbours of a vector.  Pruning keeps the nearest one
and drops those that lie much closer to it than to the vector, and so on, which
leaves edges in all directions.  A query walks each shard's graph, keeps a beam
of the best vectors seen, and ranks what it found by the exact inner product.

The largest inner product becomes the smallest distance by giving each vector
one more component that brings all of a shard to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.session import RunFolder
from heldout.sources.tables import read_table


class Graph:
    """Distinct vectors of one length and up to ``degree`` edges from each; missing edges lead to a far dummy node."""

    def __init__(self, points: np.ndarray, edges: np.ndarray, start: int):
        self.points, self.edges, self.start = points, edges, start

    def search(self, queries: np.ndarray, beam: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes seen from each query and their distances, nearest first.

        Every turn follows the edges of the ``step`` nearest nodes not yet
        followed, for all queries at once.
        """
        count, dummy = len(queries), len(self.points) - 1
        rows = np.arange(count)[:, None]
        nodes = np.full((count, beam), dummy)
        nodes[:, 0] = self.start
        far = np.full((count, beam), np.inf, "f4")
        far[:, 0] = self._distance(queries, nodes[:, :1])[:, 0]
        followed = np.isinf(far)
        seen = np.zeros((count, len(self.points)), bool)
        seen[:, [self.start, dummy]] = True
        while not followed.all():
            at = np.argsort(np.where(followed, np.inf, far), axis=1)[:, :step]
            next_ = np.where(followed[rows, at], dummy, nodes[rows, at])
            followed[rows, at] = True
            new = np.sort(self.edges[next_].reshape(count, -1), axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = dummy
            new[seen[rows, new]] = dummy
            seen[rows, new] = True
            distance = np.where(new == dummy, np.inf, self._distance(queries, new)).astype("f4")
            nodes, far = np.concatenate([nodes, new], axis=1), np.concatenate([far, distance], axis=1)
            followed = np.concatenate([followed, new == dummy], axis=1)
            best = np.argsort(far, axis=1, kind="stable")[:, :beam]
            nodes, far, followed = nodes[rows, best], far[rows, best], followed[rows, best]
        return nodes, far

    def _distance(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        points = self.points[nodes]
        return np.square(points).sum(axis=2) - 2 * np.matmul(points, queries[:, :, None])[:, :, 0] + np.square(queries).sum(axis=1)[:, None]

    def prune(self, nodes: np.ndarray, proposed: np.ndarray, relax: float) -> None:
        """Give each of ``nodes`` its edges from those ``proposed``: near ones, none much nearer to a kept one."""
        dummy, degree = len(self.points) - 1, self.edges.shape[1]
        proposed = np.sort(np.where(proposed == nodes[:, None], dummy, proposed), axis=1)
        proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = dummy
        far = np.where(proposed == dummy, np.inf, self._distance(self.points[nodes], proposed))
        order = np.argsort(far, axis=1)[:, :4 * degree]
        rows = np.arange(len(nodes))
        proposed, far = proposed[rows[:, None], order], far[rows[:, None], order]
        points = self.points[proposed]
        size = np.square(points).sum(axis=2)
        between = size[:, :, None] + size[:, None, :] - 2 * np.matmul(points, points.transpose(0, 2, 1))
        edges = np.full((len(nodes), degree), dummy)
        for k in range(degree):
            best = far.argmin(axis=1)
            left = np.isfinite(far[rows, best])
            if not left.any():
                break
            edges[left, k] = proposed[rows, best][left]
            far[(relax ** 2 * between[rows, best] <= far) | (np.arange(far.shape[1]) == best[:, None])] = np.inf
        self.edges[nodes] = edges


def build_graph(vectors: np.ndarray, degree: int = 32, beam: int = 64, relax: float = 1.2, together: int = 256) -> Graph:
    """A graph over distinct ``vectors``, from a random one that is improved in two passes over all nodes."""
    count, draw = len(vectors), np.random.default_rng(42)
    size = np.square(vectors, dtype="f8").sum(axis=1)
    points = np.zeros((count + 1, vectors.shape[1] + 1), "f4")
    points[:count, :-1] = vectors
    points[:count, -1] = np.sqrt(size.max() - size)
    centre = points[:count].mean(axis=0)
    edges = draw.integers(0, count, (count + 1, degree))
    edges[count] = count
    graph = Graph(points, edges, int(np.square(points[:count] - centre).sum(axis=1).argmin()))
    for slack in (1.0, relax):
        for nodes in np.array_split(draw.permutation(count), count // together + 1):
            found, _ = graph.search(points[nodes], beam)
            graph.prune(nodes, np.concatenate([found, graph.edges[nodes]], axis=1), slack)
            back = np.stack([graph.edges[nodes].ravel(), np.repeat(nodes, degree)])  # edges lead both ways
            back = back[:, back[0] != count]
            back = back[:, np.argsort(back[0], kind="stable")]
            ends, first, number = np.unique(back[0], return_index=True, return_counts=True)
            extra = np.full((len(ends), int(number.max(initial=0))), count)
            extra[np.repeat(np.arange(len(ends)), number), np.arange(back.shape[1]) - np.repeat(first, number)] = back[1]
            for part in np.array_split(np.arange(len(ends)), len(ends) // together + 1):
                if len(part):
                    graph.prune(ends[part], np.concatenate([graph.edges[ends[part]], extra[part]], axis=1), slack)
    return graph


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and no null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


class Shard:
    """Some of the vectors, with a graph over the distinct ones; ``ids`` ascend."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids = ids
        self.vectors, node = np.unique(values, axis=0, return_inverse=True)
        self.rows = np.argsort(node.ravel(), kind="stable")  # each node's rows, by number
        self.first = np.searchsorted(node.ravel()[self.rows], np.arange(len(self.vectors) + 1))
        self.graph = build_graph(self.vectors)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, count: int, beam: int) -> pa.RecordBatch:
        """The ``count`` best rows found for each query, other than its own: ``query_id, vec_id, score``."""
        near, _ = self.graph.search(np.pad(queries, ((0, 0), (0, 1))).astype("f4"), beam)
        out = []
        for query_id, query, nodes in zip(query_ids, queries, near):
            nodes = nodes[nodes < len(self.vectors)]
            scores = (self.vectors[nodes] * query).sum(axis=1)
            # No more than count + 1 rows of a node can be in the answer.
            own = [self.rows[self.first[x]:min(self.first[x + 1], self.first[x] + count + 1)] for x in nodes]
            found, scores = self.ids[np.concatenate(own)], np.repeat(scores, [len(x) for x in own])
            other = found != query_id
            found, scores = found[other], scores[other]
            best = np.lexsort((found, -scores))[:count]
            out.append((np.full(len(best), query_id), found[best], scores[best]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"])


def runs(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The batches cut where one of the columns ``names`` changes, each piece with its values of them."""
    for batch in batches:
        keys = np.stack([batch[name].cast("int64").to_numpy() for name in names])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            if end > start:
                yield tuple(keys[:, start].tolist()), batch.slice(start, end - start)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, folder: RunFolder, count: int = 20, beam: int = 128,
                       most_rows: int = 50_000, together: int = 256) -> DataFrame:
    """The ``count`` largest inner products found for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``.  A query's own ``vec_id`` is
    no candidate.  Scores are exact, in double precision; of equal scores the
    smaller ``vec_id`` comes first.  Vectors only meet others of their length,
    and vectors that are not ``usable`` or have no number take no part.

    Shards hold a twelfth of the vectors, but at least 4,000 and at most
    ``most_rows``.  One task builds a shard's graph and then answers the queries
    as they stream in, so it holds one shard and ``together`` queries' searches
    however large the tables are; graphs never leave their task.
    """
    def packed(rows: DataFrame) -> DataFrame:
        return rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.size("embedding").alias("width"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, shard = None, [], None
        for (part, width, asked), rows in runs(batches, "part", "width", "asked"):
            if at != (part, width):
                at, held, shard = (part, width), [], None
            ids, values = rows["vec_id"].to_numpy(), rows["embedding"].flatten().to_numpy().reshape(-1, width)
            if not asked:
                held.append((ids, values))
                continue
            if held:
                shard, held = Shard(*(np.concatenate(x) for x in zip(*held))), []
            if shard is not None:
                for k in range(0, len(ids), together):
                    yield shard.nearest(ids[k:k + together], values[k:k + together], count, beam)

    rows = packed(vectors)
    number = rows.count()
    parts = max(1, -(-number // min(max(-(-number // 12), 4000), most_rows)))
    rows = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), F.lit(0).alias("asked"))
    asked = packed(queries).select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(1).alias("asked"))
    shards = rows.unionByName(asked).repartitionById(parts, "part").sortWithinPartitions("part", "width", "asked", "vec_id")
    found = folder.table(shards.mapInArrow(search, "query_id long, vec_id long, score double"), "found")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest found to every twentieth embedding, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), RunFolder(spark, "neighbours"))
