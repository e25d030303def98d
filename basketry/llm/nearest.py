"""Approximate nearest neighbours over low-dimensional random projections indexed by kd-trees.

A projection on Gaussian directions is 2-stable: divided by the squared distance of
two vectors, the squared distance of their projections follows a chi-square law.  So
a search walks the kd-tree's leaves from the nearest projection outwards, verifies
each leaf's vectors exactly, and stops when a vector closer than those found would
hardly project so far away.

The tree's upper splits, fitted on a sample, deal all vectors into parts, and each part
is indexed in a task of its own.  A query is first answered by the part it falls into.
Then the same test, with the worst score found there, tells which other parts it must
visit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import stored

#: Vectors per index, of which a task holds one, and projected vectors that the upper splits are fitted on.
INDEX_ROWS, SAMPLE_ROWS = 32768, 65536
_LEAF = 128


def chi_square_quantile(p: float, freedom: int) -> float:
    """The value below which a chi-square variable of ``freedom`` degrees (an even number) lies with probability ``p``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        over = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if 1 - over < p else (low, x)
    return high


class ProjectedTree:
    """kd-tree over projections: equal leaves, each with the box that holds its points."""

    def __init__(self, points: np.ndarray) -> None:
        parts = [np.arange(len(points))]
        while len(parts[0]) > _LEAF:
            halves = []
            for part in parts:
                axis = np.argmax(np.ptp(points[part], axis=0))
                halves += np.array_split(part[np.argsort(points[part, axis], kind="stable")], 2)
            parts = halves
        width = max(map(len, parts))
        #: Positions of each leaf's points; a leaf with fewer than others repeats its last one.
        self.leaves = np.stack([np.pad(p, (0, width - len(p)), mode="edge") for p in parts])
        self._low, self._high = points[self.leaves].min(1), points[self.leaves].max(1)

    def leaf_distances(self, query: np.ndarray) -> np.ndarray:
        """Squared distance from a projected query to every leaf's box."""
        outside = np.maximum(np.maximum(self._low - query, query - self._high), 0)
        return np.einsum("ij,ij->i", outside, outside)


class PartSplits:
    """The upper splits of a kd-tree: each halves a sample along its widest direction, ``depth`` times over."""

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self._depth, self._axis, self._cut = depth, np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
        held = {1: sample}
        for node in range(1, 1 << depth):
            points = held.pop(node)
            if len(points):
                axis = self._axis[node] = np.argmax(np.ptp(points, axis=0))
                self._cut[node] = np.median(points[:, axis])
            right = points[:, self._axis[node]] > self._cut[node]
            held[2 * node], held[2 * node + 1] = points[~right], points[right]

    def part(self, points: np.ndarray) -> np.ndarray:
        """The part that each point falls into."""
        node = np.ones(len(points), np.int64)
        for _ in range(self._depth):
            node = 2 * node + (points[np.arange(len(points)), self._axis[node]] > self._cut[node])
        return node - (1 << self._depth)


class PartBoxes:
    """For each part, the box around its projections and the largest squared length of its vectors."""

    def __init__(self, low: np.ndarray, high: np.ndarray, squares: np.ndarray) -> None:
        self._low, self._high, self._squares = low, high, squares

    def _apart(self, place: np.ndarray) -> np.ndarray:
        outside = np.maximum(np.maximum(self._low - place, place - self._high), 0)
        return np.einsum("ij,ij->i", outside, outside)

    def nearest(self, place: np.ndarray) -> int:
        return int(np.argmin(self._apart(place)))

    def others(self, place: np.ndarray, square: float, floor: float, limit: float) -> np.ndarray:
        """All parts but the nearest that may hold a vector better than ``floor`` for a query of this place and squared length."""
        apart = self._apart(place)
        within = apart <= limit * np.maximum(0, self._squares + square - 2 * floor)
        within[np.argmin(apart)] = False
        return np.flatnonzero(within)


def _best(vectors: np.ndarray, ids: np.ndarray, tree: ProjectedTree, longest: float, query: np.ndarray, own: int, place: np.ndarray, k: int, limit: float, floor: float):
    """Positions and inner products of the ``k`` best vectors found for a query, which knows ``k`` of at least ``floor``."""
    bounds = tree.leaf_distances(place)
    order = np.argsort(bounds, kind="stable")
    size, best, scores, at = query @ query, np.zeros(0, np.int64), np.zeros(0), 0
    while at < len(order):
        # a further coordinate that makes all vectors equally long turns the largest inner product into the smallest distance
        worst = max(floor, scores[-1] if len(best) == k else -np.inf)
        if bounds[order[at]] > limit * max(0.0, longest + size - 2 * worst):
            break
        rows = np.unique(tree.leaves[order[at : at + 8]])
        rows = rows[ids[rows] != own]
        best, scores = np.concatenate([best, rows]), np.concatenate([scores, vectors[rows] @ query])
        keep = np.lexsort((ids[best], -scores))[:k]
        best, scores, at = best[keep], scores[keep], at + 8
    return best, np.einsum("ij,j->i", vectors[best], query)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _answers(k: int, axes: np.ndarray, limit: float):
    """A task's work: rows come index by index, first its vectors, then its queries, which are answered batch by batch."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key, index = [], None, None
        for batch in batches:
            keys, asks = batch["index"].to_numpy(), batch["floor"].is_valid().to_numpy(zero_copy_only=False)
            starts = np.flatnonzero((np.diff(keys, prepend=keys[:1] - 1) != 0) | (np.diff(asks, prepend=~asks[:1]) != 0))
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                rows = batch.slice(start, end - start)
                if keys[start] != key:
                    held, key, index = [], keys[start], None
                if not asks[start]:
                    held.append(rows)
                    continue
                if not held:
                    continue
                if index is None:
                    table = pa.Table.from_batches(held)
                    vectors = _matrix(table["embedding"])
                    index = vectors, table["vec_id"].to_numpy(), ProjectedTree(vectors @ axes), np.einsum("ij,ij->i", vectors, vectors).max()
                queries, out = _matrix(rows["embedding"]), []
                for query, own, place, floor in zip(queries, rows["vec_id"].to_numpy(), queries @ axes, rows["floor"].to_numpy()):
                    best, scores = _best(*index, query, own, place, k, limit, floor)
                    out.append((np.full(len(best), own), index[1][best], scores))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    return task


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, dimensions: int = 8, confidence: float = 0.9, seed: int = 11, index_rows: int = INDEX_ROWS
) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for every query, its own id aside.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score`` in double precision, ties to the smaller id.  A search
    stops when a better vector would project so far away with a probability below
    1 - ``confidence``.  Vectors that are null, zero, of another length than most, or
    hold null or non-finite numbers take no part; repeated rows are found each.
    """
    number = F.col("embedding").cast("array<double>")

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
        return df.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), number.alias("embedding")).where(finite & F.exists("embedding", lambda x: x != 0))

    sizes = usable(vectors).groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, n_vectors = (sizes["width"], sizes["count"]) if sizes else (1, 0)
    vectors, queries = (usable(df).where(F.size("embedding") == width) for df in (vectors, queries))
    axes = np.random.default_rng(seed).standard_normal((width, dimensions))
    limit = chi_square_quantile(confidence, dimensions)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(list(_matrix(batch["embedding"]) @ axes), pa.list_(pa.float64()))], names=["place"])

    sampled = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(-(-n_vectors // SAMPLE_ROWS) or 1)) == 0)
    sample = np.array([r.place for r in sampled.select("embedding").mapInArrow(projected, "place array<double>").collect()]).reshape(-1, dimensions)
    splits = PartSplits(sample, max(0, math.ceil(math.log2(max(1, n_vectors) / index_rows))))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["embedding"])
            places = rows @ axes
            columns = [pa.array(splits.part(places)), pa.array(list(places), pa.list_(pa.float64())), pa.array(np.einsum("ij,ij->i", rows, rows))]
            yield pa.record_batch([*batch.columns, *columns], names=["vec_id", "embedding", "part", "place", "square"])

    dealt = stored(vectors.mapInArrow(placed, "vec_id long, embedding array<double>, part long, place array<double>, square double"), "placed_vectors")
    edges = [f(F.col("place")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(dimensions)]
    found = dealt.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.max("square").alias("square"), *edges).orderBy("part").collect()
    boxes = np.array([tuple(r) for r in found], float).reshape(-1, 3 + 2 * dimensions)
    parts, around = boxes[:, 0].astype(np.int64), PartBoxes(boxes[:, 3 : 3 + dimensions], boxes[:, 3 + dimensions :], boxes[:, 2])
    # many equal vectors fall into one part, which then has several indexes
    n_indexes = -(-boxes[:, 1].astype(np.int64) // (2 * index_rows))

    def routed(first: bool):
        """Queries with the indexes to visit: those of the nearest part at first, then those of all others that may hold a better vector."""

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, to, out = _matrix(batch["embedding"]), [], []
                floors = batch["floor"].to_numpy()
                for i, (query, place) in enumerate(zip(rows, rows @ axes)):
                    for part in [around.nearest(place)] if first else around.others(place, query @ query, floors[i], limit):
                        to += [(int(parts[part]) << 20) + copy for copy in range(n_indexes[part])]
                        out += [i] * int(n_indexes[part])
                chosen = batch.take(pa.array(out, pa.int64()))
                yield pa.record_batch([pa.array(to, pa.int64()), *chosen.columns], names=["index", "vec_id", "embedding", "floor"])

        return task

    several = [F.lit(int(x)) for part, n in zip(parts, n_indexes) if n > 1 for x in (part, n)]
    copy = F.pmod(F.xxhash64("vec_id"), F.coalesce(F.create_map(*several)[F.col("part")], F.lit(1))) if several else F.lit(0)
    schema = "index long, vec_id long, embedding array<double>, floor double"
    indexed = dealt.select((F.shiftleft("part", 20) + copy).alias("index"), "vec_id", "embedding", F.lit(None).cast("double").alias("floor"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def answered(asked: DataFrame, first: bool) -> DataFrame:
        rows = indexed.unionByName(asked.mapInArrow(routed(first), schema)) if len(parts) else indexed
        in_order = rows.repartition("index").sortWithinPartitions("index", F.col("floor").isNotNull())
        return in_order.mapInArrow(_answers(k, axes, limit), "query_id long, vec_id long, score double")

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    nothing = F.lit(float("-inf"))
    near = stored(best(answered(queries.withColumn("floor", nothing), True)), "nearest_in_part")
    floors = stored(near.where(F.col("rank") == k).select(F.col("query_id").alias("of"), F.col("score").alias("known")), "worst_scores")
    again = queries.join(floors, F.col("vec_id") == F.col("of"), "left").select("vec_id", "embedding", F.coalesce("known", nothing).alias("floor"))
    every = near.drop("rank").unionByName(answered(again, False)) if len(parts) > 1 else near.drop("rank")
    return best(every).select("query_id", "rank", "vec_id", "score")
