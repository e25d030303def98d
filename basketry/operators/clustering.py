"""K-means on points held as ``features array<double>``.

A round assigns every point to its nearest centre (squared Euclidean distance,
ties to the smaller cluster id) and moves each centre to the mean of its points;
a centre that receives no point disappears for good.  The number of rounds is
fixed -- there is no convergence test.

Only the k centres travel: each round is one aggregate over the (persisted)
points that returns k rows to the driver, and the next round applies those
centres as literals inside a single projection, so the plan never grows with
the number of rounds.  Every round's centres can be stored as one partition of
a snapshot table, from which a stopped run resumes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import stored

CENTROIDS = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("n_points", T.LongType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
    ]
)


@dataclass(frozen=True)
class Centre:
    cluster_id: int
    center: tuple[float, ...]
    n_points: int = 0


def _dims(centres: list[Centre]) -> int:
    dims = {len(c.center) for c in centres}
    if len(dims) != 1:
        raise ValueError(f"centres of mixed dimensions: {sorted(dims)}")
    return dims.pop()


def squared_distance(features: Column, center: tuple[float, ...]) -> Column:
    """Sum over coordinates of (x - c)^2, evaluated left to right."""
    total = None
    for i, c in enumerate(center):
        diff = F.get(features, i) - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total


def nearest(features: Column, centres: list[Centre]) -> Column:
    """Struct (d, c): squared distance to and id of the nearest centre, ties to the smaller id.

    Fails the job on a point whose dimension differs from the centres'.
    """
    dims = _dims(centres)
    candidates = F.array(
        *[
            F.struct(squared_distance(features, c.center).alias("d"), F.lit(c.cluster_id).alias("c"))
            for c in sorted(centres, key=lambda c: c.cluster_id)
        ]
    )
    return F.when(F.size(features) == dims, F.array_min(candidates)).otherwise(
        F.raise_error(F.lit(f"point dimension differs from the centres' ({dims})"))
    )


def assign_clusters(points: DataFrame, centres: list[Centre], features: str = "features") -> DataFrame:
    """Add ``cluster_id`` of the nearest centre (ties to the smaller id) and ``dist_sq``."""
    checked = nearest(F.col(features), centres)
    return points.withColumn("__best", checked).select(
        *points.columns, F.col("__best.c").cast("int").alias("cluster_id"), F.col("__best.d").alias("dist_sq")
    )


def update_centroids(assigned: DataFrame, dims: int, features: str = "features") -> DataFrame:
    """Size and mean vector of every cluster with at least one point."""
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.array(*[F.avg(F.get(F.col(features), i)) for i in range(dims)]).alias("center"),
    )


def collect_centres(centroids: DataFrame) -> list[Centre]:
    """Bring k centre rows to the driver, ordered by cluster id."""
    rows = centroids.orderBy("cluster_id").collect()
    return [Centre(int(r.cluster_id), tuple(float(v) for v in r.center), int(r.n_points or 0)) for r in rows]


def centres_frame(spark: SparkSession, centres: list[Centre]) -> DataFrame:
    """Centres as a (cluster_id, n_points, center) table."""
    return spark.createDataFrame([(c.cluster_id, c.n_points, list(c.center)) for c in centres], CENTROIDS)


def seed_centroids(points: DataFrame, k: int, seed: int, id_col: str = "point_id", features: str = "features") -> DataFrame:
    """k distinct points chosen uniformly by a seeded hash of their id, as clusters 0..k-1.

    The choice depends only on the seed and the ids, not on partitioning or row
    order.  Fewer than k points are an error.
    """
    order = [F.xxhash64(F.col(id_col), F.lit(seed)), F.col(id_col)]
    chosen = points.orderBy(*order).limit(k).select(id_col, F.col(features).alias("center"))
    rows = chosen.collect()
    if len(rows) < k:
        raise ValueError(f"fewer than {k} points to seed from")
    schema = T.StructType([T.StructField("cluster_id", T.IntegerType()), *chosen.schema.fields])
    return points.sparkSession.createDataFrame([(i, *row) for i, row in enumerate(rows)], schema)


def seed_many(points: DataFrame, k: int, seeds, id_col: str = "point_id", features: str = "features") -> dict:
    """:func:`seed_centroids` for several seeds in one pass: ``{seed: k centres}``.

    Each point is ranked under every seed's hash order and a per-seed top-k
    keeps the k first; the first j of them are also the seeds for any j < k.
    """
    seeds = list(seeds)
    keyed = points.select(
        id_col,
        features,
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("seed"), F.xxhash64(F.col(id_col), F.lit(s)).alias("h")) for s in seeds])
        ).alias("x"),
    )
    order = Window.partitionBy("x.seed").orderBy(F.col("x.h"), F.col(id_col))
    top = keyed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    chosen = {s: [] for s in seeds}
    for row in top.select(F.col("x.seed").alias("seed"), "rank", features).orderBy("seed", "rank").collect():
        chosen[row.seed].append(Centre(int(row["rank"]) - 1, tuple(float(v) for v in row[features])))
    short = [s for s in seeds if len(chosen[s]) < k]
    if short:
        raise ValueError(f"fewer than {k} points to seed from")
    return chosen


def first_points(points: DataFrame, k: int, id_col: str = "point_id", largest: bool = False) -> list[Centre]:
    """The points with the k smallest (or largest) ids as clusters 0..k-1, in ascending id."""
    order = F.col(id_col).desc() if largest else F.col(id_col).asc()
    rows = sorted(points.orderBy(order).limit(k).collect(), key=lambda r: r[id_col])
    if len(rows) < k:
        raise ValueError(f"fewer than {k} points")
    return [Centre(i, tuple(float(v) for v in r.features)) for i, r in enumerate(rows)]


@dataclass
class KMeansRun:
    centres: list[Centre]
    history: list[tuple[int, list[Centre]]]


def kmeans(
    points: DataFrame,
    init: list[Centre],
    iterations: int,
    snapshot_dir: str | None = None,
    start_iteration: int = 0,
) -> KMeansRun:
    """Run ``iterations`` Lloyd rounds from ``init``; store each round under ``snapshot_dir``.

    ``start_iteration`` numbers the rounds when resuming from a stored round.
    Points are persisted for the rounds unless the caller already persisted them.
    """
    spark = points.sparkSession
    dims = _dims(init)
    owned = not points.storageLevel.useMemory and not points.storageLevel.useDisk
    cached = points.persist(StorageLevel.MEMORY_AND_DISK) if owned else points
    centres, history = list(init), []
    try:
        for r in range(start_iteration + 1, start_iteration + iterations + 1):
            centres = collect_centres(update_centroids(assign_clusters(cached, centres), dims))
            history.append((r, centres))
            if snapshot_dir is not None:
                save_snapshot(spark, snapshot_dir, r, centres)
    finally:
        if owned:
            cached.unpersist()
    return KMeansRun(centres, history)


def save_snapshot(spark: SparkSession, snapshot_dir: str, iteration: int, centres: list[Centre]) -> None:
    """Store one round's centres as partition ``iteration=<r>`` of the snapshot table.

    A stored round is never replaced: a run continues from the last stored round.
    """
    centres_frame(spark, centres).write.mode("errorifexists").parquet(f"{snapshot_dir}/iteration={iteration}")


def load_snapshots(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """All stored rounds as (iteration, cluster_id, n_points, center)."""
    return spark.read.parquet(snapshot_dir).select(
        F.col("iteration").cast("int"), "cluster_id", "n_points", "center"
    )


def resume(points: DataFrame, snapshot_dir: str, total_iterations: int) -> KMeansRun:
    """Continue a stored run from its last round up to ``total_iterations`` rounds."""
    spark = points.sparkSession
    stored = load_snapshots(spark, snapshot_dir)
    last = stored.agg(F.max("iteration")).first()[0]
    centres = collect_centres(stored.where(F.col("iteration") == last))
    return kmeans(points, centres, total_iterations - last, snapshot_dir, start_iteration=last)


def cluster_summary(assigned: DataFrame, dims: int, features: str = "features") -> DataFrame:
    """Per cluster: size, sum of squared distances, coordinate-wise minimum and maximum."""
    return assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum("dist_sq").alias("sse"),
        F.array(*[F.min(F.get(F.col(features), i)) for i in range(dims)]).alias("mins"),
        F.array(*[F.max(F.get(F.col(features), i)) for i in range(dims)]).alias("maxs"),
    )


def _labelled(runs: dict, summarise: Callable[[np.ndarray, dict], list[dict]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that gives ``summarise`` each batch's points and every run's nearest centre to each, as :func:`nearest` has it."""
    dims = _dims([c for r in runs for c in runs[r]])
    ordered = {r: sorted(centres, key=lambda c: c.cluster_id) for r, centres in runs.items()}

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column(0)
            if not np.all(features.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dims):
                raise ValueError(f"point dimension differs from the centres' ({dims})")
            points = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            labels = {}
            for run, centres in ordered.items():
                distances = np.stack([sum((points[:, i] - c.center[i]) ** 2 for i in range(dims)) for c in centres])
                labels[run] = np.array([c.cluster_id for c in centres])[np.argmin(np.where(np.isnan(distances), np.inf, distances), axis=0)]
            if len(points):
                yield pa.RecordBatch.from_pylist(summarise(points, labels))

    return task


def _sums(points: np.ndarray, labels: dict) -> list[dict]:
    """Size and coordinate sums of every run's clusters."""
    rows = []
    for run, label in labels.items():
        for cluster in np.unique(label).tolist():
            own = points[label == cluster]
            rows.append({"run": run, "cluster_id": cluster, "n": len(own), "sums": own.sum(axis=0).tolist()})
    return rows


def kmeans_many(points: DataFrame, inits: dict, iterations: int, features: str = "features") -> dict:
    """Run several independent k-means runs (``{run: init}``) side by side.

    Each round is one pass over the points for all runs together: tasks sum up
    their points per run and nearest centre, batch by batch, and the driver
    receives the sum of the runs' k centres.  Returns ``{run: centres}``.
    """
    runs = sorted(inits)
    dims = _dims([c for r in runs for c in inits[r]])
    owned = not points.storageLevel.useMemory and not points.storageLevel.useDisk
    cached = points.persist(StorageLevel.MEMORY_AND_DISK) if owned else points
    centres = {r: list(inits[r]) for r in runs}
    try:
        for _ in range(iterations):
            sums = cached.select(features).mapInArrow(_labelled(centres, _sums), "run long, cluster_id long, n long, sums array<double>")
            stats = sums.groupBy("run", "cluster_id").agg(
                F.sum("n").alias("n_points"), F.array(*[F.sum(F.get("sums", i)) / F.sum("n") for i in range(dims)]).alias("center")
            )
            fresh = {r: [] for r in runs}
            for row in stats.orderBy("run", "cluster_id").collect():
                fresh[row.run].append(Centre(int(row.cluster_id), tuple(float(v) for v in row.center), int(row.n_points)))
            centres = fresh
    finally:
        if owned:
            cached.unpersist()
    return centres


def rand_indices(points: DataFrame, finals: dict, pairs: list[tuple], features: str = "features") -> DataFrame:
    """Rand index of every (run_a, run_b) in ``pairs`` from one contingency aggregate.

    Tasks count their points per pair and cluster under both runs, batch by
    batch; these counts give every index without materialising point pairs.
    """
    def counts(_: np.ndarray, labels: dict) -> list[dict]:
        rows = []
        for a, b in pairs:
            cells, n = np.unique(np.stack([labels[a], labels[b]]), axis=1, return_counts=True)
            rows += [{"run_a": a, "run_b": b, "ca": ca, "cb": cb, "n": m} for ca, cb, m in zip(*cells.tolist(), n.tolist())]
        return rows

    found = points.select(features).mapInArrow(_labelled(finals, counts), "run_a long, run_b long, ca long, cb long, n long")
    cells = stored(found.groupBy("run_a", "run_b", "ca", "cb").agg(F.sum("n").cast("double").alias("nij")), "cluster_overlaps")
    return _rand_from_cells(cells, ["run_a", "run_b"])


def _rand_from_cells(cells: DataFrame, keys: list[str]) -> DataFrame:
    def pairs(c: Column) -> Column:
        return c * (c - 1) / 2

    terms = (
        cells.select(*keys, F.lit("ij").alias("kind"), F.col("nij").alias("m"))
        .unionByName(cells.groupBy(*keys, "ca").agg(F.sum("nij").alias("m")).select(*keys, F.lit("a").alias("kind"), "m"))
        .unionByName(cells.groupBy(*keys, "cb").agg(F.sum("nij").alias("m")).select(*keys, F.lit("b").alias("kind"), "m"))
    )
    sums = terms.groupBy(*keys).agg(
        F.sum(F.when(F.col("kind") == "ij", F.col("m"))).alias("n"),
        F.sum(F.when(F.col("kind") == "ij", pairs(F.col("m")))).alias("sij"),
        F.sum(F.when(F.col("kind") == "a", pairs(F.col("m")))).alias("sa"),
        F.sum(F.when(F.col("kind") == "b", pairs(F.col("m")))).alias("sb"),
    )
    total = pairs(F.col("n"))
    agree = total + 2 * F.col("sij") - F.col("sa") - F.col("sb")
    return sums.select(*keys, F.when(total > 0, agree / total).alias("rand_index"))


def rand_index(assign_a: DataFrame, assign_b: DataFrame, id_col: str = "point_id") -> DataFrame:
    """Share of unordered point pairs on which two clusterings agree, from contingency counts.

    No pairs are materialised: with n_ij points in cluster i of A and j of B,
    agreements = C(n,2) + 2*sum C(n_ij,2) - sum C(a_i,2) - sum C(b_j,2).
    """
    joined = assign_a.select(id_col, F.col("cluster_id").alias("ca")).join(
        assign_b.select(id_col, F.col("cluster_id").alias("cb")), id_col
    )
    cells = joined.groupBy("ca", "cb").agg(F.count(F.lit(1)).cast("double").alias("nij"))
    return _rand_from_cells(cells.withColumn("__all", F.lit(0)), ["__all"]).select("rand_index")
