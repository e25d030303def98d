"""K-means jobs over the 2-D point lines.

Points are the lines that hold exactly two numbers; other lines are set aside.
Unless a job says otherwise, clustering uses k = 3, the points with the three
smallest ids as the starting centres 0, 1, 2, and three rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import run_dir
from ..functions import formats
from ..operators import clustering as K
from ..operators import density
from ..sources.points import parse_points as parse_point_lines
from ..sources.tables import read_table

K_CLUSTERS = 3
ROUNDS = 3


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    points, _ = parse_point_lines(read_table(spark, data_dir, "point_lines"))
    return points


def parse_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid points as (point_id, [x, y]); invalid lines are written to ``out_dir/rejected``."""
    out_dir = out_dir or run_dir(spark, "parse_points")
    points, rejected = parse_point_lines(read_table(spark, data_dir, "point_lines"))
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return points


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point's nearest of the three starting centres, with the squared distance."""
    points = _points(spark, data_dir)
    centres = K.first_points(points, K_CLUSTERS)
    return K.assign_clusters(points, centres).select("point_id", "cluster_id", "dist_sq")


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One update from the three starting centres: size and mean of each non-empty cluster."""
    points = _points(spark, data_dir)
    centres = K.first_points(points, K_CLUSTERS)
    return K.update_centroids(K.assign_clusters(points, centres), 2).select("cluster_id", "n_points", "center")


def _run(spark, data_dir, snapshot_dir=None, largest=False):
    points = _points(spark, data_dir)
    init = K.first_points(points, K_CLUSTERS, largest=largest)
    return points, K.kmeans(points, init, ROUNDS, snapshot_dir)


def kmeans_clusters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final centres after three rounds, with each round's centres and the final assignment stored.

    ``out_dir/centroids`` holds one partition per round; ``out_dir/assignments``
    the final (point_id, cluster_id, dist_sq).
    """
    out_dir = out_dir or run_dir(spark, "kmeans_clusters")
    points, run = _run(spark, data_dir, f"{out_dir}/centroids")
    K.assign_clusters(points, run.centres).select("point_id", "cluster_id", "dist_sq").write.mode("errorifexists").parquet(
        f"{out_dir}/assignments"
    )
    return K.load_snapshots(spark, f"{out_dir}/centroids").where(F.col("iteration") == ROUNDS).select(
        "cluster_id", "n_points", "center"
    )


def centroid_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Centres and sizes after each round, as stored in the snapshot table."""
    out_dir = out_dir or run_dir(spark, "centroid_history")
    _run(spark, data_dir, out_dir)
    return K.load_snapshots(spark, out_dir)


def kmeans_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point's nearest final centre after three rounds, with the squared distance."""
    points, run = _run(spark, data_dir)
    return K.assign_clusters(points, run.centres).select("point_id", "cluster_id", "dist_sq")


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, squared error and bounding box of each final cluster."""
    points, run = _run(spark, data_dir)
    return K.cluster_summary(K.assign_clusters(points, run.centres), 2).select(
        "cluster_id", "n_points", "sse", "mins", "maxs"
    )


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines of the final centres: ``<cluster_id>\\t<x>,<y>``, ordered by id."""
    _, run = _run(spark, data_dir)
    centres = K.centres_frame(spark, run.centres)
    return centres.select("cluster_id", formats.centre_line().alias("line")).orderBy("cluster_id")


def kmeans_assignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines of the final assignment, one per point: ``<cluster_id>\\t<x>,<y>``.

    Rows carry the cluster id and point id so the lines can be written grouped
    by cluster in a stable order (a range-partitioned sort, no single task).
    """
    points, run = _run(spark, data_dir)
    assigned = K.assign_clusters(points, run.centres)
    line = formats.centre_line("cluster_id", "features")
    return assigned.select("cluster_id", "point_id", line.alias("line"))


def compare_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rand index between runs started from the three smallest and the three largest ids.

    Both runs advance together, one pass over the points per round.
    """
    points = _points(spark, data_dir)
    inits = {0: K.first_points(points, K_CLUSTERS), 1: K.first_points(points, K_CLUSTERS, largest=True)}
    finals = K.kmeans_many(points, inits, ROUNDS)
    return K.rand_indices(points, finals, [(0, 1)]).select(F.lit(K_CLUSTERS).alias("k"), "rand_index")


def kmeans_stability(
    spark: SparkSession, data_dir: str, ks=(2, 3, 4), seeds=(1, 2, 3), rounds: int = ROUNDS
) -> DataFrame:
    """Rand index between k-means runs from different seeded starts, for each k.

    For every k, each seed gives a run of ``rounds`` rounds from k seeded,
    uniformly chosen points; every pair of runs of the same k is compared on
    the final assignment.  All runs advance together, one pass per round, and
    all indices come from one contingency aggregate.  One row per
    (k, seed_a, seed_b) with seed_a < seed_b.
    """
    points = _points(spark, data_dir).persist()
    try:
        seeded = K.seed_many(points, max(ks), seeds)
        inits = {(k, seed): seeded[seed][:k] for k in ks for seed in seeds}
        runs = {i: key for i, key in enumerate(sorted(inits))}
        finals = K.kmeans_many(points, {i: inits[key] for i, key in runs.items()}, rounds)
        pairs = [(a, b) for a in runs for b in runs if a < b and runs[a][0] == runs[b][0]]
        indices = K.rand_indices(points, finals, pairs).collect()
    finally:
        points.unpersist()
    rows = [(runs[r.run_a][0], runs[r.run_a][1], runs[r.run_b][1], r.rand_index) for r in indices]
    return spark.createDataFrame(rows, "k int, seed_a int, seed_b int, rand_index double")


def seed_centroids(spark: SparkSession, data_dir: str, k: int = K_CLUSTERS, seed: int = 42) -> DataFrame:
    """k distinct points chosen uniformly and reproducibly for ``seed``, as clusters 0..k-1."""
    return K.seed_centroids(_points(spark, data_dir), k, seed)


def kmeans_seeded_clusters(spark: SparkSession, data_dir: str, k: int = K_CLUSTERS, seed: int = 42) -> DataFrame:
    """Final centres after three rounds from k seeded, uniformly chosen starting points."""
    points = _points(spark, data_dir)
    seeds = K.seed_centroids(points, k, seed).select("cluster_id", F.lit(0).cast("long").alias("n_points"), "center")
    run = K.kmeans(points, K.collect_centres(seeds), ROUNDS)
    return K.centres_frame(spark, run.centres)


# ---- expected-result SQL (DuckDB dialect): three rounds unrolled ---------------------------------------


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of any shape: points with at least four neighbours within distance 1, and those beside them."""
    return density.density_clusters(density.exact_points(read_table(spark, data_dir, "point_lines")))


_PATTERN = r"[ \t]*(-?[0-9]+(\.[0-9]+)?)( *, *| +)(-?[0-9]+(\.[0-9]+)?)[ \t]*"
_PTS = (
    f"pts AS (SELECT point_id, CAST(regexp_extract(line, '{_PATTERN}', 1) AS DOUBLE) AS x, "
    f"CAST(regexp_extract(line, '{_PATTERN}', 4) AS DOUBLE) AS y FROM point_lines WHERE regexp_full_match(line, '{_PATTERN}'))"
)


def _assign(centres: str, name: str) -> str:
    d = "(p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)"
    return (
        f"{name} AS (SELECT point_id, x, y, cluster_id, d FROM (SELECT p.point_id, p.x, p.y, c.cluster_id, {d} AS d, "
        f"row_number() OVER (PARTITION BY p.point_id ORDER BY {d}, c.cluster_id) AS rn FROM pts p CROSS JOIN {centres} c) WHERE rn = 1)"
    )


def _update(assigned: str, name: str) -> str:
    return f"{name} AS (SELECT cluster_id, count(*) AS n, avg(x) AS cx, avg(y) AS cy FROM {assigned} GROUP BY cluster_id)"


def _rounds(order: str = "point_id") -> str:
    ctes = [
        _PTS,
        f"c0 AS (SELECT CAST(row_number() OVER (ORDER BY point_id) - 1 AS INTEGER) AS cluster_id, x AS cx, y AS cy "
        f"FROM (SELECT * FROM pts ORDER BY {order} LIMIT 3))",
    ]
    for r in range(1, ROUNDS + 1):
        ctes.append(_assign(f"c{r - 1}", f"a{r}"))
        ctes.append(_update(f"a{r}", f"c{r}"))
    ctes.append(_assign(f"c{ROUNDS}", "fin"))
    return "WITH " + ",\n".join(ctes)


PARSE_POINTS_SQL = f"WITH {_PTS} SELECT point_id, [x, y] AS features FROM pts"
ASSIGN_CLUSTERS_SQL = f"{_rounds()} SELECT point_id, cluster_id, d AS dist_sq FROM a1"
UPDATE_CENTROIDS_SQL = f"{_rounds()} SELECT cluster_id, CAST(n AS BIGINT) AS n_points, [cx, cy] AS center FROM c1"
KMEANS_CLUSTERS_SQL = f"{_rounds()} SELECT cluster_id, CAST(n AS BIGINT) AS n_points, [cx, cy] AS center FROM c{ROUNDS}"
CENTROID_HISTORY_SQL = _rounds() + " UNION ALL ".join(
    f" SELECT {r} AS iteration, cluster_id, CAST(n AS BIGINT) AS n_points, [cx, cy] AS center FROM c{r}" for r in range(1, ROUNDS + 1)
)
KMEANS_ASSIGNMENTS_SQL = f"{_rounds()} SELECT point_id, cluster_id, d AS dist_sq FROM fin"
CLUSTER_SUMMARY_SQL = (
    f"{_rounds()} SELECT cluster_id, CAST(count(*) AS BIGINT) AS n_points, sum(d) AS sse, "
    "[min(x), min(y)] AS mins, [max(x), max(y)] AS maxs FROM fin GROUP BY cluster_id"
)
