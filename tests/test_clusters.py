"""K-means jobs against unrolled expected-result SQL, hand-worked cases and resume."""

from __future__ import annotations

import pytest

from basketry.operators import clustering as K
from basketry.plans import clusters as CL
from tests.oracle import assert_matches_sql

CASES = [
    (CL.parse_points, CL.PARSE_POINTS_SQL),
    (CL.assign_clusters, CL.ASSIGN_CLUSTERS_SQL),
    (CL.update_centroids, CL.UPDATE_CENTROIDS_SQL),
    (CL.kmeans_clusters, CL.KMEANS_CLUSTERS_SQL),
    (CL.centroid_history, CL.CENTROID_HISTORY_SQL),
    (CL.kmeans_assignments, CL.KMEANS_ASSIGNMENTS_SQL),
    (CL.cluster_summary, CL.CLUSTER_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sql, sf_mid, digits=6)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_odd_rows_match_expected_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, digits=6)


def _points(spark, rows):
    return spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(rows)], "point_id long, features array<double>")


def test_assign_hand_case(spark):
    got = K.assign_clusters(_points(spark, [(1, 0)]), [K.Centre(0, (0.0, 0.0)), K.Centre(1, (2.0, 0.0))]).first()
    assert (got.cluster_id, got.dist_sq) == (0, 1.0)


def test_empty_cluster_disappears(spark):
    pts = _points(spark, [(0,), (2,), (10,), (12,)])
    run = K.kmeans(pts, [K.Centre(0, (0.0,)), K.Centre(1, (100.0,)), K.Centre(2, (10.0,))], 1)
    assert [(c.cluster_id, c.center) for c in run.centres] == [(0, (1.0,)), (2, (11.0,))]


def test_mixed_dimensions_fail(spark):
    pts = _points(spark, [(0, 1), (2,)])
    with pytest.raises(Exception):
        K.assign_clusters(pts, [K.Centre(0, (0.0, 0.0))]).collect()


def test_resume_gives_the_same_final_centres(spark, sf_mid, scratch_dir):
    points = CL._points(spark, sf_mid)
    init = K.first_points(points, 3)
    full = K.kmeans(points, init, 3)
    K.kmeans(points, init, 1, snapshot_dir=scratch_dir)
    resumed = K.resume(points, scratch_dir, 3)
    assert resumed.centres == full.centres
    assert sorted(r.iteration for r in K.load_snapshots(spark, scratch_dir).select("iteration").distinct().collect()) == [1, 2, 3]


def test_sse_never_rises(spark, sf_mid):
    points = CL._points(spark, sf_mid)
    centres = K.first_points(points, 3)
    errors = []
    for _ in range(4):
        assigned = K.assign_clusters(points, centres)
        errors.append(assigned.agg({"dist_sq": "sum"}).first()[0])
        centres = K.collect_centres(K.update_centroids(assigned, 2))
    assert all(b <= a + 1e-6 for a, b in zip(errors, errors[1:]))


def test_rand_index_against_brute_force(spark):
    import itertools

    a = [0, 0, 1, 1, 2, 2, 2]
    b = [0, 1, 1, 1, 2, 2, 0]
    agree = sum((a[i] == a[j]) == (b[i] == b[j]) for i, j in itertools.combinations(range(len(a)), 2))
    da = spark.createDataFrame(list(enumerate(a)), "point_id long, cluster_id int")
    db = spark.createDataFrame(list(enumerate(b)), "point_id long, cluster_id int")
    assert K.rand_index(da, db).first().rand_index == pytest.approx(agree / 21)


def test_compare_and_report(spark, sf_mid):
    ri = CL.compare_clusterings(spark, sf_mid).first()
    assert ri.k == 3 and 0.0 <= ri.rand_index <= 1.0
    lines = [r.line for r in CL.cluster_report(spark, sf_mid).collect()]
    assert lines and all(line.count("\t") == 1 for line in lines)


def test_seeding_is_reproducible_and_checks_size(spark, sf_mid):
    a = [tuple(r) for r in CL.seed_centroids(spark, sf_mid, 3, seed=1).orderBy("cluster_id").collect()]
    b = [tuple(r) for r in CL.seed_centroids(spark, sf_mid, 3, seed=1).orderBy("cluster_id").collect()]
    assert a == b and len({r[1] for r in a}) == 3 and [r[0] for r in a] == [0, 1, 2]
    few = _points(spark, [(1, 1), (2, 2)])
    for points in (few, few.limit(0)):
        with pytest.raises(ValueError):
            K.seed_centroids(points, 3, seed=1).count()


def test_seeded_run_partitions_every_point(spark, sf_mid):
    centres = CL.kmeans_seeded_clusters(spark, sf_mid, seed=3).collect()
    assert 1 <= len(centres) <= 3
    assert sum(c.n_points for c in centres) == CL._points(spark, sf_mid).count()
    again = CL.kmeans_seeded_clusters(spark, sf_mid, seed=3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, centres))


def test_assignment_report_lines(spark, sf_mid):
    rows = CL.kmeans_assignment_report(spark, sf_mid).collect()
    assigned = {r.point_id: r.cluster_id for r in CL.kmeans_assignments(spark, sf_mid).collect()}
    assert len(rows) == len(assigned)
    for r in rows:
        cluster, coords = r.line.split("\t")
        assert int(cluster) == r.cluster_id == assigned[r.point_id]
        assert len(coords.split(",")) == 2


def test_stability_grid(spark, sf_small):
    rows = CL.kmeans_stability(spark, sf_small, ks=(2, 3), seeds=(1, 2, 3)).collect()
    assert {(r.k, r.seed_a, r.seed_b) for r in rows} == {(k, a, b) for k in (2, 3) for a, b in ((1, 2), (1, 3), (2, 3))}
    assert all(0.0 <= r.rand_index <= 1.0 for r in rows)


def test_runs_side_by_side_equal_separate_runs(spark, sf_small):
    points = CL._points(spark, sf_small)
    inits = {0: K.first_points(points, 3), 1: K.first_points(points, 2, largest=True)}
    together = K.kmeans_many(points, inits, 3)
    for run, init in inits.items():
        alone = K.kmeans(points, init, 3).centres
        assert [(c.cluster_id, c.n_points) for c in together[run]] == [(c.cluster_id, c.n_points) for c in alone]
        for a, b in zip(together[run], alone):
            assert a.center == pytest.approx(b.center, rel=1e-12)
    batched = {r.run_a: r.rand_index for r in K.rand_indices(points, together, [(0, 1)]).collect()}
    single = K.rand_index(K.assign_clusters(points, together[0]), K.assign_clusters(points, together[1])).first().rand_index
    assert batched[0] == pytest.approx(single)


def test_seeding_many_matches_one_at_a_time(spark, sf_small):
    points = CL._points(spark, sf_small)
    many = K.seed_many(points, 3, [5, 6])
    for seed in (5, 6):
        one = [tuple(r.center) for r in K.seed_centroids(points, 3, seed).orderBy("cluster_id").collect()]
        assert [c.center for c in many[seed]] == one
        assert [c.cluster_id for c in many[seed]] == [0, 1, 2]


def test_rand_indices_read_the_points_once(spark):
    points = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0]), (3, [9.0, 9.0])], "point_id long, features array<double>")
    near, far, other = K.Centre(0, (0.0, 0.0)), K.Centre(1, (9.0, 9.0)), K.Centre(1, (1.0, 0.0))
    found = K.rand_indices(points, {0: [near, far], 1: [near, other]}, [(0, 1)])
    assert found.inputFiles() and found.first().rand_index == pytest.approx(1 / 3)
