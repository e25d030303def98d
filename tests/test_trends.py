"""Sales trends, segments, sequences, friend measures, search and density clusters; small inputs are made up."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal

import numpy as np
import pytest

from basketry.operators import density, search, sequences, trends
from basketry.plans import buying, clusters, purchases

LOG = "user_id long, item_id long, cat_id long, merchant_id long, brand_id long, time_stamp int, action_type int"


def log(spark, rows):
    """A log of (user, category, merchant, day, action)."""
    return spark.createDataFrame([(u, 1, c, m, None, d, a) for u, c, m, d, a in rows], LOG)


def test_every_subtotal_of_the_cube_is_a_plain_count(spark, odd_dir):
    rows = [tuple(r) for r in purchases.purchases_cube(spark, odd_dir).collect()]
    finest = [r for r in rows if None not in r]
    for age, gender, cat, n in rows:
        assert n == sum(r[3] for r in finest if age in (None, r[0]) and gender in (None, r[1]) and cat in (None, r[2]))
    assert len({r[:3] for r in rows}) == len(rows)


def test_anomalies_count_days_without_rows(spark):
    # a purchase a day from 1 May to 28 May, none on the 29th, one on the 30th
    rows = [(1, 1, 9, 500 + d, 2) for d in (*range(1, 29), 30)] + [(1, 1, 8, 530, 0)]
    found = trends.sales_anomalies(log(spark, rows)).collect()
    assert [tuple(r) for r in found] == [(9, 529, 0, 1.0, 0.0)]


def test_exactly_three_deviations_are_no_anomaly(spark):
    # 14 days without and 14 with two sales: mean 1 and deviation 1, so 4 sales lie on the limit
    days = [(1, 1, m, 500 + d, 2) for m in (1, 2) for d in range(1, 29) if d % 2 for _ in range(2)]
    rows = days + [(1, 1, 1, 529, 2)] * 4 + [(1, 1, 2, 529, 2)] * 5
    assert [(r.merchant_id, r.sales) for r in trends.sales_anomalies(log(spark, rows)).collect()] == [(2, 5)]


def test_waiting_buyers_count_until_their_wait_ends(spark):
    # four buyers on 1 May: one returns after 2 days, one after 4, one has waited 4 days, and one came 3 days before the end
    rows = [(1, 1, 5, 501, 2), (1, 1, 5, 501, 2), (1, 1, 5, 503, 2), (2, 1, 5, 501, 2), (2, 1, 5, 505, 2), (3, 1, 5, 501, 2), (4, 1, 5, 502, 2), (9, 1, 5, 505, 0)]
    found = [tuple(r) for r in trends.return_curve(log(spark, rows)).orderBy("days").collect()]
    assert found == [(2, 4, 1, 0.25), (4, 2, 1, 1 - 0.75 * 0.5)]


def test_segments_are_close_to_their_means(spark, sf_mid, scratch_dir):
    table = buying.customer_segments(spark, sf_mid, scratch_dir).toPandas()
    assert set(table.segment) == set(range(5))
    assert (table.groupby(["n_purchases", "n_merchants", "days_since"]).segment.nunique() == 1).all()
    points = np.log(np.column_stack([table.n_purchases, table.n_merchants, 1 + table.days_since]))
    points /= points.std(0)
    means = np.array([points[table.segment == k].mean(0) for k in range(5)])
    apart = ((points[:, None] - means) ** 2).sum(2)
    assert (apart.argmin(1) == table.segment).mean() >= 0.99
    assert apart.min(1).sum() <= 0.3 * ((points - points.mean(0)) ** 2).sum()
    assert spark.read.parquet(f"{scratch_dir}/segments").agg({"n_buyers": "sum"}).first()[0] == len(table)


def test_sequences_match_brute_force(spark):
    pick = random.Random(5)
    histories = {u: {500 + d: {pick.randint(1, 4) for _ in range(pick.randint(1, 2))} for d in range(1, pick.randint(2, 5))} for u in range(20)}
    rows = [(u, c, 1, d, 2) for u, days in histories.items() for d, cats in days.items() for c in cats] * 2
    found = {tuple(map(tuple, r.pattern)): r.n_users for r in sequences.frequent_sequences(log(spark, rows + [(99, 1, 1, 501, 0)]), 0.2).collect()}
    sets = [s for n in (1, 2) for s in itertools.combinations(range(1, 5), n)]

    def contains(history, pattern):
        at = 0
        for day in sorted(history):
            at += at < len(pattern) and set(pattern[at]) <= history[day]
        return at == len(pattern)

    counts = {p: sum(contains(h, p) for h in histories.values()) for size in (2, 3, 4) for p in itertools.product(sets, repeat=size)}
    assert found == {p: n for p, n in counts.items() if n >= 4}


def test_index_answers_further_searches(spark):
    docs = spark.createDataFrame([(1, "Amber, amber and birch"), (2, "birch cedar"), (3, None), (4, "12 a"), (5, "cedar Cedar CEDAR")], "doc_id long, text string")
    index = search.word_index(docs)
    assert search.collection_size(index).first() == (4, 9 / 4)
    asked = spark.createDataFrame([(1, "AMBER!"), (2, "cedar or birch"), (3, "nothing")], "item_id long, text string")
    found = search.search(index, search.collection_size(index), asked, k=2).orderBy("item_id", "rank").collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in found] == [(1, 1, 1), (2, 1, 2), (2, 2, 5)]


def brute_clusters(points: dict[int, tuple[Decimal, Decimal]]) -> dict[int, tuple]:
    near = {i: [j for j, q in points.items() if (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2 <= 1] for i, p in points.items()}
    core = {i for i, js in near.items() if len(js) >= 4}
    label: dict[int, int] = {}
    for i in sorted(core):
        waiting = [i] if i not in label else []
        while waiting:
            if (j := waiting.pop()) not in label:
                label[j] = i
                waiting += [k for k in near[j] if k in core]
    return {i: (label[i] if i in core else min((label[j] for j in near[i] if j in core), default=None), i in core) for i in points}


def test_density_clusters_match_brute_force(spark):
    pick, lines = random.Random(8), []
    for centre in (-3, 0, 1.9, 4):  # dense groups, some just too far apart to touch
        lines += [f"{centre + pick.randint(-45, 45) / 100:.2f},{pick.randint(-40, 40) / 100:.2f}" for _ in range(60)]
    lines += [f"{pick.randint(-80, 80) / 10} {pick.randint(-80, 80) / 10}" for _ in range(250)]
    lines += ["20,20", "20,21", "21,20", "20,19", "19,20", "21.0000000000000001,21", "30,30", "30,30", "30,30", "30,30", "40,40", "40,40", "40,40"]
    table = spark.createDataFrame(list(enumerate([*lines, "", "1,2,3", "NaN,1"])), "point_id long, line string")
    points = {i: tuple(map(Decimal, line.replace(",", " ").split())) for i, line in enumerate(lines)}
    found = {r.point_id: (r.cluster_id, r.is_core) for r in density.density_clusters(density.exact_points(table)).collect()}
    assert found == brute_clusters(points)


def test_density_job_keeps_every_point(spark, sf_small):
    found = clusters.density_clusters(spark, sf_small)
    assert found.count() == clusters.parse_points(spark, sf_small).count() == found.select("point_id").distinct().count()
