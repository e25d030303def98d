"""Retention, conversion, baskets, recommendations, and running sums."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from basketry.operators import baskets, carts, recommend
from basketry.operators.features import MODEL_INPUTS, feature_shift
from basketry.operators.running import running_sums
from basketry.plans import buying

LOG = "user_id long, item_id long, cat_id long, merchant_id long, brand_id long, time_stamp int, action_type int"


def test_retention_and_conversion_hand_case(spark):
    rows = [(1, 10, 5, 7, None, 601, 2), (1, 10, 5, 7, None, 601, 2), (1, 10, 5, 7, None, 803, 2), (2, 10, 5, 7, None, 630, 2), (2, 10, 5, 7, None, 701, 0)]
    log = spark.createDataFrame(rows, LOG)
    assert sorted(map(tuple, baskets.merchant_retention(log).collect())) == [(7, 6, 6, 2, 1.0), (7, 6, 8, 1, 0.5)]
    # user 2 clicked after buying
    assert [tuple(r) for r in baskets.category_conversion(log).collect()] == [(5, 0, 1, 0, 0.0)]


def test_carts_bought_after_a_week_are_recovered(spark):
    # cart, then purchase: after 7 days (not left), after 8 days, never; the last cart is too new to judge
    rows = [(1, 601, 1), (1, 608, 2), (2, 601, 1), (2, 609, 2), (3, 601, 1), (4, 620, 1), (5, 625, 0), (None, 601, 1)]
    log = spark.createDataFrame([(u, 1, 1, 7, None, day, action) for u, day, action in rows], LOG)
    assert [tuple(r) for r in carts.cart_recovery(carts.cart_days(log)).collect()] == [(7, 2, 1, 0.5, 8.0)]
    assert carts.cart_recovery(carts.cart_days(log.limit(0))).isEmpty()


def test_large_baskets_are_split_without_loss(spark):
    log = spark.createDataFrame([(1, i, 1, 1, None, 601, 2) for i in range(30)], LOG)
    pairs = baskets.items_bought_together(log, bucket=7).collect()
    assert len({(r.item_a, r.item_b) for r in pairs}) == len(pairs) == 30 * 29 // 2
    assert {(r.n_baskets, r.lift) for r in pairs} == {(1, 1.0)}


def test_running_sums_over_many_parts(spark):
    rows = spark.range(1000).select((F.col("id") % 2).alias("g"), "id", F.lit(1).cast("long").alias("n"))
    sums = running_sums(rows, ["g"], "id", ["n"], "running_test").collect()
    assert len(sums) == 1000 and all(r.n == r.id // 2 + 1 for r in sums)


def test_feature_shift_of_an_empty_side(spark):
    rows = spark.createDataFrame([tuple(map(float, range(9)))], ", ".join(f"{c} double" for c in MODEL_INPUTS))
    assert {(r.test_mean, r.max_gap) for r in feature_shift(rows, rows.limit(0)).collect()} == {(None, None)}
    assert {r.max_gap for r in feature_shift(rows, rows).collect()} == {0.0}
    assert feature_shift(rows.limit(0), rows.limit(0)).count() == 9


def test_recommendations_are_new_complete_and_personal(spark, scratch_dir, tmp_path_factory):
    # two groups of buyers, each with 12 merchants of its own; user 100 bought everywhere but at merchant 0
    rows = [(u, 1, 1, m, None, 601, 2) for u in range(40) for m in range(u % 2, 24, 2) if (u // 2 + m // 2) % 6]
    rows += [(100, 1, 1, m, None, 601, 2) for m in range(1, 24)]
    data_dir = str(tmp_path_factory.mktemp("log"))
    spark.createDataFrame(rows, LOG).write.parquet(f"{data_dir}/user_log.parquet")
    got = buying.recommend_merchants(spark, data_dir, out_dir=scratch_dir).collect()
    bought = {(r[0], r[3]) for r in rows}
    lists = {}
    for r in sorted(got, key=lambda r: (r.user_id, r.rank)):
        lists.setdefault(r.user_id, []).append(r)
    assert not bought & {(r.user_id, r.merchant_id) for r in got}
    for user in {r[0] for r in rows}:
        found = lists[user]
        assert [r.rank for r in found] == list(range(1, min(10, 24 - sum(u == user for u, _ in bought)) + 1))
        assert len({r.merchant_id for r in found}) == len(found)
        assert all(a.score >= b.score for a, b in zip(found, found[1:]))
        if user < 100:
            assert found[0].merchant_id % 2 == user % 2
    held = spark.read.parquet(f"{scratch_dir}/held_out").first()
    assert held.n_held_out > 0 and held.share > 0.5
    assert recommend.ALSModel.load(f"{scratch_dir}/model").rank == 8


def test_no_purchases_give_no_recommendations(spark, tmp_path_factory, scratch_dir):
    data_dir = str(tmp_path_factory.mktemp("log"))
    spark.createDataFrame([(1, 1, 1, 1, None, 601, 0)], LOG).write.parquet(f"{data_dir}/user_log.parquet")
    assert buying.recommend_merchants(spark, data_dir, out_dir=scratch_dir).isEmpty()


def test_merchants_with_long_factors_settle_the_recommendations(spark):
    # merchant m has a factor of 1 / (m + 1): user 1 likes long ones, user 2 dislikes them, user 3 bought at the ten longest
    merchants = spark.createDataFrame([(m, [1.0 / (m + 1), 0.0]) for m in range(100)], "id int, features array<float>")
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [1.0, 0.0])], "id int, features array<float>")
    known = spark.createDataFrame([(1, 1), (1, 70), (2, 5)] + [(3, m) for m in range(10)], "user int, merchant int")
    model = SimpleNamespace(userFactors=users, itemFactors=merchants)
    found = {r.user: r for r in recommend.search_leading(model, known, 3, 10).collect()}
    assert {u: r.settled for u, r in found.items()} == {1: True, 2: False, 3: False}
    assert found[1].merchant == [0, 2, 3] and found[1].score == pytest.approx([1, 1 / 3, 1 / 4])
    assert found[3].merchant == []
    everywhere = {r.user: r for r in recommend.search_leading(model, known, 3, 100).collect()}
    assert all(r.settled for r in everywhere.values())
    assert everywhere[2].merchant == [99, 98, 97] and everywhere[3].merchant == [10, 11, 12]


def test_unsettled_users_are_compared_with_every_merchant(spark):
    rows = [(u, m, 1 + (u + m) % 3) for m in range(30) for u in range(1, 90) if (u * 7 + m * 11) % 90 < 90 // (m + 1)]
    known = spark.createDataFrame(rows + [(0, m, 1) for m in range(27)], "user int, merchant int, n long").cache()
    model = recommend.fit_interests(known, seed=1)
    complete, pruned = (
        {(r.user, r["rank"]): (r.merchant, pytest.approx(r.score, abs=1e-6)) for r in found.collect()}
        for found in (recommend.recommend_from_all(model, known, 3), recommend.recommend_new(model, known, 3, leading=10))
    )
    assert pruned == complete and sum(user == 0 for user, _ in complete) == 3
