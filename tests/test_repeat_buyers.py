"""Repeat-buyer preparation and features against expected-result SQL and hand-worked cases."""

from __future__ import annotations

import pytest

from basketry.operators import features as FT
from basketry.plans import repeat_buyers as RB
from tests.oracle import assert_matches_sql

CASES = [
    (RB.build_pair_features_frame, RB.BUILD_PAIR_FEATURES_SQL),
    (RB.pair_purchase_count, RB.PAIR_PURCHASE_COUNT_SQL),
    (RB.pair_cart_share, RB.PAIR_CART_SHARE_SQL),
    (RB.pair_favourite_share, RB.PAIR_FAVOURITE_SHARE_SQL),
    (RB.pair_click_share, RB.PAIR_CLICK_SHARE_SQL),
    (RB.feature_table, RB.FEATURE_TABLE_SQL),
    (RB.repeat_buyer_rate_by_age, RB.REPEAT_BUYER_RATE_BY_AGE_SQL),
    (RB.profile_null_counts, RB.PROFILE_NULL_COUNTS_SQL),
    (RB.profile_validity_flags, RB.PROFILE_VALIDITY_FLAGS_SQL),
    (RB.pair_category_count, RB.PAIR_CATEGORY_COUNT_SQL),
    (RB.merchant_category_count, RB.MERCHANT_CATEGORY_COUNT_SQL),
    (RB.merchant_assortment, RB.MERCHANT_ASSORTMENT_SQL),
    (RB.merchant_buyers, RB.MERCHANT_BUYERS_SQL),
    (RB.merchant_competitor_sum, RB.MERCHANT_COMPETITOR_SUM_SQL),
    (RB.merchant_buyer_profile, RB.MERCHANT_BUYER_PROFILE_SQL),
    (RB.pair_profile_distance, RB.PAIR_PROFILE_DISTANCE_SQL),
    (RB.build_test_features, RB.TEST_FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_expected_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_written_tables_round_trip(spark, sf_mid, scratch_dir):
    assert_matches_sql(RB.prepare_train_pairs(spark, sf_mid, f"{scratch_dir}/train"), RB.PREPARE_TRAIN_PAIRS_SQL, sf_mid)
    assert_matches_sql(RB.prepare_test_pairs(spark, sf_mid, f"{scratch_dir}/test"), RB.PREPARE_TEST_PAIRS_SQL, sf_mid)
    report = {r.column_name: (r.n_null, r.n_rows) for r in spark.read.parquet(f"{scratch_dir}/test/null_report").collect()}
    assert set(report) == {"user_id", "merchant_id", "label", "age_range", "gender"}
    assert report["label"][0] == report["label"][1]
    assert_matches_sql(RB.build_pair_features(spark, sf_mid, f"{scratch_dir}/pf"), RB.BUILD_PAIR_FEATURES_SQL, sf_mid)
    table = RB.build_feature_table(spark, sf_mid, f"{scratch_dir}/ft")
    assert_matches_sql(table, RB.FEATURE_TABLE_SQL, sf_mid)
    assert spark.read.text(f"{scratch_dir}/ft").count() == table.count()


def _log(spark, rows):
    return spark.createDataFrame(rows, "user_id long, item_id long, cat_id long, merchant_id long, brand_id long, time_stamp int, action_type int")


def test_cart_share_hand_case(spark):
    # user 1 carts once at A (10) and three times at B (20); user 2 never carts
    log = _log(spark, [(1, 1, 1, 10, 1, 511, 1)] + [(1, 2, 1, 20, 1, 511, 1)] * 3 + [(2, 3, 1, 10, 1, 511, 0)])
    pairs = spark.createDataFrame([(1, 10), (2, 10)], "user_id long, merchant_id long")
    c = FT.pair_counts(pairs, FT.log_activity(log))
    got = {r.user_id: r.s for r in c.select("user_id", FT.share("carts", "user_carts").alias("s")).collect()}
    assert got == {1: 0.25, 2: 0.0}


def test_click_fill_hand_case(spark):
    # user 1 clicks 4 times at A (10); user 2 clicks once at B (20); pairs (1, A) and (2, A)
    log = _log(spark, [(1, 1, 1, 10, 1, 511, 0)] * 4 + [(2, 2, 1, 20, 1, 511, 0), (1, 1, 1, 10, 1, 511, 2), (2, 1, 1, 10, 1, 511, 2)])
    info = spark.createDataFrame([(1, 3, 0), (2, 4, 1)], "user_id long, age_range int, gender int")
    pairs = spark.createDataFrame([(1, 10), (2, 10)], "user_id long, merchant_id long")
    got = {r.user_id: r.per_click for r in FT.pair_features(pairs, FT.log_activity(log), FT.merchant_assortment(log), info).collect()}
    assert got == {1: 1.0, 2: 4.0}


def test_competitors_hand_case(spark):
    # A sells (c1, b1) and (c2, b1); B sells (c1, b1); C sells (c1, NULL)
    log = _log(spark, [(1, 1, 1, 100, 1, 511, 0), (1, 2, 2, 100, 1, 511, 0), (1, 3, 1, 200, 1, 511, 0), (1, 4, 1, 300, None, 511, 0)])
    got = {r.merchant_id: r.sum_com for r in FT.merchant_competitors(log).collect()}
    assert got == {100: 3, 200: 2, 300: 0}


def test_buyer_profile_and_distance_hand_case(spark):
    # buyers with age codes 2 (three purchases), 4 and 0 at merchant 7
    log = _log(spark, [(1, 1, 1, 7, 1, 511, 2)] * 3 + [(2, 1, 1, 7, 1, 511, 2), (3, 1, 1, 7, 1, 511, 2)])
    info = spark.createDataFrame([(1, 2, 0), (2, 4, 1), (3, 0, 1)], "user_id long, age_range int, gender int")
    profile = FT.merchant_profile(FT.merchant_buyers(log), info)
    prof = profile.first()
    assert prof.mean_age == 3.0
    rows = info.withColumn("merchant_id", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(7).cast("long"))
    dist = {r.user_id: r.age_dis for r in FT.profile_distance(rows.join(profile, "merchant_id")).collect()}
    assert dist == {1: -1.0, 2: 1.0, 3: None}


def test_features_derive_from_the_stored_summaries(spark, sf_small):
    summary = RB.summarise_log(spark, sf_small)
    for frame in (RB.feature_table(spark, sf_small, summary), RB.scoring_feature_table(spark, sf_small, summary)):
        assert not any("user_log.parquet" in f for f in frame.inputFiles())


def test_summary_merges_what_no_pair_needs(spark, tmp_path):
    # user 1 is paired with merchants 10 and 20 and clicks at 48 others too; users 2-50 have no pair and buy at 10
    rows = [(1, m, m, m, 1, 511, 0) for m in range(10, 60)] + [(1, 10, 10, 10, 1, 511, 2)]
    rows += [(u, 10, 10, 10, 1, 511, a) for u in range(2, 51) for a in (0, 2)]
    _log(spark, rows).write.parquet(f"{tmp_path}/user_log.parquet")
    spark.range(1, 51).selectExpr("id AS user_id", "IF(id = 1, 8, 1) AS age_range", "1 AS gender").write.parquet(f"{tmp_path}/user_info.parquet")
    spark.createDataFrame([(1, 10, 1), (1, 20, 0)], "user_id long, merchant_id long, label int").write.parquet(f"{tmp_path}/train_pairs.parquet")
    spark.createDataFrame([], "user_id long, merchant_id long, label int").write.parquet(f"{tmp_path}/test_pairs.parquet")
    summary = RB.summarise_log(spark, str(tmp_path))
    kept = {(r.user_id, r.merchant_id, r.clicks) for r in summary.activity.collect()}
    assert kept == {(1, 10, 1), (1, 20, 1), (1, None, 48)}
    assert_matches_sql(RB.build_pair_features_frame(spark, str(tmp_path), summary), RB.BUILD_PAIR_FEATURES_SQL, str(tmp_path))
