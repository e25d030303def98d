"""Sale-day popularity and demographics against expected-result SQL and hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from basketry.operators import popularity, ranking
from basketry.plans import purchases as P
from tests.oracle import assert_matches_sql

CASES = [
    (P.sale_day_item_popularity, P.SALE_DAY_ITEM_POPULARITY_SQL),
    (P.sale_day_merchant_popularity, P.SALE_DAY_MERCHANT_POPULARITY_SQL),
    (P.sale_day_item_report, P.SALE_DAY_ITEM_REPORT_SQL),
    (P.sale_day_merchant_report, P.SALE_DAY_MERCHANT_REPORT_SQL),
    (P.sale_day_item_tuples, P.SALE_DAY_ITEM_TUPLES_SQL),
    (P.top_items_by_age_band, P.TOP_ITEMS_BY_AGE_BAND_SQL),
    (P.join_log_profiles, P.JOIN_LOG_PROFILES_SQL),
    (P.sale_day_purchases_by_gender, P.SALE_DAY_PURCHASES_BY_GENDER_SQL),
    (P.sale_day_gender_ratio, P.SALE_DAY_GENDER_RATIO_SQL),
    (P.sale_day_purchases_by_age, P.SALE_DAY_PURCHASES_BY_AGE_SQL),
    (P.sale_day_age_share, P.SALE_DAY_AGE_SHARE_SQL),
    (P.merchant_scorecard, P.MERCHANT_SCORECARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sql, sf_mid)


def test_ranked_jobs_write_reports(spark, sf_mid, scratch_dir):
    items = P.top_sale_day_items(spark, sf_mid, out_dir=f"{scratch_dir}/items")
    assert_matches_sql(items, P.TOP_SALE_DAY_ITEMS_SQL, sf_mid)
    lines = [r.value for r in spark.read.text(f"{scratch_dir}/items").collect()]
    first = items.orderBy("rank").first()
    assert lines[0] == f"1\tItem:{first.item_id} Popularity:{first.popularity}"
    merchants = P.top_young_merchants(spark, sf_mid, out_dir=f"{scratch_dir}/merchants")
    assert_matches_sql(merchants, P.TOP_YOUNG_MERCHANTS_SQL, sf_mid)
    assert spark.read.text(f"{scratch_dir}/merchants").count() == merchants.count()


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_expected_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_carts_count_once_per_user(spark):
    # one user buys item 7 twice, carts it twice, favourites it twice, clicks item 8
    rows = [Row(user_id=1, item_id=7, time_stamp=1111, action_type=a) for a in (2, 2, 1, 1, 3, 3)]
    rows.append(Row(user_id=1, item_id=8, time_stamp=1111, action_type=0))
    log = spark.createDataFrame(rows)
    got = {r.item_id: r.popularity for r in popularity.key_popularity(log, "item_id").collect()}
    assert got == {7: 4}


def test_rank_ties_break_by_key(spark):
    scores = spark.createDataFrame([(10, 3), (9, 3), (4, 5)], "key long, score long")
    top = ranking.rank_top(scores, "score", "key", k=2).orderBy("rank").collect()
    assert [(r.rank, r.key) for r in top] == [(1, 4), (2, 9)]


def test_tuple_layout(spark):
    from basketry.functions.formats import tuple_line

    df = spark.createDataFrame([(123, 45)], "item_id long, popularity long")
    assert df.select(tuple_line().alias("l")).first().l == "(123,45)"


def test_ranking_includes_rows_delivered_since_the_last_call(spark, sf_small, tmp_path):
    import shutil

    lake = tmp_path / "lake"
    (lake / "user_log.parquet").mkdir(parents=True)
    shutil.copy(f"{sf_small}/user_info.parquet", lake)
    shutil.copy(f"{sf_small}/user_log.parquet", lake / "user_log.parquet" / "part-1.parquet")
    before = {r.item_id: r.popularity for r in P.top_sale_day_items(spark, str(lake)).collect()}
    shutil.copy(f"{sf_small}/user_log.parquet", lake / "user_log.parquet" / "part-2.parquet")
    after = {r.item_id: r.popularity for r in P.top_sale_day_items(spark, str(lake)).collect()}
    assert sum(after.values()) > sum(before.values())
