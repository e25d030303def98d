"""Physical-plan properties: pushdown, pruning, top-k operators, no Python in the plan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from basketry.operators import carts, components, features, search
from basketry.operators.profiles import enrich_log
from basketry.plans import activity, feed, purchases, repeat_buyers, words

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_sale_day_filter_reaches_the_scan_and_columns_are_pruned(spark, sf_small):
    text = plan(purchases.sale_day_item_report(spark, sf_small))
    log_scan = [block for block in text.split("\n\n") if "user_log.parquet" in block and "Scan parquet" in block][0]
    assert "EqualTo(time_stamp,1111)" in log_scan
    assert "In(action_type, [1,2,3])" in log_scan
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,time_stamp:int,action_type:int>" in log_scan
    assert "TakeOrderedAndProject" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, sf_small):
    text = plan(words.top_words_per_file(spark, sf_small))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_every_aggregate_is_partial_before_its_shuffle(spark, sf_small):
    text = plan(purchases.merchant_scorecard(spark, sf_small))
    assert text.count("partial_") >= 3


@pytest.fixture()
def skewed_joins(spark):
    """Tiny thresholds stand in for a cluster where both sides of a join are too big to broadcast."""
    confs = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in confs}
    for k, v in confs.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _hot(spark, n: int, *columns: str):
    """``n`` rows in which the key ``hot`` is 1 for a third of all, and spread over 500 values otherwise."""
    rows = spark.range(n).select("id", F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 500).cast("long").alias("hot"))
    return rows.selectExpr(*columns)


def _split(df) -> bool:
    df.collect()
    return "SortMergeJoin(skew=true" in plan(df)


def test_hot_user_join_is_split_by_adaptive_execution(spark, skewed_joins):
    log = _hot(spark, 30000, "hot AS user_id", "id AS item_id", "1L AS cat_id", "1L AS merchant_id", "NULL::bigint AS brand_id", "1111 AS time_stamp", "2 AS action_type")
    info = spark.range(500).selectExpr("id AS user_id", "3 AS age_range", "1 AS gender")
    joined = enrich_log(log, info)
    assert len(joined.collect()) == 30000
    assert "SortMergeJoin(skew=true)" in plan(joined)


def test_common_brand_is_split(spark, skewed_joins):
    sold = _hot(spark, 30000, "id AS merchant_id", "7L AS cat_id", "hot AS brand_id")
    assert _split(features.branded_competitor_sums(sold))


def test_pairs_of_a_large_merchant_are_split(spark, skewed_joins, tmp_path):
    _hot(spark, 30000, "id AS user_id", "hot AS merchant_id", "1 AS label").write.parquet(f"{tmp_path}/train_pairs.parquet")
    spark.range(30000).selectExpr("id AS user_id", "3 AS age_range", "1 AS gender").write.parquet(f"{tmp_path}/user_info.parquet")
    log = spark.range(500).selectExpr("id AS user_id", "id AS item_id", "1L AS cat_id", "id AS merchant_id", "NULL::bigint AS brand_id", "1111 AS time_stamp", "2 AS action_type")
    log.write.parquet(f"{tmp_path}/user_log.parquet")
    assert _split(repeat_buyers.pair_profile_distance(spark, str(tmp_path)))


def test_node_with_very_many_links_is_split(spark, skewed_joins):
    links = _hot(spark, 30000, "id + 500 AS a", "hot AS b")
    assert _split(components._large_star(links, "hot_links"))
    assert _split(components._small_star(links.selectExpr("b AS a", "-a AS b"), "hot_links"))



def test_log_is_counted_before_its_only_shuffle(spark, sf_small):
    from basketry.operators import features as FT
    from basketry.sources.tables import read_table

    text = plan(FT.log_activity(read_table(spark, sf_small, "user_log")))
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 1
    assert text.count("partial_") >= 4


def test_single_features_read_only_their_action(spark, sf_small):
    scans = [b for b in plan(repeat_buyers.pair_purchase_count(spark, sf_small)).split("\n\n") if "user_log.parquet" in b]
    assert scans and all("EqualTo(action_type,2)" in b for b in scans)


def test_rejected_lines_take_one_scan(spark, sf_small):
    text = plan(feed.feed_rejected_lines(spark, sf_small))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_seeding_many_runs_limits_each_seed_before_the_shuffle(spark, sf_small):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from basketry.plans import clusters

    points = clusters._points(spark, sf_small)
    keyed = points.select(
        "point_id", F.explode(F.array(*[F.struct(F.lit(s).alias("seed"), F.xxhash64("point_id", F.lit(s)).alias("h")) for s in (1, 2)])).alias("x")
    )
    order = Window.partitionBy("x.seed").orderBy(F.col("x.h"), F.col("point_id"))
    text = plan(keyed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 3))
    assert "WindowGroupLimit" in text and "Partial" in text


def _parts(df) -> int:
    """Partitions of the exchange by key that feeds the result."""
    return max(int(n) for n in re.findall(r"hashpartitioning\([^)]*?, (\d+)\), REPARTITION_BY_NUM", plan(df)))


def test_more_pairs_are_counted_in_more_parts(spark):
    log = spark.range(1_200_000).selectExpr("id AS user_id", "1L AS merchant_id", "2L AS cat_id", "0 AS action_type")
    assert _parts(features.pair_categories(log)) == 3


def test_more_cart_days_are_summed_up_in_more_parts(spark):
    log = spark.range(1_200_000).selectExpr("id AS user_id", "1L AS merchant_id", "101 AS time_stamp", "1 AS action_type")
    assert _parts(carts.cart_days(log)) == 3


def test_long_texts_are_indexed_in_more_parts(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "repeat('amber birch ', 50000) AS text")
    assert _parts(search.word_index(docs)) == 3


def _meeting(spark):
    """1,500 persons who all list one friend: 1.1 million pairs."""
    return spark.range(1500).selectExpr("cast(id AS string) AS person", "'star' AS friend")
