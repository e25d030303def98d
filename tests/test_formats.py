"""Every report line layout against literal expected lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.functions import formats


def test_report_layouts(spark):
    row = spark.createDataFrame(
        [(1, 123, 45, "abc", 7, "10", "9", ["x", "y"], 2, [1.5, -2.0])],
        "rank int, item_id long, popularity long, word string, n long, person_a string, person_b string, "
        "friends array<string>, cluster_id int, center array<double>",
    ).withColumn("merchant_id", F.col("item_id"))
    got = row.select(
        formats.item_line().alias("item"),
        formats.merchant_line().alias("merchant"),
        formats.word_line().alias("word"),
        formats.tuple_line().alias("tuple"),
        formats.pair_line().alias("pair"),
        formats.centre_line().alias("centre"),
    ).first()
    assert got.item == "1\tItem:123 Popularity:45"
    assert got.merchant == "1\tMerchant:123 Popularity:45"
    assert got.word == "1\tword:abc times:7"
    assert got.tuple == "(123,45)"
    assert got.pair == "[10,9],\t[x,y]"
    assert got.centre == "2\t1.5,-2.0"
