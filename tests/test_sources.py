"""Round trips of the file readers and writers, including awkward values."""

from __future__ import annotations

import pytest

from basketry.operators.profiles import fill_mean
from basketry.sources.files import read_corpus, read_delimited
from basketry.sources.sinks import read_written_table, write_report, write_table
from basketry.sources.tables import USER_INFO, USER_LOG, read_table


def test_table_round_trip_keeps_nulls(spark, sf_small, scratch_dir):
    log = read_table(spark, sf_small, "user_log")
    write_table(log, f"{scratch_dir}/log")
    back = read_written_table(spark, f"{scratch_dir}/log", USER_LOG)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, log.collect()))
    assert back.where("brand_id IS NULL").count() == log.where("brand_id IS NULL").count()


def test_single_file_and_other_separator(spark, sf_small, scratch_dir):
    info = read_table(spark, sf_small, "user_info")
    write_table(info, f"{scratch_dir}/info", sep=" ", single_file=True)
    assert len(spark.read.text(f"{scratch_dir}/info").inputFiles()) == 1
    back = read_delimited(spark, f"{scratch_dir}/info", USER_INFO, sep=" ")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, info.collect()), key=str)


def test_corpus_reader_and_ordered_report(spark, scratch_dir):
    # made-up text files for the test
    with open(f"{scratch_dir}/a.txt", "w") as fh:
        fh.write("first line\nsecond line\n\nlast\n")
    with open(f"{scratch_dir}/b.txt", "w") as fh:
        fh.write("other file")
    lines = read_corpus(spark, [f"{scratch_dir}/a.txt", f"{scratch_dir}/b.txt"])
    got = sorted((r.file_name, r.text) for r in lines.collect())
    assert got == [("a.txt", ""), ("a.txt", "first line"), ("a.txt", "last"), ("a.txt", "second line"), ("b.txt", "other file")]
    ranked = spark.createDataFrame([(i, f"line {i}") for i in range(1, 51)], "rank int, line string")
    write_report(ranked, f"{scratch_dir}/report", order_by="rank", single_file=True)
    assert [r.value for r in spark.read.text(f"{scratch_dir}/report").collect()] == [f"line {i}" for i in range(1, 51)]


def test_fill_mean_uses_double_means(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert [r.x for r in fill_mean(df, ["x"]).collect()] == [1.0, 2.0, 1.5]
    empty = spark.createDataFrame([(None,)], "x int")
    assert [r.x for r in fill_mean(empty, ["x"]).collect()] == [None]


@pytest.mark.parametrize("sep", [",", "\t"])
def test_delimited_reader_reads_short_rows_as_nulls(spark, scratch_dir, sep):
    with open(f"{scratch_dir}/p.csv", "w") as fh:
        fh.write(sep.join(["1", "3", "0"]) + "\n" + sep.join(["2", "", ""]) + "\n" + "3\n")
    got = sorted(map(tuple, read_delimited(spark, f"{scratch_dir}/p.csv", USER_INFO, sep=sep).collect()))
    assert got == [(1, 3, 0), (2, None, None), (3, None, None)]


def test_routed_files_and_checked_read(spark, scratch_dir):
    # made-up delivery files for the test
    import os

    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/b1_log.csv", "w") as fh:
        fh.write("1,2,3,4,,1111,2\n1;2;3;4;5;1111;2\n")
    with open(f"{scratch_dir}/in/b1_info.csv", "w") as fh:
        fh.write("1,3,0\n")
    with open(f"{scratch_dir}/in/manifest.txt", "w") as fh:
        fh.write("b1_log.csv\n")
    from pyspark.sql import functions as F

    from basketry.sources import feed
    from basketry.sources.files import read_routed_files

    routed = read_routed_files(spark, f"{scratch_dir}/in", ["_log.csv", "_info.csv"])
    assert routed["_log.csv"].count() == 2 and routed["_info.csv"].count() == 1
    lines = routed["_log.csv"].withColumn("line_no", F.lit(0).cast("long"))
    good, bad = feed.read_checked(lines, feed.LOG_RECORD)
    assert good.count() == 1 and bad.count() == 1


def test_external_table_registration(spark, sf_small):
    from basketry.sources.catalog import register_external_table

    t = register_external_table(spark, "t_db", "t_info", f"{sf_small}/user_info.parquet", USER_INFO)
    assert t.count() == read_table(spark, sf_small, "user_info").count()
    assert spark.sql("SELECT count(*) FROM t_db.t_info").first()[0] == t.count()
