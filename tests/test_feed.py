"""Delivered-file validation against expected-result SQL and hand-made lines."""

from __future__ import annotations

import pytest

from basketry.plans import feed as FD
from basketry.sources import feed
from tests.oracle import assert_matches_sql

CASES = [
    (FD.feed_log_records, FD.FEED_LOG_RECORDS_SQL),
    (FD.feed_profile_records, FD.FEED_PROFILE_RECORDS_SQL),
    (FD.feed_rejected_lines, FD.FEED_REJECTED_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_expected_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_enriched_log_written_and_matches(spark, sf_mid, scratch_dir):
    got = FD.enrich_feed_log(spark, sf_mid, out_dir=scratch_dir)
    assert_matches_sql(got, FD.ENRICH_FEED_LOG_SQL, sf_mid)
    rejected = spark.read.parquet(f"{scratch_dir}/rejected")
    assert rejected.count() == FD.feed_rejected_lines(spark, sf_mid).count()


def test_line_rules(spark):
    lines = [
        ("a_log.csv", 1, "1,2,3,4,,1111,2"),  # empty brand is allowed
        ("a_log.csv", 2, "1,2,3,4,5,1111,2\r"),  # one trailing CR is dropped
        ("a_log.csv", 3, "1,2,3,4,5,1111,2\r\r"),  # a second CR is not
        ("a_log.csv", 4, " 1,2,3,4,5,1111,2"),  # padded
        ("a_log.csv", 5, "1,2,3,4,5,1111"),  # too few fields
        ("a_log.csv", 6, "1,2,3,4,5,1111,2,9"),  # too many
        ("a_log.csv", 7, "1,2,3,４,5,1111,2"),  # full-width digit
        ("a_log.csv", 8, "1,2,3,4,5,99999999999,2"),  # time_stamp overflows int
        ("a_log.csv", 9, ""),
        ("b_info.csv", 1, "7,,"),
        ("b_info.csv", 2, "7,3"),  # two fields only
        ("b_info.csv", 3, ",3,1"),  # user_id missing
        ("manifest.txt", 1, "whatever"),
    ]
    raw = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    logs = {r.line_no for r in feed.parse_records(raw, feed.LOG_RECORD).collect()}
    assert logs == {1, 2}
    profiles = [tuple(r) for r in feed.parse_records(raw, feed.PROFILE_RECORD).collect()]
    assert profiles == [("b_info.csv", 1, 7, None, None)]
    rejected = {(r.file_name, r.line_no) for r in feed.rejected_lines(raw).collect()}
    assert rejected == {("a_log.csv", n) for n in range(3, 10)} | {("b_info.csv", 2), ("b_info.csv", 3)}
