"""Streaming jobs: final results equal the batch jobs, across batches and restarts."""

from __future__ import annotations

import glob
import os
import re

import pytest

from basketry.plans import feed as FD
from basketry.plans import purchases as P
from basketry.plans import students as ST
from basketry.plans import words as WD
from basketry.streaming import jobs as S
from tests.oracle import normalise


def _deliver(spark, src_dir: str, name: str, dest: str, parts: int, start: int = 0, stop: int | None = None) -> None:
    """Copy table ``name`` into ``dest`` as ``parts`` files named <name>_partNN.parquet."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    chunks = df.randomSplit([1.0] * parts, seed=11)
    for i, chunk in enumerate(chunks[start:stop], start=start):
        tmp = f"{dest}/.staging_{name}_{i}"
        chunk.coalesce(1).write.mode("overwrite").parquet(tmp)
        (part,) = glob.glob(f"{tmp}/*.parquet")
        os.rename(part, f"{dest}/{name}_part{i:02d}.parquet")


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def _same(a, b):
    assert _rows(a) == _rows(b)


@pytest.fixture()
def delivery(tmp_path):
    d = tmp_path / "incoming"
    d.mkdir()
    return str(d)


def test_daily_counts_resume_without_double_counting(spark, sf_small, delivery, scratch_dir):
    _deliver(spark, sf_small, "user_log", delivery, 3, 0, 2)
    S.stream_daily_action_counts(spark, delivery, out_dir=f"{scratch_dir}/job", max_files_per_trigger=1)
    _deliver(spark, sf_small, "user_log", delivery, 3, 2, 3)
    got = S.stream_daily_action_counts(spark, delivery, out_dir=f"{scratch_dir}/job", max_files_per_trigger=1)
    want = spark.read.parquet(f"{sf_small}/user_log.parquet").groupBy("time_stamp", "action_type").count()
    _same(got, want.withColumnRenamed("count", "n"))


def test_replayed_batch_changes_nothing(spark, sf_small, delivery, scratch_dir):
    _deliver(spark, sf_small, "user_log", delivery, 2)
    job = f"{scratch_dir}/job"
    first = _rows(S.stream_daily_action_counts(spark, delivery, out_dir=job, max_files_per_trigger=1))
    # forget that the last batch was committed, as if the job died before recording it
    commits = sorted(glob.glob(f"{job}/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = _rows(S.stream_daily_action_counts(spark, delivery, out_dir=job, max_files_per_trigger=1))
    assert again == first


def test_sale_day_popularity_matches_batch(spark, sf_small, delivery, scratch_dir):
    _deliver(spark, sf_small, "user_log", delivery, 3)
    got = S.stream_sale_day_item_popularity(spark, delivery, out_dir=f"{scratch_dir}/job", max_files_per_trigger=1)
    _same(got, P.sale_day_item_popularity(spark, sf_small))


def test_word_counts_match_batch(spark, sf_small, delivery, scratch_dir):
    _deliver(spark, sf_small, "corpus_lines", delivery, 2)
    got = S.stream_word_counts(spark, delivery, out_dir=f"{scratch_dir}/job", max_files_per_trigger=1)
    _same(got, WD.corpus_word_counts(spark, sf_small))


def test_feed_ingest_keeps_each_valid_line_once(spark, sf_small, delivery, scratch_dir):
    _deliver(spark, sf_small, "raw_feed", delivery, 3, 0, 1)
    S.stream_feed_ingest(spark, delivery, out_dir=f"{scratch_dir}/job", max_files_per_trigger=1)
    _deliver(spark, sf_small, "raw_feed", delivery, 3, 1, 3)
    got = S.stream_feed_ingest(spark, delivery, out_dir=f"{scratch_dir}/job", max_files_per_trigger=1)
    _same(got, FD.feed_log_records(spark, sf_small))
    rejected = spark.read.parquet(f"{scratch_dir}/job/rejected")
    batch_rejected = FD.feed_rejected_lines(spark, sf_small).where("file_name LIKE '%\\_log.csv'")
    assert rejected.count() == batch_rejected.count()


def test_cell_upserts_match_batch_merge(spark, sf_small, delivery, scratch_dir):
    _deliver(spark, sf_small, "cell_updates", delivery, 3)
    os.symlink(f"{sf_small}/student_cells.parquet", f"{delivery}/student_cells.parquet")
    got = S.stream_cell_upserts(spark, delivery, out_dir=f"{scratch_dir}/job", table="t_stream_students", max_files_per_trigger=1)
    merged = ST.merge_cell_updates(spark, sf_small, table="t_batch_students", location=f"{scratch_dir}/batch")
    _same(got, merged)
    _same(spark.table("t_stream_students").select(*got.columns), merged)


def test_table_stored_as_a_folder_streams_new_files(spark, sf_small, tmp_path, scratch_dir):
    data = tmp_path / "lake"
    log = spark.read.parquet(f"{sf_small}/user_log.parquet")
    first, second = log.randomSplit([1.0, 1.0], seed=5)
    first.write.parquet(str(data / "user_log.parquet"))
    job = f"{scratch_dir}/job"
    S.stream_daily_action_counts(spark, str(data), out_dir=job)
    second.write.mode("append").parquet(str(data / "user_log.parquet"))
    got = S.stream_daily_action_counts(spark, str(data), out_dir=job)
    want = log.groupBy("time_stamp", "action_type").count().withColumnRenamed("count", "n")
    _same(got, want)


def test_feed_ingest_replay_adds_nothing(spark, sf_small, delivery, scratch_dir):
    _deliver(spark, sf_small, "raw_feed", delivery, 2)
    job = f"{scratch_dir}/job"
    first = _rows(S.stream_feed_ingest(spark, delivery, out_dir=job, max_files_per_trigger=1))
    # forget the last committed batch of the record query, as if the job died before recording it
    commits = sorted(glob.glob(f"{job}/checkpoint/log/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = _rows(S.stream_feed_ingest(spark, delivery, out_dir=job, max_files_per_trigger=1))
    assert again == first


def test_compacted_snapshot_keeps_the_result(spark, sf_small, delivery, scratch_dir):
    from basketry.streaming import batches

    _deliver(spark, sf_small, "user_log", delivery, 3, 0, 1)
    job = f"{scratch_dir}/job"
    S.stream_daily_action_counts(spark, delivery, out_dir=job, max_files_per_trigger=1)
    _deliver(spark, sf_small, "user_log", delivery, 3, 1, 3)
    got = S.stream_daily_action_counts(spark, delivery, out_dir=job, max_files_per_trigger=1)
    snapshots = spark.read.parquet(f"{job}/results_snapshots").select("upto").distinct().count()
    assert snapshots == 2
    want = spark.read.parquet(f"{sf_small}/user_log.parquet").groupBy("time_stamp", "action_type").count()
    _same(got, want.withColumnRenamed("count", "n"))
    # reading without any new batch gives the same rows
    schema = got.schema
    _same(batches.latest_per_key(spark, f"{job}/results", schema, ["time_stamp", "action_type"]), got)


def test_neighbouring_files_are_not_part_of_the_table(spark, sf_small, delivery, scratch_dir):
    os.symlink(f"{sf_small}/user_log.parquet", f"{delivery}/user_log.parquet")
    os.symlink(f"{sf_small}/user_log.parquet", f"{delivery}/user_log_old.parquet")
    got = S.stream_daily_action_counts(spark, delivery, out_dir=f"{scratch_dir}/job")
    assert sum(r.n for r in got.collect()) == spark.read.parquet(f"{sf_small}/user_log.parquet").count()


def test_each_batch_of_cell_writes_is_visible_at_once(spark, tmp_path, scratch_dir, monkeypatch):
    from basketry.streaming import batches

    schema = "row_key string, family string, qualifier string, value string, version long"
    lake = str(tmp_path)
    spark.createDataFrame([("r", "007", "q", "old", 1)], schema).write.parquet(f"{lake}/student_cells.parquet")
    for i in (1, 2):
        spark.createDataFrame([("r", "007", "q", f"new{i}", 1 + i)], schema).coalesce(1).write.parquet(f"{lake}/cell_updates_part{i}.parquet")
    seen, write = [], batches.write_batch

    def spy(df, root, batch_id):
        write(df, root, batch_id)
        if batch_id >= 0:
            seen.append(spark.table("t_live").first().value)

    monkeypatch.setattr(batches, "write_batch", spy)
    job = f"{scratch_dir}/job"
    first = S.stream_cell_upserts(spark, lake, out_dir=job, table="t_live", max_files_per_trigger=1)
    assert len(seen) == 2 and seen[-1] == "new2" and [tuple(r) for r in first.collect()] == [("r", "007", "q", "new2", 3)]
    # the next run starts from the merged cells and reads none of the earlier batches
    again = S.stream_cell_upserts(spark, lake, out_dir=job, table="t_live")
    assert [tuple(r) for r in again.collect()] == [("r", "007", "q", "new2", 3)]
    assert re.search(r"PartitionFilters: \[isnotnull\(batch_id#\d+L?\), \(batch_id#\d+L? > 1\)\]", again._jdf.queryExecution().toString())
    spark.sql("DROP VIEW t_live")

