"""The command-line runner finds the jobs and writes a job's result."""

from __future__ import annotations

from basketry.cli import available_jobs, main
from basketry.plans import purchases


def test_jobs_are_discovered():
    jobs = available_jobs()
    assert jobs["top_sale_day_items"] is purchases.top_sale_day_items
    assert "stream_word_counts" in jobs and "kmeans_clusters" in jobs
    assert not any(name.startswith("_") for name in jobs)


def test_runs_a_job_to_parquet(spark, sf_small, scratch_dir):
    assert main(["sale_day_gender_ratio", sf_small, "--out", f"{scratch_dir}/ratio"], spark=spark) == 0
    got = spark.read.parquet(f"{scratch_dir}/ratio").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in purchases.sale_day_gender_ratio(spark, sf_small).collect()]
