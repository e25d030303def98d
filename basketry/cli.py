"""Command-line runner: ``python -m basketry <job> <data_dir> [--out PATH] [--show N]``.

The job is any public job function of :mod:`basketry.plans` or
:mod:`basketry.streaming.jobs` taking ``(spark, data_dir)``.  The result is
written as Parquet to ``--out`` (which must not exist yet) or shown.  The Spark
session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
options and cluster defaults apply.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import activity, buying, clusters, feed, friends, purchases, repeat_buyer_models, repeat_buyers, search, students, visits, words
from .streaming import jobs as streaming_jobs

_MODULES = [purchases, words, friends, feed, repeat_buyers, repeat_buyer_models, clusters, students, activity, buying, visits, search, streaming_jobs]


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Public job functions taking ``(spark, data_dir)``, any further parameter having a default."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            named = [p.name for p in params[:2]] == ["spark", "data_dir"]
            if named and all(p.default is not inspect.Parameter.empty for p in params[2:]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="basketry", description="Run one basketry job.")
    parser.add_argument("job", choices=sorted(jobs), metavar="job", help="job name, e.g. top_sale_day_items")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet here (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    session = spark or SparkSession.builder.appName(f"basketry-{args.job}").getOrCreate()
    result = jobs[args.job](session, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0
