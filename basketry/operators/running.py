"""Running sums over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import stored


def running_sums(rows: DataFrame, group: Sequence[str], order: str, columns: Sequence[str], job: str) -> DataFrame:
    """``rows`` with each of ``columns`` replaced by its sum over the group up to and including the row.

    ``order`` must be distinct within its group.  Rows are dealt to range partitions, each of
    which is summed by itself and then raised by the totals of those before it, so one
    task never holds a whole group.  The dealt rows are stored under ``job``, as a second
    sampling could draw other ranges.
    """
    dealt = stored(rows.repartitionByRange(*group, order).withColumn("_part", F.spark_partition_id()), job)
    totals = dealt.groupBy(*group, "_part").agg(*[F.sum(c).alias(c) for c in columns])
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*group, "_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in columns])
    inside = Window.partitionBy(*group, "_part").orderBy(order)
    sums = {c: F.sum(c).over(inside) + F.col(f"_before_{c}") for c in columns}
    return dealt.join(before, [*group, "_part"]).withColumns(sums).select(*rows.columns)
