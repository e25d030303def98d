"""Approximate aggregates: mergeable sketches that never hold a whole group.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which stay small for
small groups, and quantiles use Spark's percentile sketch (``percentile_approx``).  Both are partial aggregates:
each map task builds a small sketch per group and only sketches are shuffled, so
a merchant or day holding a third of all rows costs one sketch per task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: Sequence[str], col: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``col`` per group; ``rsd`` is the relative standard deviation."""
    lg_registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return df.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_registers)).cast("double").alias(alias))


def approx_quantiles(
    df: DataFrame, by: Sequence[str], col: str, qs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """One row per group and quantile: a value of ``col`` whose rank is within 1/accuracy of q."""
    sketch = df.groupBy(*by).agg(F.percentile_approx(col, list(qs), accuracy).alias("__v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("__v").alias("value"))
    return sketch.select(*by, F.explode(pairs).alias("__p")).select(*by, F.col("__p.q").alias("q"), F.col("__p.value").alias("value"))
