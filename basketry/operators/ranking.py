"""Top-k rankings with deterministic, never-shared ranks.

Ties on the score are broken by the key ascending, so a ranking is a total
order and reruns agree.  The global top-k is planned as a
``TakeOrderedAndProject`` (each partition keeps its own k best, one task merges
at most k rows per partition), and numbering happens only on those k rows.
Per-group top-k uses ``row_number`` filtered to ``<= k``, which Catalyst turns
into a partial ``WindowGroupLimit`` before the shuffle, so a group holding a
third of all rows still sends at most k rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(score: str, key: str | Sequence[str]):
    keys = [key] if isinstance(key, str) else list(key)
    return [F.col(score).desc()] + [F.col(k).asc() for k in keys]


def rank_top(df: DataFrame, score: str, key: str | Sequence[str], k: int = 100, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the highest ``score`` (ties by ``key``), numbered 1..k."""
    order = _order(score, key)
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])


def rank_top_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    score: str,
    key: str | Sequence[str],
    k: int = 10,
    rank_col: str = "rank",
) -> DataFrame:
    """Within each ``group``, the ``k`` rows with the highest ``score`` numbered 1..k."""
    groups = [group] if isinstance(group, str) else list(group)
    window = Window.partitionBy(*groups).orderBy(*_order(score, key))
    ranked = df.withColumn(rank_col, F.row_number().over(window).cast("int")).where(F.col(rank_col) <= k)
    rest = [c for c in df.columns if c not in groups]
    return ranked.select(*groups, rank_col, *rest)
