"""Dealing rows over as many tasks as their number asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dealt(rows: DataFrame, n: int, *keys: str, per_part: int = 500_000) -> DataFrame:
    """``rows`` with equal ``keys`` together, in parts of about ``per_part`` of the ``n`` rows that they hold or will make.

    More rows make more parts, not larger ones, so what a task keeps in memory to group or
    sort its part stays the same.  Grouping by ``keys`` and further columns needs no other exchange.
    """
    return rows.repartition(n // per_part + 1, *keys)
