"""Sale-day popularity of items and merchants.

Popularity of a key (an item or a merchant) counts every purchase row, plus each
distinct user who carted it, plus each distinct user who favourited it; clicks
never count, so keys with only clicks are absent.

The plan aggregates in two steps.  First the log is reduced to one row per
(key, user) holding that user's purchase count and cart/favourite flags (a
partial aggregate runs before the shuffle).  Then the rows are summed per key.
When rows must count once per matching profile row, the per-user profile
multiplicity is joined onto the reduced (key, user) rows rather than onto the
raw log, which keeps the join input small and gives the same totals: purchases
scale with the multiplicity, distinct users do not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import CART, FAVOURITE, PURCHASE, SALE_DAY


def filter_actions(log: DataFrame, day: int | None = SALE_DAY, actions: Sequence[int] | None = None) -> DataFrame:
    """Rows of one ``day`` (all days when None) and, optionally, some action types."""
    out = log
    if day is not None:
        out = out.where(F.col("time_stamp") == day)
    if actions is not None:
        out = out.where(F.col("action_type").isin(*actions))
    return out


def user_key_activity(log: DataFrame, key: str, day: int | None = SALE_DAY) -> DataFrame:
    """One row per (key, user) with purchases, carted and favourited (0/1) on ``day``."""
    a = F.col("action_type")
    rows = filter_actions(log, day, (CART, PURCHASE, FAVOURITE))
    return rows.groupBy(key, "user_id").agg(
        F.count_if(a == PURCHASE).alias("purchases"),
        F.max((a == CART).cast("long")).alias("carted"),
        F.max((a == FAVOURITE).cast("long")).alias("favourited"),
    )


def profile_multiplicity(info: DataFrame, condition, by: Sequence[str] = ()) -> DataFrame:
    """Per user (and ``by`` columns), the number of profile rows meeting ``condition``."""
    return info.where(condition).groupBy("user_id", *by).agg(F.count(F.lit(1)).alias("n_profiles"))


def popularity(
    activity: DataFrame,
    key: str,
    profiles: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum the (key, user) activity into popularity per key (and per ``by`` group).

    ``profiles`` (from :func:`profile_multiplicity`) restricts to users with a
    matching profile and counts each purchase once per matching profile row.
    """
    weighted = activity
    weight = F.lit(1)
    if profiles is not None:
        weighted = activity.join(profiles, "user_id", "inner")
        weight = F.col("n_profiles")
    score = F.col("purchases") * weight + F.col("carted") + F.col("favourited")
    return weighted.groupBy(*by, key).agg(F.sum(score).cast("long").alias("popularity"))


def key_popularity(log: DataFrame, key: str, day: int = SALE_DAY) -> DataFrame:
    """Popularity of every ``key`` on ``day`` over all log rows, profiles ignored."""
    return popularity(user_key_activity(log, key, day), key)
