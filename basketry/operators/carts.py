"""Carts that were filled and then left.

The log is summed up per user, merchant and day.  Such sums can be merged in any order,
so they serve a log that arrives bit by bit.  Rows are dealt by user and merchant before
they are summed up: most sums have one row or two, and would fill the memory of a task
that reads a large part of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import CART, PURCHASE, day_date
from .parts import dealt

_KEYS = ["user_id", "merchant_id", "time_stamp"]


def _together(rows: DataFrame) -> DataFrame:
    return dealt(rows, rows.count(), "user_id", "merchant_id")


def cart_days(log: DataFrame) -> DataFrame:
    """Days with a cart addition or a purchase, per user and merchant, and the newest day of all, which has neither."""
    acted = log.where(F.col("action_type").isin(CART, PURCHASE))
    flags = [F.bool_or(F.col("action_type") == kind).alias(name) for name, kind in (("carted", CART), ("bought", PURCHASE))]
    no_id, no = F.lit(None).cast("long"), F.lit(False)
    newest = log.agg(F.max("time_stamp").alias("time_stamp")).select(no_id.alias("user_id"), no_id.alias("merchant_id"), "time_stamp", no.alias("carted"), no.alias("bought"))
    return _together(acted.select(*_KEYS, "action_type")).groupBy(*_KEYS).agg(*flags).unionByName(newest)


def merge_cart_days(days: DataFrame) -> DataFrame:
    """One row per user, merchant and day from several parts of a log."""
    return _together(days).groupBy(*_KEYS).agg(F.bool_or("carted").alias("carted"), F.bool_or("bought").alias("bought"))


def left_carts(days: DataFrame, within: int = 7) -> DataFrame:
    """Carts without a purchase on that day or ``within`` days after: ``days`` with ``day`` and ``next_bought``, the first purchase after all.

    Only carts whose last day for it lies before the newest day are judged.
    """
    newest = days.select(F.max(day_date("time_stamp"))).scalar()
    dated = _together(days).withColumn("day", day_date("time_stamp"))
    from_here = Window.partitionBy("user_id", "merchant_id").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    next_bought = F.min(F.when(F.col("bought"), F.col("day"))).over(from_here)
    judged = dated.withColumn("next_bought", next_bought).where(F.col("carted") & (F.date_add("day", within) < newest))
    missed = F.coalesce(F.col("next_bought") > F.date_add("day", within), F.lit(True))
    return judged.where(missed)


def abandoned(days: DataFrame, within: int = 7) -> DataFrame:
    """``user_id``, ``merchant_id`` and ``cart_day`` of the carts left for more than ``within`` days."""
    return left_carts(days, within).select("user_id", "merchant_id", F.col("time_stamp").alias("cart_day"))


def cart_recovery(days: DataFrame, within: int = 7) -> DataFrame:
    """Per merchant, the carts left for more than ``within`` days and those whose user bought there after all.

    Returns ``merchant_id``, ``n_left``, ``n_recovered``, their ratio ``recovery`` and
    ``mean_days`` from cart to purchase, null if nobody came back.  Carts without a known
    user or merchant are left out.
    """
    left = left_carts(days, within).where("user_id IS NOT NULL AND merchant_id IS NOT NULL")
    counts = left.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_left"), F.count("next_bought").alias("n_recovered"), F.avg(F.date_diff("next_bought", "day")).alias("mean_days")
    )
    return counts.select("merchant_id", "n_left", "n_recovered", (F.col("n_recovered") / F.col("n_left")).alias("recovery"), "mean_days")
