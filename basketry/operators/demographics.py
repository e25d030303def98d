"""Who buys on the sale day: purchases by gender and by age band.

Purchases are counted as rows, not buyers, and each purchase row counts once per
matching profile row.  The log is first reduced to a purchase count per user
(partial aggregation before the shuffle), and only that per-user table meets
the profiles, so the join input does not grow with repeated purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import PURCHASE, SALE_DAY, known_age, known_gender


def purchases_per_user(log: DataFrame, day: int = SALE_DAY) -> DataFrame:
    """Purchase rows per user on ``day``."""
    return (
        log.where((F.col("time_stamp") == day) & (F.col("action_type") == PURCHASE))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )


def purchases_by_gender(log: DataFrame, info: DataFrame, day: int = SALE_DAY) -> DataFrame:
    """Sale-day purchase rows per valid gender code (0, 1), counts above zero only."""
    profiles = info.where(known_gender("gender")).select("user_id", "gender")
    joined = purchases_per_user(log, day).join(profiles, "user_id", "inner")
    return joined.groupBy("gender").agg(F.sum("purchases").cast("long").alias("n")).where(F.col("n") > 0)


def gender_ratio(log: DataFrame, info: DataFrame, day: int = SALE_DAY) -> DataFrame:
    """Purchases by gender 1 over purchases by gender 0; NULL when the latter is 0."""
    counts = purchases_by_gender(log, info, day)
    return counts.agg(
        F.try_divide(
            F.coalesce(F.sum(F.when(F.col("gender") == 1, F.col("n"))), F.lit(0)).cast("double"),
            F.sum(F.when(F.col("gender") == 0, F.col("n"))).cast("double"),
        ).alias("ratio")
    )


def purchases_by_age(log: DataFrame, info: DataFrame, day: int = SALE_DAY) -> DataFrame:
    """Sale-day purchase rows per age band among profiles with known age band and gender."""
    profiles = info.where(known_age("age_range") & known_gender("gender")).select("user_id", "age_range")
    joined = purchases_per_user(log, day).join(profiles, "user_id", "inner")
    return (
        joined.groupBy("age_range")
        .agg(F.sum("purchases").cast("long").alias("n"))
        .where(F.col("n") > 0)
        .orderBy("age_range")
    )


def age_share(log: DataFrame, info: DataFrame, day: int = SALE_DAY) -> DataFrame:
    """:func:`purchases_by_age` with each band's share of the total (at most 8 rows)."""
    by_age = purchases_by_age(log, info, day)
    total = F.sum("n").over(Window.partitionBy())
    return by_age.withColumn("share", F.col("n") / total).orderBy("age_range")


def purchases_cube(log: DataFrame, info: DataFrame, day: int = SALE_DAY) -> DataFrame:
    """Purchase rows on ``day`` by age band, gender and category, with every subtotal.

    Unknown age bands are 0 and unknown genders 2, so a null always means all values.
    Purchases are counted per user and category before they meet the profiles, and all
    subtotals come from the counts of the finest combinations.
    """
    bought = log.where((F.col("time_stamp") == day) & (F.col("action_type") == PURCHASE)).groupBy("user_id", "cat_id").agg(F.count(F.lit(1)).alias("n"))
    age = F.when(known_age("age_range"), F.col("age_range")).otherwise(0).alias("age_range")
    gender = F.when(known_gender("gender"), F.col("gender")).otherwise(2).alias("gender")
    finest = bought.join(info, "user_id", "left").groupBy(age, gender, "cat_id").agg(F.sum("n").alias("n"))
    return finest.cube("age_range", "gender", "cat_id").agg(F.sum("n").alias("n"))
