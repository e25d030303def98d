"""How sales and buyers develop over the days of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import PURCHASE, day_date


def sales_anomalies(log: DataFrame, days: int = 28, limit: int = 3) -> DataFrame:
    """Days on which a merchant's purchases differ from the mean of the ``days`` before by over ``limit`` standard deviations.

    The calendar runs from the log's first day to its last, and a day without purchases
    counts as 0.  Both sides are compared as whole numbers, so a difference of exactly
    the limit is never reported.  The log is first reduced to one row per merchant and
    day, of which a merchant has at most 366.
    """
    dated = log.select("merchant_id", "action_type", day_date("time_stamp").alias("day"))
    calendar = dated.agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    sales = dated.where(F.col("action_type") == PURCHASE).groupBy("merchant_id", "day").agg(F.count(F.lit(1)).alias("sales"))
    every_day = sales.select("merchant_id").distinct().crossJoin(F.broadcast(calendar)).select("merchant_id", F.explode("days").alias("day"))
    filled = every_day.join(sales, ["merchant_id", "day"], "left").withColumn("sales", F.coalesce("sales", F.lit(0)).cast("decimal(12,0)"))
    before = Window.partitionBy("merchant_id").orderBy("day").rowsBetween(-days, -1)
    framed = filled.select("*", F.count(F.lit(1)).over(before).alias("n"), F.sum("sales").over(before).alias("s"), F.sum(F.col("sales") * F.col("sales")).over(before).alias("q"))
    spread = days * F.col("q") - F.col("s") * F.col("s")  # the variance times the square of the number of days
    apart = days * F.col("sales") - F.col("s")
    return framed.where((F.col("n") == days) & (apart * apart > limit * limit * spread)).select(
        "merchant_id", (F.month("day") * 100 + F.day("day")).alias("time_stamp"), F.col("sales").cast("long").alias("sales"),
        (F.col("s").cast("double") / days).alias("mean_before"), (F.sqrt(spread.cast("double")) / days).alias("sd_before"),
    )


def return_curve(log: DataFrame) -> DataFrame:
    """Share of buyers who have returned to a merchant after so many ``days``, by the product-limit estimate.

    A wait runs from a buyer's first purchase day at a merchant to the next one, or is
    still open on the log's newest day.  Open waits count as waiting up to their length,
    and as nothing after it.
    """
    newest = log.agg(F.max("time_stamp").alias("time_stamp")).select(day_date("time_stamp")).scalar()
    bought = log.where(F.col("action_type") == PURCHASE).groupBy("user_id", "merchant_id").agg(F.sort_array(F.collect_set("time_stamp")).alias("days"))
    waits = bought.select(F.col("days")[0].alias("first"), F.get("days", F.lit(1)).alias("next"))
    length = F.date_diff(F.coalesce(day_date("next"), newest), day_date("first"))
    lengths = waits.groupBy(length.alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count("next").alias("n_returned"))
    # at most 366 lengths are left
    waiting = lengths.withColumn("n_waiting", F.sum("n").over(Window.orderBy(F.desc("days")))).where("n_returned > 0")
    stay = F.product(1 - F.col("n_returned") / F.col("n_waiting")).over(Window.orderBy("days"))
    return waiting.select("days", "n_waiting", "n_returned", (1 - stay).alias("share_returned"))
