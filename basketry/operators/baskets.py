"""What buyers do after the first contact: return, convert, and buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import CART, CLICK, FAVOURITE, PURCHASE
from ..sources.sinks import stored
from .graph import member_pairs


def merchant_retention(log: DataFrame) -> DataFrame:
    """Buyers of each merchant by first month of purchase and every month in which they bought again.

    Months are the day code without its last two digits.  The log is reduced to one
    row per merchant and buyer, which holds the months (at most twelve).
    """
    month = F.floor(F.col("time_stamp") / 100).cast("int")
    buyers = log.where(F.col("action_type") == PURCHASE).groupBy("merchant_id", "user_id").agg(F.collect_set(month).alias("months"))
    active = buyers.select("merchant_id", F.array_min("months").alias("first_month"), F.explode("months").alias("month"))
    counts = active.groupBy("merchant_id", "first_month", "month").agg(F.count(F.lit(1)).alias("n_buyers"))
    newcomers = F.max(F.when(F.col("month") == F.col("first_month"), F.col("n_buyers"))).over(Window.partitionBy("merchant_id", "first_month"))
    return counts.withColumn("retention", F.col("n_buyers") / newcomers)


def category_conversion(log: DataFrame) -> DataFrame:
    """How many (user, item) pairs with a click, cart addition or favourite mark led to a purchase, per category and action.

    A purchase counts from the day of the pair's first such action on.
    """
    firsts = {a: F.min(F.when(F.col("action_type") == a, F.col("time_stamp"))) for a in (CLICK, CART, FAVOURITE)}
    bought = F.max(F.when(F.col("action_type") == PURCHASE, F.col("time_stamp"))).alias("bought")
    pairs = log.groupBy("cat_id", "user_id", "item_id").agg(bought, *[first.alias(f"first_{a}") for a, first in firsts.items()])
    by_action = F.explode(F.array(*[F.struct(F.lit(a).alias("action_type"), F.col(f"first_{a}").alias("first")) for a in firsts]))
    acted = pairs.select("cat_id", "bought", by_action.alias("act")).where("act.first IS NOT NULL")
    counts = acted.groupBy("cat_id", F.col("act.action_type").alias("action_type")).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_if(F.col("bought") >= F.col("act.first")).alias("n_bought")
    )
    return counts.withColumn("conversion", F.col("n_bought") / F.col("n_pairs"))


def items_bought_together(log: DataFrame, bucket: int = 4096) -> DataFrame:
    """Every two items that some user bought on one day, with their baskets and how far these exceed chance (``lift``).

    A basket is what a user bought on one day, each item once.  Very large baskets are
    split over several tasks (see :func:`basketry.operators.graph.member_pairs`).
    """
    bought = log.where(F.col("action_type") == PURCHASE).select(F.struct("user_id", "time_stamp").alias("basket"), "item_id").distinct()
    bought = stored(bought, "baskets")
    n_baskets = bought.select("basket").distinct().count()
    pairs = member_pairs(bought, "basket", "item_id", bucket).groupBy("item_id_a", "item_id_b").agg(F.count(F.lit(1)).alias("n_baskets"))
    items = stored(bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")), "item_baskets")
    of_a, of_b = (items.select(F.col("item_id").alias(f"item_id_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    lift = F.col("n_baskets") * F.lit(float(n_baskets)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.join(of_a, "item_id_a").join(of_b, "item_id_b").select(
        F.col("item_id_a").alias("item_a"), F.col("item_id_b").alias("item_b"), "n_baskets", "n_a", "n_b", lift.alias("lift")
    )
