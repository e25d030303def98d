"""Categories that buyers buy one after another."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import PURCHASE
from ..sources.sinks import stored


def frequent_sequences(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Ordered patterns of two or more category sets that at least ``share`` of all buyers bought on different days.

    Returns ``pattern``, ``n_users`` and ``support``.  Patterns are grown from projected
    histories, which Spark deals over its tasks; there is no limit to their length.
    """
    days = log.where(F.col("action_type") == PURCHASE).groupBy("user_id", "time_stamp").agg(F.sort_array(F.collect_set("cat_id")).alias("cats"))
    histories = days.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("time_stamp", "cats")))["cats"].alias("sequence"))
    histories = stored(histories.select("sequence"), "histories")
    n_buyers = histories.count()
    if not n_buyers:
        return histories.select(F.col("sequence").alias("pattern"), F.lit(0).cast("long").alias("n_users"), F.lit(0.0).alias("support"))
    # the miner rounds its smallest count up from a product, so it gets a little room and the share is checked after it
    miner = PrefixSpan(minSupport=share * (1 - 1e-9), maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(histories).where(F.size("sequence") > 1)
    pattern = F.transform("sequence", lambda cats: F.sort_array(cats)).alias("pattern")
    support = F.col("freq") / F.lit(n_buyers)
    return found.where(support >= share).select(pattern, F.col("freq").alias("n_users"), support.alias("support"))
