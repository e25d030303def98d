"""Segments of buyers by how recently, how often and how widely they buy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import PURCHASE, day_date
from ..sources.sinks import stored

FIGURES = ["n_purchases", "n_merchants", "days_since"]


def buyer_figures(log: DataFrame) -> DataFrame:
    """Per buyer: purchase rows, merchants bought from, and days from the last purchase to the log's newest day."""
    newest = log.agg(F.max("time_stamp").alias("time_stamp")).select(day_date("time_stamp")).scalar()
    # one row per buyer and merchant first, so that counting merchants needs no second copy of the log
    visits = log.where(F.col("action_type") == PURCHASE).groupBy("user_id", "merchant_id").agg(F.count(F.lit(1)).alias("n"), F.max("time_stamp").alias("time_stamp"))
    buyers = visits.groupBy("user_id").agg(F.sum("n").alias("n_purchases"), F.count("merchant_id").alias("n_merchants"), F.max("time_stamp").alias("time_stamp"))
    return buyers.select("user_id", "n_purchases", "n_merchants", F.date_diff(newest, day_date("time_stamp")).alias("days_since"))


def segment_buyers(buyers: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """``buyers`` with a ``segment`` from 0 to ``k`` - 1, found by k-means over the logarithms of their figures.

    Buyers with equal figures are clustered as one point with their number as its weight.
    There must be at least ``k`` different points.
    """
    buyers = stored(buyers, "buyer_figures")
    logs = [F.ln("n_purchases"), F.ln("n_merchants"), F.log1p("days_since")]
    spread = buyers.agg(*[F.stddev_pop(x) for x in logs]).first()
    scaled = array_to_vector(F.array(*[x / F.lit(s or 1.0) for x, s in zip(logs, spread)]))
    points = stored(buyers.groupBy(*FIGURES).agg(F.count(F.lit(1)).cast("double").alias("weight")), "buyer_points").withColumn("features", scaled)
    if points.isEmpty():
        return buyers.withColumn("segment", F.lit(None).cast("int"))
    model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-6, weightCol="weight", predictionCol="segment").fit(points)
    return buyers.join(stored(model.transform(points).select(*FIGURES, "segment"), "segments"), FIGURES).select("user_id", *FIGURES, "segment")


def describe_segments(buyers: DataFrame) -> DataFrame:
    """Size and mean figures of every segment."""
    return buyers.groupBy("segment").agg(F.count(F.lit(1)).alias("n_buyers"), *[F.avg(c).alias(f"mean_{c}") for c in FIGURES])
