"""Merchant recommendations from a factorisation of who buys where."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import PURCHASE
from ..sources.sinks import stored
from .running import running_sums


def interests(log: DataFrame) -> DataFrame:
    """Purchases of every user at every merchant: ``user_id``, ``merchant_id``, ``n``."""
    return log.where(F.col("action_type") == PURCHASE).groupBy("user_id", "merchant_id").agg(F.count(F.lit(1)).alias("n"))


def numbered(rows: DataFrame, key: str, name: str) -> DataFrame:
    """The distinct values of ``key`` with numbers from 1 as ``name``; models take 32-bit ids only."""
    keys = rows.select(key).distinct().withColumn(name, F.lit(1).cast("long"))
    return stored(running_sums(keys, [], key, [name], f"{name}_ranges").withColumn(name, F.col(name).cast("int")), name)


def fit_interests(rows: DataFrame, seed: int, rank: int = 8) -> ALSModel:
    """Factors of users and merchants; more purchases make an interest more certain, not larger."""
    als = ALS(userCol="user", itemCol="merchant", ratingCol="n", implicitPrefs=True, alpha=1.0, rank=rank, regParam=1.0, maxIter=8, seed=seed)
    return als.fit(rows.select("user", "merchant", F.col("n").cast("float").alias("n")))


def best_of_leading(ids: np.ndarray, factors: np.ndarray, longest_left: float, k: int):
    """A function of Arrow batches of users that finds each one's ``k`` best new merchants among ``ids``, best first.

    ``ids`` ascend, and ``longest_left`` is the length of the longest factors of all
    other merchants.  No interest exceeds the product of both lengths, so a user is
    ``settled`` when the k-th best interest does.
    """

    def search(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                users = part["features"].flatten().to_numpy().reshape(part.num_rows, -1)
                interest = np.zeros((len(users), len(ids)), "float32")
                for of_users, of_merchants in zip(users.T, factors.T):  # added up in the model's own order, so scores equal its own
                    interest += np.outer(of_users, of_merchants)
                bought = part["bought"].flatten().to_numpy()
                place = np.minimum(np.searchsorted(ids, bought), len(ids) - 1)
                owner = np.repeat(np.arange(part.num_rows), part["bought"].value_lengths().to_numpy())
                listed = ids[place] == bought
                interest[owner[listed], place[listed]] = -np.inf
                best = np.sort(np.argpartition(-interest, min(k, len(ids)) - 1, axis=1)[:, :k], axis=1)
                best = np.take_along_axis(best, np.argsort(-np.take_along_axis(interest, best, axis=1), axis=1, kind="stable"), axis=1)
                score = np.take_along_axis(interest, best, axis=1)
                new = score > -np.inf
                # a little more than the product, as interests are rounded
                bound = np.linalg.norm(users, axis=1) * longest_left * (1 + 1e-5)
                settled = (new.sum(axis=1) == k) & (score[:, -1] > bound) | (longest_left < 0)
                ends = pa.array(np.concatenate([[0], new.sum(axis=1).cumsum()]).astype("int32"))
                lists = [pa.ListArray.from_arrays(ends, pa.array(v[new])) for v in (ids[best], score.astype("float64"))]
                yield pa.RecordBatch.from_arrays([part["user"], *lists, pa.array(settled)], ["user", "merchant", "score", "settled"])

    return search


def search_leading(model: ALSModel, known: DataFrame, k: int, leading: int) -> DataFrame:
    """Per ``user`` of ``known``, the ``k`` best new merchants among the ``leading`` ones with the longest factors.

    ``merchant`` and ``score`` are arrays, best first; ``settled`` tells that no other merchant can be among the best.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    longest = model.itemFactors.select("id", "features", length.alias("length")).orderBy(F.desc("length"), "id").limit(leading + 1).collect()
    longest_left = longest[leading].length if len(longest) > leading else -1.0
    chosen = sorted(longest[:leading], key=lambda m: m.id)
    ids, factors = np.array([m.id for m in chosen], "int32"), np.array([m.features for m in chosen], "float32")
    users = known.groupBy("user").agg(F.collect_list("merchant").alias("bought")).join(model.userFactors.withColumnRenamed("id", "user"), "user")
    search = best_of_leading(ids, factors, longest_left, k)
    return users.select("user", "features", "bought").mapInArrow(search, "user int, merchant array<int>, score array<double>, settled boolean")


def recommend_new(model: ALSModel, known: DataFrame, k: int = 10, leading: int = 4096) -> DataFrame:
    """For every ``user`` of ``known``, the ``k`` merchants of highest predicted interest that ``known`` doesn't pair it with.

    Few merchants have long factors, and only those can interest anybody much.  Every
    user is compared with the ``leading`` ones, and with all merchants only where
    another one could still be among the best.
    """
    found = stored(search_leading(model, known, k, leading), "leading_merchants")
    listed = found.where("settled").select("user", F.posexplode(F.arrays_zip("merchant", "score")).alias("place", "m"))
    best = listed.select("user", (F.col("place") + 1).alias("rank"), "m.merchant", "m.score")
    return best.unionByName(recommend_from_all(model, known.join(found.where("NOT settled"), "user", "left_semi"), k))


def recommend_from_all(model: ALSModel, known: DataFrame, k: int) -> DataFrame:
    """:func:`recommend_new` by comparing every user of ``known`` with every merchant.

    A user with n known merchants needs the best n + k to be left with k.  Users are
    asked for in classes of n up to 1, 2, 4..., so that a user with very many
    merchants lengthens no other user's list.
    """
    size_class = F.ceil(F.log2(F.count(F.lit(1)))).cast("int").alias("size_class")
    users = stored(known.groupBy("user").agg(size_class), "recommendation_users")
    found = None
    for (c,) in sorted(users.select("size_class").distinct().collect()):
        best = model.recommendForUserSubset(users.where(F.col("size_class") == c).select("user"), k + 2**c)
        found = best if found is None else found.unionByName(best)
    if found is None:
        return known.select("user", F.lit(1).alias("rank"), "merchant", F.lit(0.0).alias("score"))
    listed = found.select("user", F.explode("recommendations").alias("r")).select("user", "r.merchant", F.col("r.rating").cast("double").alias("score"))
    new = listed.join(known.select("user", "merchant"), ["user", "merchant"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "merchant"))
    return new.withColumn("rank", rank).where(F.col("rank") <= k).select("user", "rank", "merchant", "score")


def held_out_hits(rows: DataFrame, seed: int, k: int = 10) -> DataFrame:
    """How well the method foresees purchases: one row with ``n_held_out``, ``n_recommended`` and their ratio ``share``.

    A tenth of the (user, merchant) pairs, chosen by a seeded hash, is held out, and a
    model fitted without them recommends ``k`` merchants to every user it knows.
    """
    is_held = F.pmod(F.xxhash64("user", "merchant", F.lit(seed)), F.lit(10)) == 0
    known, held = rows.where(~is_held), rows.where(is_held)
    counts = held.select("user", "merchant", F.lit(0).alias("hit"))
    if not known.isEmpty():
        hits = recommend_new(fit_interests(known, seed), known, k).select("user", "merchant", F.lit(1).alias("found"))
        counts = held.join(hits, ["user", "merchant"], "left").select(F.coalesce("found", F.lit(0)).alias("hit"))
    totals = counts.agg(F.count(F.lit(1)).alias("n_held_out"), F.coalesce(F.sum("hit"), F.lit(0)).alias("n_recommended"))
    return totals.withColumn("share", F.try_divide("n_recommended", "n_held_out"))
