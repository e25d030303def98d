"""Repeat-buyer features of (user, merchant) pairs, computed from the whole log.

Every count uses all days and keeps repeated rows.  Action codes: 0 click,
1 cart, 2 purchase, 3 favourite.

Plan shape.  The log is read three times.  Action counts per (user, merchant,
category) give the pair counts and user totals; only users with a pair are
counted, and what they did at other merchants only as a whole.  Distinct
(merchant, category, brand) rows give what describes a merchant's assortment,
and distinct (merchant, user) purchases its buyers.

Definitions where a plain reading leaves room:

* ``per_cart``/``per_collect``: a user with no cart (favourite) rows gets 0.
* ``per_click``: a pair's clicks ``c1`` and the user's clicks ``c2`` are each
  replaced, when zero, by the mean of the nonzero values over the described
  pairs (0 if none); the share is ``c1 / c2`` and 0 if ``c2`` stays 0.  It can
  exceed 1.  When scoring new pairs the training pairs' means are reused.
* ``sum_com``: the sellers of each (category, brand) the merchant sells, summed;
  the merchant counts itself, NULL brands never match, and 0 if nothing is left.
* ``mean_age``/``mean_gender``: means over the profile rows of the merchant's
  distinct purchasers, counting only valid codes (age 1-8, gender 0-1).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import CART, CLICK, FAVOURITE, PURCHASE, known_age, known_gender
from ..sources.sinks import stored
from .parts import dealt
from .running import running_sums

FEATURES = ["pur", "per_cart", "per_collect", "per_click", "mer_cat", "buy_cat", "sum_com"]
MODEL_INPUTS = FEATURES + ["age_dis", "gender_dis"]
PAIR_FEATURE_COLUMNS = ["user_id", "merchant_id"] + FEATURES + ["mean_age", "mean_gender"]


def _distinct_with_null(col: str):
    """Number of distinct values of ``col``, a NULL counting as one more value."""
    return F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("long"))


def rows_for_pairs(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """All log rows of the users of ``pairs``, with a NULL merchant and category where the merchant isn't paired with the user.

    Such rows count only for the user's totals, so :func:`log_activity` merges them to one row per user.
    """
    paired = pairs.groupBy("user_id").agg(F.collect_set("merchant_id").alias("paired")).hint("shuffle_hash")  # spares sorting the log
    own = F.array_contains("paired", F.col("merchant_id"))
    return log.join(paired, "user_id").select("user_id", *[F.when(own, F.col(c)).alias(c) for c in ("merchant_id", "cat_id")], "action_type")


def log_activity(log: DataFrame) -> DataFrame:
    """Per (user, merchant, category) of the log: clicks, carts, purchases and favourites.

    The one table from which pair and user measures are derived.
    """
    a = F.col("action_type")
    return log.groupBy("user_id", "merchant_id", "cat_id").agg(
        F.count_if(a == CLICK).alias("clicks"),
        F.count_if(a == CART).alias("carts"),
        F.count_if(a == PURCHASE).alias("pur"),
        F.count_if(a == FAVOURITE).alias("favourites"),
    )


def pair_activity(activity: DataFrame) -> DataFrame:
    """Per (user, merchant) of :func:`log_activity`: its four counts and the number of categories, NULL being one."""
    return activity.groupBy("user_id", "merchant_id").agg(
        *[F.sum(c).alias(c) for c in ("clicks", "carts", "pur", "favourites")],
        F.count(F.lit(1)).alias("buy_cat"),
    )


def user_totals(activity: DataFrame) -> DataFrame:
    """Per user, clicks, carts and favourites at all merchants."""
    return activity.groupBy("user_id").agg(*[F.sum(c).alias(f"user_{c}") for c in ("clicks", "carts", "favourites")])


def pair_action_counts(pairs: DataFrame, log: DataFrame, action: int) -> DataFrame:
    """For every distinct pair, the log rows of one ``action``: ``n`` of the pair, ``n_user`` of its user anywhere.

    Only that action is read, and it is counted per (user, merchant) before it meets the pairs.
    """
    keyed = pairs.select("user_id", "merchant_id").distinct()
    counts = log.where(F.col("action_type") == action).groupBy("user_id", "merchant_id").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("user_id").agg(F.sum("n").alias("n_user"))
    found = keyed.join(counts, ["user_id", "merchant_id"], "left").join(totals, "user_id", "left")
    return found.select("user_id", "merchant_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n", "n_user")])


def pair_categories(log: DataFrame, actions=None) -> DataFrame:
    """Distinct categories each user touched at each merchant (any action, or only ``actions``), NULL being one.

    The rows are dealt by pair before they are counted: counting first would keep most
    pairs of a large file in one task's memory and merge few rows.
    """
    rows = log if actions is None else log.where(F.col("action_type").isin(*actions))
    kept = dealt(rows.select("user_id", "merchant_id", "cat_id"), rows.count(), "user_id", "merchant_id")
    return kept.distinct().groupBy("user_id", "merchant_id").agg(F.count(F.lit(1)).alias("buy_cat"))


def merchant_categories(log: DataFrame) -> DataFrame:
    """Distinct categories among each merchant's rows."""
    return log.groupBy("merchant_id").agg(_distinct_with_null("cat_id").alias("mer_cat"))


def merchant_assortment(log: DataFrame) -> DataFrame:
    """Distinct (merchant, category, brand) combinations; a NULL brand is its own value."""
    return log.select("merchant_id", "cat_id", "brand_id").distinct()


def branded_competitor_sums(assortment: DataFrame) -> DataFrame:
    """Per merchant of :func:`merchant_assortment` with a brand, the sellers of each of its (category, brand), summed."""
    branded = assortment.where(F.col("brand_id").isNotNull())
    # stored, so that Spark can split the join for a category and brand that very many merchants sell
    sellers = stored(branded.groupBy("cat_id", "brand_id").agg(F.count(F.lit(1)).alias("sellers")), "brand_sellers")
    return branded.join(sellers, ["cat_id", "brand_id"]).groupBy("merchant_id").agg(F.sum("sellers").alias("sum_com"))


def merchant_competitors(log: DataFrame) -> DataFrame:
    """:func:`branded_competitor_sums` for every merchant of the log, 0 where nothing is branded."""
    merchants = log.select("merchant_id").distinct()
    return merchants.join(branded_competitor_sums(merchant_assortment(log)), "merchant_id", "left").select(
        "merchant_id", F.coalesce(F.col("sum_com"), F.lit(0)).cast("long").alias("sum_com")
    )


def merchant_buyers(log: DataFrame) -> DataFrame:
    """Distinct (merchant, user) with at least one purchase row, any day."""
    return log.where(F.col("action_type") == PURCHASE).select("merchant_id", "user_id").distinct()


def merchant_profile(buyers: DataFrame, info: DataFrame) -> DataFrame:
    """Mean valid age band and gender over the profile rows of each merchant's distinct ``buyers``."""
    profiles = info.select(
        "user_id",
        F.when(known_age("age_range"), F.col("age_range")).alias("age"),
        F.when(known_gender("gender"), F.col("gender")).alias("sex"),
    )
    joined = buyers.join(profiles, "user_id", "left")
    return joined.groupBy("merchant_id").agg(
        F.avg("age").alias("mean_age"), F.avg("sex").alias("mean_gender")
    )


@dataclass(frozen=True)
class ClickMeans:
    """Fill values for zero click counts: pair clicks and user clicks (scalar columns)."""

    pair_clicks: Column
    user_clicks: Column


def pair_counts(pairs: DataFrame, activity: DataFrame) -> DataFrame:
    """Action counts of every distinct pair of ``pairs`` and of its user at all merchants (0 if none)."""
    keyed = pairs.select("user_id", "merchant_id").distinct()
    own = pair_activity(activity.join(keyed, ["user_id", "merchant_id"], "left_semi"))
    out = keyed.join(own, ["user_id", "merchant_id"], "left").join(user_totals(activity), "user_id", "left")
    counts = ["clicks", "carts", "pur", "favourites", "buy_cat", "user_clicks", "user_carts", "user_favourites"]
    return out.select("user_id", "merchant_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def click_means(counts: DataFrame, pair: str = "clicks", user: str = "user_clicks") -> ClickMeans:
    """Means of the nonzero pair clicks and user clicks over the pairs of ``counts`` (0 if none).

    They are scalar subqueries of the plan that uses them: Spark computes them
    once at execution time, with no separate driver-side job.
    """
    means = counts.select(
        F.struct(
            F.coalesce(F.avg(F.nullif(F.col(pair), F.lit(0))), F.lit(0.0)).alias("c1"),
            F.coalesce(F.avg(F.nullif(F.col(user), F.lit(0))), F.lit(0.0)).alias("c2"),
        )
    ).scalar()
    return ClickMeans(means.getField("c1"), means.getField("c2"))


def click_share(means: ClickMeans, pair: str = "clicks", user: str = "user_clicks") -> Column:
    """Pair clicks over user clicks, each replaced by its mean if zero."""
    c1 = F.when(F.col(pair) == 0, means.pair_clicks).otherwise(F.col(pair).cast("double"))
    c2 = F.when(F.col(user) == 0, means.user_clicks).otherwise(F.col(user).cast("double"))
    return F.when(c2 != 0, c1 / c2).otherwise(F.lit(0.0))


def share(part: str, whole: str):
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))


def pair_features(
    pairs: DataFrame, activity: DataFrame, assortment: DataFrame, info: DataFrame, means: ClickMeans | None = None,
    buyers: DataFrame | None = None,
) -> DataFrame:
    """The feature row of every distinct (user, merchant) of ``pairs``.

    ``activity`` and ``assortment`` are :func:`log_activity` and
    :func:`merchant_assortment` of the log.  ``means`` fixes the click fill values
    (e.g. from training pairs); by default they are computed over ``pairs``.
    ``buyers`` are the :func:`merchant_buyers` of the whole log, needed where
    ``activity`` is that of :func:`rows_for_pairs`; by default they come from it.
    """
    counts = stored(pair_counts(pairs, activity), "pair_counts")  # read for the means and for the shares
    if means is None:
        means = click_means(counts)
    shares = counts.select(
        "user_id",
        "merchant_id",
        "pur",
        share("carts", "user_carts").alias("per_cart"),
        share("favourites", "user_favourites").alias("per_collect"),
        click_share(means).alias("per_click"),
        "buy_cat",
    )
    if buyers is None:
        buyers = activity.where(F.col("pur") > 0).select("merchant_id", "user_id").distinct()
    merchants = (
        merchant_categories(assortment)
        .join(branded_competitor_sums(assortment), "merchant_id", "full")
        .join(merchant_profile(buyers, info), "merchant_id", "full")
    )
    out = shares.join(stored(merchants, "merchant_features"), "merchant_id", "left")
    return out.select(
        "user_id",
        "merchant_id",
        "pur",
        "per_cart",
        "per_collect",
        "per_click",
        F.coalesce(F.col("mer_cat"), F.lit(0)).cast("long").alias("mer_cat"),
        "buy_cat",
        F.coalesce(F.col("sum_com"), F.lit(0)).cast("long").alias("sum_com"),
        "mean_age",
        "mean_gender",
    )


def join_labels(train_info: DataFrame, feature_all: DataFrame) -> DataFrame:
    """Inner join of labelled rows (with profiles) to pair features on (user, merchant)."""
    return train_info.join(feature_all, ["user_id", "merchant_id"], "inner")


def profile_distance(df: DataFrame, missing=None) -> DataFrame:
    """Add signed ``age_dis`` and ``gender_dis``: the user's code minus the merchant's mean.

    Invalid or NULL codes, or a NULL mean, give ``missing`` (NULL by default).
    """
    fill = F.lit(missing).cast("double")
    age_ok = known_age("age_range") & F.col("mean_age").isNotNull()
    gender_ok = known_gender("gender") & F.col("mean_gender").isNotNull()
    return df.withColumns(
        {
            "age_dis": F.when(age_ok, F.col("age_range") - F.col("mean_age")).otherwise(fill),
            "gender_dis": F.when(gender_ok, F.col("gender") - F.col("mean_gender")).otherwise(fill),
        }
    )


def feature_shift(train: DataFrame, test: DataFrame, job: str = "feature_values") -> DataFrame:
    """How far each model input is distributed alike in two tables: ``feature``, both means and ``max_gap``.

    ``max_gap`` is the largest difference between the shares of rows up to any value
    (the two-sample Kolmogorov-Smirnov statistic).  It is null, as is a side's mean, if
    a side has no rows.
    """
    def values(rows: DataFrame, side: str) -> DataFrame:
        named = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in MODEL_INPUTS]))
        return rows.select(named.alias("x")).select("x.*", *[F.lit(int(side == s)).cast("long").alias(s) for s in ("train", "test")])

    counts = stored(values(train, "train").unionByName(values(test, "test")).groupBy("feature", "value").agg(F.sum("train").alias("train"), F.sum("test").alias("test")), job)
    means = counts.groupBy("feature").agg(
        *[F.sum(s).alias(f"n_{s}") for s in ("train", "test")],
        *[F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)).alias(f"{s}_mean") for s in ("train", "test")],
    )
    reached = running_sums(counts, ["feature"], "value", ["train", "test"], f"{job}_ranges").join(means, "feature")
    gap = F.abs(F.try_divide("train", "n_train") - F.try_divide("test", "n_test"))
    gaps = reached.groupBy("feature").agg(F.first("train_mean").alias("train_mean"), F.first("test_mean").alias("test_mean"), F.max(gap).alias("max_gap"))
    every = train.sparkSession.createDataFrame([(c,) for c in MODEL_INPUTS], "feature string")
    return every.join(gaps, "feature", "left").select("feature", "train_mean", "test_mean", "max_gap")
