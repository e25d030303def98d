"""Repeat-buyer preparation and features: labelled pairs, profiles, feature tables.

Labelled pairs are (user, merchant) pairs whose user bought there on the sale
day, with label 1 when the user became a repeat buyer.  Cleaning keeps labels 0
and 1 only and drops rows with any NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import run_dir
from ..functions.codes import CART, CLICK, FAVOURITE, PURCHASE
from ..operators import features as FT
from ..operators import profiles
from ..sources.sinks import read_written_table, stored, write_table
from ..sources.tables import read_table

_L, _I, _D = T.LongType(), T.IntegerType(), T.DoubleType()
PAIR_INFO = T.StructType(
    [T.StructField(n, t) for n, t in [("user_id", _L), ("merchant_id", _L), ("label", _I), ("age_range", _I), ("gender", _I)]]
)
PAIR_FEATURES = T.StructType(
    [T.StructField(n, t) for n, t in [
        ("user_id", _L), ("merchant_id", _L), ("pur", _L), ("per_cart", _D), ("per_collect", _D), ("per_click", _D),
        ("mer_cat", _L), ("buy_cat", _L), ("sum_com", _L), ("mean_age", _D), ("mean_gender", _D),
    ]]
)
FEATURE_TABLE = T.StructType(
    [T.StructField(n, t) for n, t in [
        ("user_id", _L), ("merchant_id", _L), ("label", _I), ("pur", _L), ("per_cart", _D), ("per_collect", _D),
        ("per_click", _D), ("mer_cat", _L), ("buy_cat", _L), ("sum_com", _L), ("age_dis", _D), ("gender_dis", _D),
    ]]
)


def _log(spark, d):
    return read_table(spark, d, "user_log")


def _info(spark, d):
    return read_table(spark, d, "user_info")


def labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training pairs with label 0 or 1 and no NULL, repeated rows kept."""
    return profiles.clean_labels(read_table(spark, data_dir, "train_pairs"))


def _pairs_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.attach_profile(labelled_pairs(spark, data_dir), _info(spark, data_dir))


def prepare_train_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned labelled pairs with each matching profile's age band and gender, written as CSV."""
    out_dir = out_dir or run_dir(spark, "prepare_train_pairs")
    write_table(_pairs_with_profiles(spark, data_dir), out_dir)
    return read_written_table(spark, out_dir, PAIR_INFO)


def prepare_test_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairs to score with profile codes attached (nothing dropped or filled), written as CSV.

    Also writes ``null_report/``: per output column, its NULL count and the row count.
    """
    out_dir = out_dir or run_dir(spark, "prepare_test_pairs")
    pairs = profiles.attach_profile(read_table(spark, data_dir, "test_pairs"), _info(spark, data_dir))
    write_table(pairs, f"{out_dir}/pairs")
    written = read_written_table(spark, f"{out_dir}/pairs", PAIR_INFO)
    profiles.null_profile(written).write.mode("errorifexists").parquet(f"{out_dir}/null_report")
    return written


def repeat_buyer_rate_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned labelled pair rows with label 1, per age band as joined (NULL a group)."""
    rows = _pairs_with_profiles(spark, data_dir)
    return rows.groupBy("age_range").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("label") == 1).alias("n_repeat"),
    ).withColumn("repeat_rate", F.col("n_repeat") / F.col("n_pairs"))


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column of the profiles, with the row count."""
    return profiles.null_profile(_info(spark, data_dir))


def profile_validity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile row with 0/1 flags for a known age band and a known gender."""
    return profiles.validity_flags(_info(spark, data_dir))


# ---- single features ---------------------------------------------------------------------------

def _counts(spark, d, action):
    return FT.pair_action_counts(labelled_pairs(spark, d), _log(spark, d), action)


def pair_purchase_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases of each labelled user at the paired merchant, all days."""
    return _counts(spark, data_dir, PURCHASE).select("user_id", "merchant_id", F.col("n").alias("pur"))


def pair_cart_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair's share of the user's cart rows (0 when the user never carts)."""
    return _counts(spark, data_dir, CART).select("user_id", "merchant_id", FT.share("n", "n_user").alias("per_cart"))


def pair_favourite_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair's share of the user's favourite rows (0 when the user never favourites)."""
    return _counts(spark, data_dir, FAVOURITE).select("user_id", "merchant_id", FT.share("n", "n_user").alias("per_collect"))


def pair_click_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-filled pair clicks over mean-filled user clicks."""
    counts = _counts(spark, data_dir, CLICK)
    means = FT.click_means(counts, "n", "n_user")
    return counts.select("user_id", "merchant_id", FT.click_share(means, "n", "n_user").alias("per_click"))


def pair_category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories per (user, merchant) present in the log."""
    return FT.pair_categories(_log(spark, data_dir))


def merchant_category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories per merchant."""
    return FT.merchant_categories(_log(spark, data_dir))


def merchant_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (merchant, category, brand) in the log."""
    return FT.merchant_assortment(_log(spark, data_dir))


def merchant_competitor_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers of each (category, brand) a merchant sells, summed per merchant."""
    return FT.merchant_competitors(_log(spark, data_dir))


def merchant_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchasers of every merchant."""
    return FT.merchant_buyers(_log(spark, data_dir))


def merchant_buyer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid age band and gender over each merchant's distinct purchasers' profiles."""
    return FT.merchant_profile(merchant_buyers(spark, data_dir), _info(spark, data_dir))


def pair_profile_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed gap between each labelled row's codes and the merchant's buyer means (NULL if unknown)."""
    rows = _pairs_with_profiles(spark, data_dir)
    means = stored(merchant_buyer_profile(spark, data_dir), "merchant_means")  # lets Spark split the pairs of a large merchant
    out = FT.profile_distance(rows.join(means, "merchant_id", "left"))
    return out.select("user_id", "merchant_id", "age_range", "gender", "age_dis", "gender_dis")


# ---- feature tables ----------------------------------------------------------------------------

@dataclass(frozen=True)
class LogSummary:
    """What the features need of the log, stored once (see ``operators.features``).

    ``activity`` holds the action counts of the users to describe, ``assortment`` and
    ``buyers`` those of every merchant.
    """

    activity: DataFrame
    assortment: DataFrame
    buyers: DataFrame


def summarise_log(spark: SparkSession, data_dir: str, pairs: DataFrame | None = None) -> LogSummary:
    """Store the summaries that describe ``pairs``, by default all labelled pairs and all pairs to score."""
    log = _log(spark, data_dir)
    if pairs is None:
        pairs = labelled_pairs(spark, data_dir).unionByName(read_table(spark, data_dir, "test_pairs"))
    return LogSummary(
        stored(FT.log_activity(FT.rows_for_pairs(log, pairs)), "log_activity"),
        stored(FT.merchant_assortment(log), "merchant_assortment"),
        stored(FT.merchant_buyers(log), "merchant_buyers"),
    )


def build_pair_features_frame(spark: SparkSession, data_dir: str, summary: LogSummary | None = None) -> DataFrame:
    """Feature row of every distinct cleaned labelled pair (not written)."""
    pairs = labelled_pairs(spark, data_dir)
    summary = summary or summarise_log(spark, data_dir, pairs)
    return FT.pair_features(pairs, summary.activity, summary.assortment, _info(spark, data_dir), buyers=summary.buyers)


def build_pair_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature table of the labelled pairs, written as headerless CSV and returned as written."""
    out_dir = out_dir or run_dir(spark, "build_pair_features")
    write_table(build_pair_features_frame(spark, data_dir), out_dir)
    return read_written_table(spark, out_dir, PAIR_FEATURES)


def feature_table(spark: SparkSession, data_dir: str, summary: LogSummary | None = None) -> DataFrame:
    """Final training table: cleaned rows with profiles, pair features, signed distances.

    Rows with a NULL distance are dropped.  The last nine columns are the model inputs.
    """
    rows = _pairs_with_profiles(spark, data_dir)
    feats = build_pair_features_frame(spark, data_dir, summary)
    joined = FT.profile_distance(FT.join_labels(rows, feats))
    kept = profiles.drop_incomplete(joined, ["age_dis", "gender_dis"])
    return kept.select("user_id", "merchant_id", "label", *FT.MODEL_INPUTS)


def build_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The final training table written as one headerless CSV dataset, returned as written.

    The dataset is one folder of part files written in parallel; the table
    grows with the data, so it is never funnelled through a single writer.
    """
    out_dir = out_dir or run_dir(spark, "build_feature_table")
    write_table(feature_table(spark, data_dir), out_dir)
    return read_written_table(spark, out_dir, FEATURE_TABLE)


def scoring_feature_table(spark: SparkSession, data_dir: str, summary: LogSummary | None = None) -> DataFrame:
    """Model inputs of every pair to score, one row per matching profile, none dropped.

    Click fill values come from the training pairs; unknown distances become 0.
    """
    summary, info = summary or summarise_log(spark, data_dir), _info(spark, data_dir)
    means = FT.click_means(FT.pair_counts(labelled_pairs(spark, data_dir), summary.activity))
    test = read_table(spark, data_dir, "test_pairs")
    feats = FT.pair_features(test, summary.activity, summary.assortment, info, means, summary.buyers)
    rows = profiles.attach_profile(test.select("user_id", "merchant_id"), info)
    joined = FT.profile_distance(rows.join(feats, ["user_id", "merchant_id"], "inner"), missing=0.0)
    return joined.select("user_id", "merchant_id", *FT.MODEL_INPUTS)


def build_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine model inputs of every unlabelled pair row (see :func:`scoring_feature_table`)."""
    return scoring_feature_table(spark, data_dir)


# ---- expected-result SQL (DuckDB dialect) over views named after the tables ---------------------------

_CLEAN = "(SELECT * FROM train_pairs WHERE label IN (0, 1) AND user_id IS NOT NULL AND merchant_id IS NOT NULL)"
_ROWS = f"(SELECT c.user_id, c.merchant_id, c.label, i.age_range, i.gender FROM {_CLEAN} c LEFT JOIN user_info i USING (user_id))"
_NDIST = "count(DISTINCT cat_id) + max(CASE WHEN cat_id IS NULL THEN 1 ELSE 0 END)"

def _feature_ctes(pairs: str, mean_pairs: str) -> str:
    """CTEs ending in ``feats``: features of ``pairs``, click fill means over ``mean_pairs``."""
    return f"""
pairs AS ({pairs}),
mpairs AS ({mean_pairs}),
pa AS (SELECT user_id, merchant_id,
              count(*) FILTER (WHERE action_type = 0) AS clicks, count(*) FILTER (WHERE action_type = 1) AS carts,
              count(*) FILTER (WHERE action_type = 2) AS pur, count(*) FILTER (WHERE action_type = 3) AS favs,
              {_NDIST} AS buy_cat
       FROM user_log GROUP BY user_id, merchant_id),
ut AS (SELECT user_id, sum(clicks) AS uclicks, sum(carts) AS ucarts, sum(favs) AS ufavs FROM pa GROUP BY user_id),
pc AS (SELECT p.user_id, p.merchant_id, coalesce(pa.clicks, 0) AS c1, coalesce(ut.uclicks, 0) AS c2,
              coalesce(pa.carts, 0) AS carts, coalesce(ut.ucarts, 0) AS ucarts, coalesce(pa.favs, 0) AS favs,
              coalesce(ut.ufavs, 0) AS ufavs, coalesce(pa.pur, 0) AS pur, coalesce(pa.buy_cat, 0) AS buy_cat
       FROM pairs p LEFT JOIN pa USING (user_id, merchant_id) LEFT JOIN ut USING (user_id)),
mpc AS (SELECT coalesce(pa.clicks, 0) AS c1, coalesce(ut.uclicks, 0) AS c2
        FROM mpairs p LEFT JOIN pa USING (user_id, merchant_id) LEFT JOIN ut USING (user_id)),
means AS (SELECT coalesce(avg(c1) FILTER (WHERE c1 <> 0), 0) AS m1, coalesce(avg(c2) FILTER (WHERE c2 <> 0), 0) AS m2 FROM mpc),
mc AS (SELECT merchant_id, {_NDIST} AS mer_cat FROM user_log GROUP BY merchant_id),
asrt AS (SELECT DISTINCT merchant_id, cat_id, brand_id FROM user_log WHERE brand_id IS NOT NULL),
sellers AS (SELECT cat_id, brand_id, count(*) AS n FROM asrt GROUP BY cat_id, brand_id),
sc AS (SELECT a.merchant_id, sum(s.n) AS sum_com FROM asrt a JOIN sellers s USING (cat_id, brand_id) GROUP BY a.merchant_id),
buyers AS (SELECT DISTINCT merchant_id, user_id FROM user_log WHERE action_type = 2),
mp AS (SELECT b.merchant_id,
              avg(CASE WHEN i.age_range BETWEEN 1 AND 8 THEN i.age_range END) AS mean_age,
              avg(CASE WHEN i.gender IN (0, 1) THEN i.gender END) AS mean_gender
       FROM buyers b LEFT JOIN user_info i USING (user_id) GROUP BY b.merchant_id),
feats AS (
  SELECT pc.user_id, pc.merchant_id, CAST(pc.pur AS BIGINT) AS pur,
         CASE WHEN ucarts > 0 THEN carts / ucarts ELSE 0.0 END AS per_cart,
         CASE WHEN ufavs > 0 THEN favs / ufavs ELSE 0.0 END AS per_collect,
         CASE WHEN (CASE WHEN c2 = 0 THEN m2 ELSE c2 END) <> 0
              THEN (CASE WHEN c1 = 0 THEN m1 ELSE c1 END) / (CASE WHEN c2 = 0 THEN m2 ELSE c2 END)
              ELSE 0.0 END AS per_click,
         CAST(coalesce(mc.mer_cat, 0) AS BIGINT) AS mer_cat, CAST(pc.buy_cat AS BIGINT) AS buy_cat,
         CAST(coalesce(sc.sum_com, 0) AS BIGINT) AS sum_com, mp.mean_age, mp.mean_gender
  FROM pc CROSS JOIN means LEFT JOIN mc USING (merchant_id) LEFT JOIN sc USING (merchant_id) LEFT JOIN mp USING (merchant_id))
"""


_TRAIN_PAIRS = f"SELECT DISTINCT user_id, merchant_id FROM {_CLEAN}"
_FEATURE_CTES = _feature_ctes(_TRAIN_PAIRS, _TRAIN_PAIRS)

BUILD_PAIR_FEATURES_SQL = f"WITH {_FEATURE_CTES} SELECT * FROM feats"
PAIR_PURCHASE_COUNT_SQL = f"WITH {_FEATURE_CTES} SELECT user_id, merchant_id, pur FROM feats"
PAIR_CART_SHARE_SQL = f"WITH {_FEATURE_CTES} SELECT user_id, merchant_id, per_cart FROM feats"
PAIR_FAVOURITE_SHARE_SQL = f"WITH {_FEATURE_CTES} SELECT user_id, merchant_id, per_collect FROM feats"
PAIR_CLICK_SHARE_SQL = f"WITH {_FEATURE_CTES} SELECT user_id, merchant_id, per_click FROM feats"

_DISTANCES = """
  CASE WHEN r.age_range BETWEEN 1 AND 8 AND f.mean_age IS NOT NULL THEN r.age_range - f.mean_age END AS age_dis,
  CASE WHEN r.gender IN (0, 1) AND f.mean_gender IS NOT NULL THEN r.gender - f.mean_gender END AS gender_dis
"""

FEATURE_TABLE_SQL = f"""
WITH {_FEATURE_CTES}
SELECT * FROM (
  SELECT r.user_id, r.merchant_id, r.label, f.pur, f.per_cart, f.per_collect, f.per_click, f.mer_cat, f.buy_cat, f.sum_com,
         {_DISTANCES}
  FROM {_ROWS} r JOIN feats f USING (user_id, merchant_id))
WHERE age_dis IS NOT NULL AND gender_dis IS NOT NULL
"""

PREPARE_TRAIN_PAIRS_SQL = f"SELECT * FROM {_ROWS}"

PREPARE_TEST_PAIRS_SQL = """
SELECT t.user_id, t.merchant_id, t.label, i.age_range, i.gender FROM test_pairs t LEFT JOIN user_info i USING (user_id)
"""

REPEAT_BUYER_RATE_BY_AGE_SQL = f"""
SELECT age_range, CAST(count(*) AS BIGINT) AS n_pairs, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_repeat,
       count(*) FILTER (WHERE label = 1) / count(*) AS repeat_rate
FROM {_ROWS} GROUP BY age_range
"""

PROFILE_NULL_COUNTS_SQL = """
SELECT 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM user_info
UNION ALL SELECT 'age_range', count(*) FILTER (WHERE age_range IS NULL), count(*) FROM user_info
UNION ALL SELECT 'gender', count(*) FILTER (WHERE gender IS NULL), count(*) FROM user_info
"""

PROFILE_VALIDITY_FLAGS_SQL = """
SELECT user_id, age_range, gender,
       CASE WHEN age_range BETWEEN 1 AND 8 THEN 1 ELSE 0 END AS has_age,
       CASE WHEN gender IN (0, 1) THEN 1 ELSE 0 END AS has_gender
FROM user_info
"""

PAIR_CATEGORY_COUNT_SQL = f"SELECT user_id, merchant_id, CAST({_NDIST} AS BIGINT) AS buy_cat FROM user_log GROUP BY user_id, merchant_id"
MERCHANT_CATEGORY_COUNT_SQL = f"SELECT merchant_id, CAST({_NDIST} AS BIGINT) AS mer_cat FROM user_log GROUP BY merchant_id"
MERCHANT_ASSORTMENT_SQL = "SELECT DISTINCT merchant_id, cat_id, brand_id FROM user_log"
MERCHANT_BUYERS_SQL = "SELECT DISTINCT merchant_id, user_id FROM user_log WHERE action_type = 2"
MERCHANT_COMPETITOR_SUM_SQL = f"""
WITH {_FEATURE_CTES}
SELECT m.merchant_id, CAST(coalesce(sc.sum_com, 0) AS BIGINT) AS sum_com
FROM (SELECT DISTINCT merchant_id FROM user_log) m LEFT JOIN sc USING (merchant_id)
"""
MERCHANT_BUYER_PROFILE_SQL = f"WITH {_FEATURE_CTES} SELECT merchant_id, mean_age, mean_gender FROM mp"
PAIR_PROFILE_DISTANCE_SQL = f"""
WITH {_FEATURE_CTES}
SELECT r.user_id, r.merchant_id, r.age_range, r.gender, {_DISTANCES}
FROM {_ROWS} r LEFT JOIN mp f USING (merchant_id)
"""

TEST_FEATURE_TABLE_SQL = f"""
WITH {_feature_ctes("SELECT DISTINCT user_id, merchant_id FROM test_pairs", _TRAIN_PAIRS)}
SELECT r.user_id, r.merchant_id, f.pur, f.per_cart, f.per_collect, f.per_click, f.mer_cat, f.buy_cat, f.sum_com,
       coalesce(CASE WHEN r.age_range BETWEEN 1 AND 8 AND f.mean_age IS NOT NULL THEN r.age_range - f.mean_age END, 0.0) AS age_dis,
       coalesce(CASE WHEN r.gender IN (0, 1) AND f.mean_gender IS NOT NULL THEN r.gender - f.mean_gender END, 0.0) AS gender_dis
FROM (SELECT t.user_id, t.merchant_id, i.age_range, i.gender FROM test_pairs t LEFT JOIN user_info i USING (user_id)) r
JOIN feats f USING (user_id, merchant_id)
"""
