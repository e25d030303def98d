"""Sale-day purchase analytics: popularity rankings and buyer demographics.

The sale day is time_stamp 1111.  Popularity is purchases plus distinct carting
users plus distinct favouriting users (see :mod:`basketry.operators.popularity`).
The ranked jobs consider only users with a profile of known gender, each log row
counting once per such profile row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import run_dir
from ..functions import formats
from ..functions.codes import SALE_DAY, YOUNG_AGES, known_age
from ..operators import demographics, popularity, profiles, ranking
from ..sources.sinks import stored, write_report
from ..sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_log")


def _info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_info")


def sale_day_item_popularity(spark: SparkSession, data_dir: str, day: int = SALE_DAY) -> DataFrame:
    """Popularity of every item on the sale day over all log rows, profiles ignored."""
    return popularity.key_popularity(_log(spark, data_dir), "item_id", day)


def sale_day_merchant_popularity(spark: SparkSession, data_dir: str, day: int = SALE_DAY) -> DataFrame:
    """Popularity of every merchant on the sale day; a user counts once per merchant."""
    return popularity.key_popularity(_log(spark, data_dir), "merchant_id", day)


def ranked_popularity(
    spark: SparkSession,
    data_dir: str,
    key: str,
    ages=None,
    day: int = SALE_DAY,
    k: int = 100,
) -> DataFrame:
    """Top-k keys by sale-day popularity among users with a known-gender profile.

    ``ages`` further restricts the counted profile rows to some age bands.
    """
    info = _info(spark, data_dir)
    condition = F.col("gender").isNotNull()
    if ages is not None:
        condition = condition & F.coalesce(F.col("age_range").isin(*ages), F.lit(False))
    weights = popularity.profile_multiplicity(info, condition)
    activity = popularity.user_key_activity(_log(spark, data_dir), key, day)
    scores = popularity.popularity(activity, key, weights)
    return ranking.rank_top(scores, "popularity", key, k)


def _publish(ranked: DataFrame, line, out_dir: str) -> DataFrame:
    ranked = stored(ranked, "ranking")
    write_report(ranked.withColumn("line", line), out_dir, order_by="rank", single_file=True)
    return ranked


def top_sale_day_items(spark: SparkSession, data_dir: str, k: int = 100, out_dir: str | None = None) -> DataFrame:
    """The k most popular sale-day items, ranked, with the text report written.

    Report lines read ``<rank>\\tItem:<item_id> Popularity:<popularity>``.
    """
    ranked = ranked_popularity(spark, data_dir, "item_id", k=k)
    return _publish(ranked, formats.item_line(), out_dir or run_dir(spark, "top_sale_day_items"))


def sale_day_item_report(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The item ranking as report lines: one (rank, line) row per rank."""
    ranked = ranked_popularity(spark, data_dir, "item_id", k=k)
    return ranked.select("rank", formats.item_line().alias("line"))


def top_young_merchants(spark: SparkSession, data_dir: str, k: int = 100, out_dir: str | None = None) -> DataFrame:
    """The k merchants most popular with young users (age bands 1-3) on the sale day.

    Report lines read ``<rank>\\tMerchant:<merchant_id> Popularity:<popularity>``.
    """
    ranked = ranked_popularity(spark, data_dir, "merchant_id", ages=YOUNG_AGES, k=k)
    return _publish(ranked, formats.merchant_line(), out_dir or run_dir(spark, "top_young_merchants"))


def sale_day_merchant_report(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The young-buyer merchant ranking as report lines: one (rank, line) row per rank."""
    ranked = ranked_popularity(spark, data_dir, "merchant_id", ages=YOUNG_AGES, k=k)
    return ranked.select("rank", formats.merchant_line().alias("line"))


def sale_day_item_tuples(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The item ranking in tuple layout: one (rank, line) row per rank, line ``(<item_id>,<popularity>)``."""
    ranked = ranked_popularity(spark, data_dir, "item_id", k=k)
    return ranked.select("rank", formats.tuple_line().alias("line"))


def top_items_by_age_band(spark: SparkSession, data_dir: str, k: int = 10, day: int = SALE_DAY) -> DataFrame:
    """Within each age band 1-8 (profiles of known gender), the k most popular sale-day items."""
    info = _info(spark, data_dir)
    weights = popularity.profile_multiplicity(
        info, F.col("gender").isNotNull() & known_age("age_range"), by=["age_range"]
    )
    activity = popularity.user_key_activity(_log(spark, data_dir), "item_id", day)
    scores = popularity.popularity(activity, "item_id", weights, by=["age_range"])
    return ranking.rank_top_per_group(scores, "age_range", "popularity", "item_id", k)


def join_log_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with the age band and gender of each of its user's known-gender profiles."""
    return profiles.enrich_log(_log(spark, data_dir), _info(spark, data_dir))


def sale_day_purchases_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale-day purchase rows per gender code 0/1."""
    return demographics.purchases_by_gender(_log(spark, data_dir), _info(spark, data_dir))


def sale_day_gender_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale-day purchases by gender 1 over those by gender 0 (one row)."""
    return demographics.gender_ratio(_log(spark, data_dir), _info(spark, data_dir))


def sale_day_purchases_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale-day purchase rows per age band, buyers with known band and gender."""
    return demographics.purchases_by_age(_log(spark, data_dir), _info(spark, data_dir))


def sale_day_age_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sale-day purchases per age band."""
    return demographics.age_share(_log(spark, data_dir), _info(spark, data_dir))


def purchases_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale-day purchases by age band, gender and category with all subtotals."""
    return demographics.purchases_cube(_log(spark, data_dir), _info(spark, data_dir))


def merchant_scorecard(spark: SparkSession, data_dir: str, day: int = SALE_DAY) -> DataFrame:
    """One row per merchant: rows, sale-day popularity, distinct buyers, distinct categories.

    Two partial aggregates of the log: one per (merchant, user) carrying the row
    count, sale-day purchases, cart/favourite flags and a buyer flag, rolled up
    per merchant; and one per (merchant, category) -- a small table -- counted
    per merchant.
    """
    log = _log(spark, data_dir)
    a = F.col("action_type")
    sale = F.col("time_stamp") == day
    per_user = log.groupBy("merchant_id", "user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(sale & (a == 2)).alias("sale_purchases"),
        F.max((sale & (a == 1)).cast("long")).alias("sale_cart"),
        F.max((sale & (a == 3)).cast("long")).alias("sale_fav"),
        F.max((a == 2).cast("long")).alias("bought"),
    )
    per_merchant = per_user.groupBy("merchant_id").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.sum(F.col("sale_purchases") + F.col("sale_cart") + F.col("sale_fav")).cast("long").alias("popularity"),
        F.sum("bought").cast("long").alias("n_buyers"),
    )
    categories = log.select("merchant_id", "cat_id").distinct().groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("mer_cat")
    )
    return per_merchant.join(categories, "merchant_id", "inner").select(
        "merchant_id", "n_rows", "popularity", "n_buyers", "mer_cat"
    )


# Expected-result SQL (DuckDB dialect) for the jobs above, over views named after the tables.

SALE_DAY_ITEM_POPULARITY_SQL = """
SELECT item_id,
       CAST(count(*) FILTER (WHERE action_type = 2)
          + count(DISTINCT user_id) FILTER (WHERE action_type = 1)
          + count(DISTINCT user_id) FILTER (WHERE action_type = 3) AS BIGINT) AS popularity
FROM user_log WHERE time_stamp = 1111 AND action_type IN (1, 2, 3)
GROUP BY item_id
"""

SALE_DAY_MERCHANT_POPULARITY_SQL = SALE_DAY_ITEM_POPULARITY_SQL.replace("item_id", "merchant_id")

_ENRICHED = "(SELECT l.*, i.age_range, i.gender FROM user_log l JOIN user_info i USING (user_id) WHERE i.gender IS NOT NULL)"

TOP_SALE_DAY_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, item_id) AS INTEGER) AS rank, item_id, popularity
FROM (
  SELECT item_id,
         CAST(count(*) FILTER (WHERE action_type = 2)
            + count(DISTINCT user_id) FILTER (WHERE action_type = 1)
            + count(DISTINCT user_id) FILTER (WHERE action_type = 3) AS BIGINT) AS popularity
  FROM {_ENRICHED} e WHERE time_stamp = 1111 AND action_type IN (1, 2, 3)
  GROUP BY item_id)
ORDER BY popularity DESC, item_id LIMIT 100
"""

SALE_DAY_ITEM_REPORT_SQL = f"""
SELECT rank, CAST(rank AS VARCHAR) || chr(9) || 'Item:' || CAST(item_id AS VARCHAR) || ' Popularity:' || CAST(popularity AS VARCHAR) AS line
FROM ({TOP_SALE_DAY_ITEMS_SQL})
"""

TOP_YOUNG_MERCHANTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, merchant_id) AS INTEGER) AS rank, merchant_id, popularity
FROM (
  SELECT merchant_id,
         CAST(count(*) FILTER (WHERE action_type = 2)
            + count(DISTINCT user_id) FILTER (WHERE action_type = 1)
            + count(DISTINCT user_id) FILTER (WHERE action_type = 3) AS BIGINT) AS popularity
  FROM {_ENRICHED} e WHERE time_stamp = 1111 AND action_type IN (1, 2, 3) AND age_range IN (1, 2, 3)
  GROUP BY merchant_id)
ORDER BY popularity DESC, merchant_id LIMIT 100
"""

SALE_DAY_MERCHANT_REPORT_SQL = f"""
SELECT rank, CAST(rank AS VARCHAR) || chr(9) || 'Merchant:' || CAST(merchant_id AS VARCHAR) || ' Popularity:' || CAST(popularity AS VARCHAR) AS line
FROM ({TOP_YOUNG_MERCHANTS_SQL})
"""

SALE_DAY_ITEM_TUPLES_SQL = f"""
SELECT rank, '(' || CAST(item_id AS VARCHAR) || ',' || CAST(popularity AS VARCHAR) || ')' AS line
FROM ({TOP_SALE_DAY_ITEMS_SQL})
"""

TOP_ITEMS_BY_AGE_BAND_SQL = f"""
SELECT age_range, rank, item_id, popularity FROM (
  SELECT age_range, item_id, popularity,
         CAST(row_number() OVER (PARTITION BY age_range ORDER BY popularity DESC, item_id) AS INTEGER) AS rank
  FROM (
    SELECT age_range, item_id,
           CAST(count(*) FILTER (WHERE action_type = 2)
              + count(DISTINCT user_id) FILTER (WHERE action_type = 1)
              + count(DISTINCT user_id) FILTER (WHERE action_type = 3) AS BIGINT) AS popularity
    FROM {_ENRICHED} e
    WHERE time_stamp = 1111 AND action_type IN (1, 2, 3) AND age_range BETWEEN 1 AND 8
    GROUP BY age_range, item_id))
WHERE rank <= 10
"""

JOIN_LOG_PROFILES_SQL = f"SELECT * FROM {_ENRICHED} e"

SALE_DAY_PURCHASES_BY_GENDER_SQL = """
SELECT i.gender, CAST(count(*) AS BIGINT) AS n
FROM user_log l JOIN user_info i USING (user_id)
WHERE l.time_stamp = 1111 AND l.action_type = 2 AND i.gender IN (0, 1)
GROUP BY i.gender
"""

SALE_DAY_GENDER_RATIO_SQL = f"""
SELECT CAST(sum(n) FILTER (WHERE gender = 1) AS DOUBLE) / NULLIF(CAST(sum(n) FILTER (WHERE gender = 0) AS DOUBLE), 0) AS ratio
FROM ({SALE_DAY_PURCHASES_BY_GENDER_SQL})
"""

SALE_DAY_PURCHASES_BY_AGE_SQL = """
SELECT i.age_range, CAST(count(*) AS BIGINT) AS n
FROM user_log l JOIN user_info i USING (user_id)
WHERE l.time_stamp = 1111 AND l.action_type = 2 AND i.age_range BETWEEN 1 AND 8 AND i.gender IN (0, 1)
GROUP BY i.age_range ORDER BY i.age_range
"""

SALE_DAY_AGE_SHARE_SQL = f"""
SELECT age_range, n, n / sum(n) OVER () AS share FROM ({SALE_DAY_PURCHASES_BY_AGE_SQL}) ORDER BY age_range
"""

MERCHANT_SCORECARD_SQL = """
SELECT merchant_id,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE time_stamp = 1111 AND action_type = 2)
          + count(DISTINCT user_id) FILTER (WHERE time_stamp = 1111 AND action_type = 1)
          + count(DISTINCT user_id) FILTER (WHERE time_stamp = 1111 AND action_type = 3) AS BIGINT) AS popularity,
       CAST(count(DISTINCT user_id) FILTER (WHERE action_type = 2) AS BIGINT) AS n_buyers,
       CAST(count(DISTINCT cat_id) + max(CASE WHEN cat_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS mer_cat
FROM user_log GROUP BY merchant_id
"""

PURCHASES_CUBE_SQL = """
SELECT CASE WHEN grouping(a) = 0 THEN a END AS age_range, CASE WHEN grouping(g) = 0 THEN g END AS gender, cat_id, CAST(count(*) AS BIGINT) AS n
FROM (SELECT CAST(CASE WHEN age_range BETWEEN 1 AND 8 THEN age_range ELSE 0 END AS INT) AS a, CAST(CASE WHEN gender IN (0, 1) THEN gender ELSE 2 END AS INT) AS g, cat_id
      FROM user_log LEFT JOIN user_info USING (user_id) WHERE action_type = 2 AND time_stamp = 1111)
GROUP BY CUBE (a, g, cat_id)
"""
