"""Buying behaviour over the whole action log: retention, conversion, baskets and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import run_dir
from ..operators import baskets, carts, recommend, segments, sequences, trends
from ..sources.sinks import stored
from ..sources.tables import read_table


def merchant_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers of each merchant and first-purchase month who buy there again, per later month."""
    return baskets.merchant_retention(read_table(spark, data_dir, "user_log"))


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how often a click, cart addition or favourite mark is followed by a purchase of the item."""
    return baskets.category_conversion(read_table(spark, data_dir, "user_log"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that a user bought on the same day, and how much more often than chance."""
    return baskets.items_bought_together(read_table(spark, data_dir, "user_log"))


def recommend_merchants(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Ten merchants for every buyer among those where the buyer never bought, by predicted interest.

    The fitted model is saved under ``out_dir/model``; ``out_dir/held_out`` tells which
    share of held-out purchases a model fitted without them recommends.
    """
    out_dir = out_dir or run_dir(spark, "recommend_merchants")
    counts = stored(recommend.interests(read_table(spark, data_dir, "user_log")), "interests")
    users, merchants = recommend.numbered(counts, "user_id", "user"), recommend.numbered(counts, "merchant_id", "merchant")
    rows = stored(counts.join(users, "user_id").join(merchants, "merchant_id").select("user", "merchant", "n"), "numbered_interests")
    recommend.held_out_hits(rows, seed).write.parquet(f"{out_dir}/held_out")
    if rows.isEmpty():
        return spark.createDataFrame([], "user_id long, rank int, merchant_id long, score double")
    model = recommend.fit_interests(rows, seed)
    model.save(f"{out_dir}/model")
    best = stored(recommend.recommend_new(model, rows), "recommendations")
    return best.join(users, "user").join(merchants, "merchant").select("user_id", "rank", "merchant_id", "score")


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a merchant sold far more or less than in the four weeks before."""
    return trends.sales_anomalies(read_table(spark, data_dir, "user_log"))


def time_to_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long it takes until buyers return to a merchant, those still waiting included."""
    return trends.return_curve(read_table(spark, data_dir, "user_log"))


def customer_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five segments of buyers by how recently, how often and how widely they buy.

    The size and the mean figures of every segment are written to ``out_dir/segments``.
    """
    out_dir = out_dir or run_dir(spark, "customer_segments")
    buyers = stored(segments.segment_buyers(segments.buyer_figures(read_table(spark, data_dir, "user_log"))), "buyers")
    segments.describe_segments(buyers).write.parquet(f"{out_dir}/segments")
    return buyers


def cart_recovery_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many carts left for a week still lead to a purchase at the merchant, and after how many days."""
    return carts.cart_recovery(stored(carts.cart_days(read_table(spark, data_dir, "user_log")), "cart_days"))


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that at least 1% of the buyers bought one after another."""
    return sequences.frequent_sequences(read_table(spark, data_dir, "user_log"), share=0.01)


MERCHANT_RETENTION_SQL = """
WITH bought AS (SELECT DISTINCT merchant_id, user_id, time_stamp // 100 AS month FROM user_log WHERE action_type = 2),
     firsts AS (SELECT merchant_id, user_id, min(month) AS first_month FROM bought GROUP BY ALL),
     counts AS (SELECT merchant_id, first_month, month, count(*) AS n_buyers FROM bought JOIN firsts USING (merchant_id, user_id) GROUP BY ALL)
SELECT c.merchant_id, c.first_month, c.month, c.n_buyers, c.n_buyers / f.n_buyers AS retention
FROM counts c JOIN counts f ON f.merchant_id = c.merchant_id AND f.first_month = c.first_month AND f.month = c.first_month
"""

CATEGORY_CONVERSION_SQL = """
WITH firsts AS (SELECT cat_id, action_type, user_id, item_id, min(time_stamp) AS first_day FROM user_log WHERE action_type IN (0, 1, 3) GROUP BY ALL),
     judged AS (SELECT *, EXISTS (SELECT 1 FROM user_log b WHERE b.action_type = 2 AND b.cat_id = f.cat_id AND b.user_id = f.user_id
                                  AND b.item_id = f.item_id AND b.time_stamp >= f.first_day) AS bought FROM firsts f)
SELECT cat_id, action_type, count(*) AS n_pairs, count(*) FILTER (WHERE bought) AS n_bought, count(*) FILTER (WHERE bought) / count(*) AS conversion
FROM judged GROUP BY cat_id, action_type
"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT user_id, time_stamp, item_id FROM user_log WHERE action_type = 2),
     items AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id),
     pairs AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_baskets
               FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.time_stamp = b.time_stamp AND a.item_id < b.item_id GROUP BY ALL)
SELECT item_a, item_b, n_baskets, a.n AS n_a, b.n AS n_b,
       n_baskets * (SELECT count(*) FROM (SELECT DISTINCT user_id, time_stamp FROM bought)) / (a.n * b.n) AS lift
FROM pairs JOIN items a ON a.item_id = item_a JOIN items b ON b.item_id = item_b
"""

DAILY_SALES_ANOMALIES_SQL = """
WITH days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS day FROM (SELECT make_date(2000, time_stamp // 100, time_stamp % 100) AS d FROM user_log)),
     bought AS (SELECT merchant_id, make_date(2000, time_stamp // 100, time_stamp % 100) AS day, count(*) AS n FROM user_log WHERE action_type = 2 GROUP BY ALL),
     filled AS (SELECT merchant_id, day, coalesce(n, 0) AS sales FROM (SELECT DISTINCT merchant_id FROM bought) CROSS JOIN days LEFT JOIN bought USING (merchant_id, day)),
     framed AS (SELECT *, sum(sales) OVER w AS s, sum(sales * sales) OVER w AS q, count(*) OVER w AS c
                FROM filled WINDOW w AS (PARTITION BY merchant_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT merchant_id, CAST(month(day) * 100 + day(day) AS INT) AS time_stamp, sales, s / 28 AS mean_before, sqrt(28 * q - s * s) / 28 AS sd_before
FROM framed WHERE c = 28 AND (28 * sales - s) * (28 * sales - s) > 9 * (28 * q - s * s)
"""

TIME_TO_REPEAT_PURCHASE_SQL = """
WITH bought AS (SELECT DISTINCT user_id, merchant_id, make_date(2000, time_stamp // 100, time_stamp % 100) AS day FROM user_log WHERE action_type = 2),
     numbered AS (SELECT *, lead(day) OVER w AS next_day, row_number() OVER w AS i FROM bought WINDOW w AS (PARTITION BY user_id, merchant_id ORDER BY day)),
     waits AS (SELECT coalesce(next_day, (SELECT max(make_date(2000, time_stamp // 100, time_stamp % 100)) FROM user_log)) - day AS days, next_day IS NOT NULL AS returned FROM numbered WHERE i = 1),
     lengths AS (SELECT days, count(*) AS n, count(*) FILTER (WHERE returned) AS n_returned FROM waits GROUP BY days),
     waiting AS (SELECT days, CAST(sum(n) OVER (ORDER BY days DESC) AS BIGINT) AS n_waiting, n_returned FROM lengths)
SELECT CAST(days AS INT) AS days, n_waiting, n_returned, 1 - product(1 - n_returned / n_waiting) OVER (ORDER BY days) AS share_returned
FROM waiting WHERE n_returned > 0
"""

CART_RECOVERY_BY_MERCHANT_SQL = """
WITH days AS (SELECT DISTINCT user_id, merchant_id, action_type, make_date(2000, time_stamp // 100, time_stamp % 100) AS day FROM user_log),
     carts AS (SELECT merchant_id, day, (SELECT min(b.day) FROM days b WHERE b.action_type = 2 AND b.user_id = c.user_id
                                         AND b.merchant_id = c.merchant_id AND b.day >= c.day) AS next_bought
               FROM days c WHERE action_type = 1 AND user_id IS NOT NULL AND merchant_id IS NOT NULL AND day + 7 < (SELECT max(day) FROM days))
SELECT merchant_id, count(*) AS n_left, count(next_bought) AS n_recovered, count(next_bought) / count(*) AS recovery, avg(next_bought - day) AS mean_days
FROM carts WHERE next_bought IS NULL OR next_bought > day + 7 GROUP BY merchant_id
"""
