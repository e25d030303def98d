"""Action-log overviews: approximate distinct users and activity quantiles, the
catalog registration of the log tables, and a quick ordered preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import PURCHASE
from ..operators.approx import approx_distinct, approx_quantiles
from ..sources.catalog import register_external_table
from ..sources.tables import SCHEMAS, read_table, table_path

LOG_TABLES = ("user_log", "user_info")


def approx_merchant_buyers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct purchasers of every merchant with a purchase, any day."""
    log = read_table(spark, data_dir, "user_log").where(F.col("action_type") == PURCHASE)
    return approx_distinct(log, ["merchant_id"], "user_id", "approx_buyers", rsd)


def approx_daily_active_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active users of every day present (late rows on their own day)."""
    return approx_distinct(read_table(spark, data_dir, "user_log"), ["time_stamp"], "user_id", "approx_users", rsd)


def approx_activity_quantiles(spark: SparkSession, data_dir: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Per action type, approximate quantiles of the rows per active user of that type."""
    per_user = read_table(spark, data_dir, "user_log").groupBy("action_type", "user_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return approx_quantiles(per_user, ["action_type"], "rows", qs, accuracy).select(
        "action_type", "q", F.col("value").cast("long").alias("value")
    )


def register_log_tables(spark: SparkSession, data_dir: str, database: str = "retail") -> DataFrame:
    """Create ``database`` if missing and register the log and profile files as its tables.

    Tables are external over the existing files (nothing is copied); running
    again re-registers them.  Returns each table's row count as seen by SQL.
    """
    for name in LOG_TABLES:
        register_external_table(spark, database, name, table_path(data_dir, name), SCHEMAS[name])
    counts = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {database}.{name}" for name in LOG_TABLES
    )
    return spark.sql(counts)


def preview_user_log(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` log rows ordered by every column ascending, NULLs first."""
    log = read_table(spark, data_dir, "user_log")
    return log.orderBy(*[F.col(c).asc_nulls_first() for c in log.columns]).limit(n)


REGISTER_LOG_TABLES_SQL = """
SELECT 'user_log' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM user_log
UNION ALL SELECT 'user_info', count(*) FROM user_info
"""

PREVIEW_USER_LOG_SQL = """
SELECT * FROM user_log
ORDER BY user_id NULLS FIRST, item_id NULLS FIRST, cat_id NULLS FIRST, merchant_id NULLS FIRST,
         brand_id NULLS FIRST, time_stamp NULLS FIRST, action_type NULLS FIRST
LIMIT 10
"""
