"""Joining the action log and labelled pairs to user profiles, and profile cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import known_age, known_gender

LOG_COLUMNS = ["user_id", "item_id", "cat_id", "merchant_id", "brand_id", "time_stamp", "action_type"]


def enrich_log(log: DataFrame, info: DataFrame, require_gender: bool = True) -> DataFrame:
    """Inner join of the log to profiles on user: one row per (log row, profile row).

    Profiles without a gender join nothing when ``require_gender`` is set, so a
    user known only by such profiles drops out.  Repeated profiles multiply rows.
    """
    profiles = info.select("user_id", "age_range", "gender")
    if require_gender:
        profiles = profiles.where(F.col("gender").isNotNull())
    return log.select(*LOG_COLUMNS).join(profiles, "user_id", "inner").select(*LOG_COLUMNS, "age_range", "gender")


def attach_profile(df: DataFrame, info: DataFrame) -> DataFrame:
    """Left join to profiles: one row per matching profile row, or one with NULL codes."""
    return df.join(info.select("user_id", "age_range", "gender"), "user_id", "left").select(
        *df.columns, "age_range", "gender"
    )


def clean_labels(pairs: DataFrame) -> DataFrame:
    """Keep labelled pairs with label 0 or 1 and no NULL in any column."""
    return pairs.where(F.col("label").isin(0, 1)).na.drop()


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    return df.na.drop(subset=list(cols))


def fill_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace NULLs by the column mean, computing means as doubles (no truncation).

    The means are one scalar subquery over the table, evaluated by Spark when the
    result runs; a column with no value at all stays NULL.
    """
    cols = list(cols)
    means = df.select(F.struct(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols])).scalar()
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), means.getField(c)) for c in cols})


def validity_flags(df: DataFrame) -> DataFrame:
    """Add 0/1 flags ``has_age`` (age band 1-8) and ``has_gender`` (gender 0 or 1)."""
    return df.withColumns(
        {
            "has_age": known_age("age_range").cast("int"),
            "has_gender": known_gender("gender").cast("int"),
        }
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column: one aggregate pass, then unpivoted to rows."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )
    return counts.unpivot("__rows", df.columns, "column_name", "n_null").select(
        "column_name", F.col("n_null").cast("long"), F.col("__rows").cast("long").alias("n_rows")
    )
