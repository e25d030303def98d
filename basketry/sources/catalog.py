"""Exposing stored files to SQL as catalog tables."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def retire_table(spark: SparkSession, table: str) -> None:
    """Free the name ``table`` without losing data.

    Views and external tables are only names and are dropped; their files stay.  A
    managed table owns its files, so it is renamed to ``<table>_replaced_<time>``.
    """
    if not spark.catalog.tableExists(table):
        return
    kind = spark.catalog.getTable(table).tableType
    if kind in ("VIEW", "TEMPORARY"):
        spark.sql(f"DROP VIEW {table}")
    elif kind == "EXTERNAL":
        spark.sql(f"DROP TABLE {table}")
    else:
        spark.sql(f"ALTER TABLE {table} RENAME TO {table}_replaced_{time.time_ns()}")


def register_external_table(
    spark: SparkSession, database: str, name: str, path: str, schema: T.StructType | None = None, source: str = "parquet", **options: str
) -> DataFrame:
    """Create ``database`` if missing and (re)register ``name`` over the files at ``path``.

    The table is external: nothing is copied, and dropping or re-registering it
    leaves the files alone.  ``options`` pass to the source (e.g. ``sep`` for CSV).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    retire_table(spark, f"{database}.{name}")
    spark.catalog.createTable(f"{database}.{name}", path=path, source=source, schema=schema, **options)
    return spark.table(f"{database}.{name}")
