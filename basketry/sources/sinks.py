"""Writers: headerless delimited tables and one-line-per-row text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import run_dir


def write_table(df: DataFrame, path: str, sep: str = ",", single_file: bool = False, mode: str = "errorifexists") -> str:
    """Write ``df`` as headerless delimited text; NULLs become empty fields.

    The target must not exist yet (``mode`` can say otherwise).
    ``single_file`` funnels only the final write through one task
    (``repartition(1)`` keeps the upstream stages parallel); leave it off for
    large tables.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).option("header", "false").option("sep", sep).option("nullValue", "").csv(path)
    return path


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and read it back.

    Cuts the lineage: later steps read files that every executor sees, so the work
    is done once and a lost executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_written_table(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read back a table written by :func:`write_table` with its schema."""
    return spark.read.schema(schema).option("header", "false").option("sep", sep).option("mode", "FAILFAST").csv(path)


def write_report(
    df: DataFrame, path: str, line_col: str = "line", order_by: str | None = None, single_file: bool = False, mode: str = "errorifexists"
) -> str:
    """Write one text line per row.

    ``order_by`` orders the lines: with ``single_file`` (meant for bounded
    results such as a top-k ranking) one file in that order; otherwise the files
    are range-partitioned so that reading them in name order gives the order.
    """
    out = df
    if order_by is not None and single_file:
        out = out.coalesce(1).sortWithinPartitions(order_by)
    elif order_by is not None:
        out = out.repartitionByRange(F.col(order_by)).sortWithinPartitions(order_by)
    out.select(F.col(line_col).cast("string")).write.mode(mode).text(path)
    return path
