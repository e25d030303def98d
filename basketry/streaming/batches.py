"""Per-batch output folders and reading the current result from them."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
ATTEMPT = "attempt"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a new attempt folder of that batch.

    A batch replayed after a failure writes another attempt instead of
    replacing files; readers take each batch's newest attempt, so the result is
    as if the batch had run once.
    """
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{root}/{BATCH}={batch_id}/{ATTEMPT}={attempt}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every row of every batch's newest attempt, with its ``batch_id``."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType())])
    try:
        rows = spark.read.schema(full).option("basePath", root).parquet(root)
    except AnalysisException:
        # no batch has produced output yet
        return spark.createDataFrame([], full).drop(ATTEMPT)
    newest = rows.groupBy(BATCH).agg(F.max(ATTEMPT).alias(ATTEMPT))
    return rows.join(newest, [BATCH, ATTEMPT], "left_semi").drop(ATTEMPT)


UPTO = "upto"


def _snapshots(root: str) -> str:
    return f"{root}_snapshots"


def _newest_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> tuple[DataFrame | None, int | None]:
    """The newest compacted snapshot (its rows and the last batch it covers), if any."""
    full = T.StructType(schema.fields + [T.StructField(UPTO, T.LongType()), T.StructField(ATTEMPT, T.StringType())])
    try:
        snaps = spark.read.schema(full).option("basePath", _snapshots(root)).parquet(_snapshots(root))
    except AnalysisException:
        return None, None
    newest = snaps.groupBy(UPTO).agg(F.max(ATTEMPT).alias(ATTEMPT)).orderBy(F.col(UPTO).desc()).first()
    if newest is None:
        return None, None
    rows = snaps.where((F.col(UPTO) == newest[UPTO]) & (F.col(ATTEMPT) == newest[ATTEMPT]))
    return rows.drop(ATTEMPT).withColumnRenamed(UPTO, BATCH), int(newest[UPTO])


@dataclass(frozen=True)
class Base:
    """A compacted table and the last batch it covers."""

    path: str
    upto: int


def write_base(df: DataFrame, root: str, upto: int) -> Base:
    """Write ``df`` as the table that covers all batches up to ``upto``."""
    path = f"{_snapshots(root)}/{UPTO}={upto}/{ATTEMPT}={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return Base(path, upto)


def newest_base(spark: SparkSession, root: str) -> Base | None:
    """The newest table written by :func:`write_base`, if any."""
    keys = T.StructType([T.StructField(UPTO, T.LongType()), T.StructField(ATTEMPT, T.StringType())])
    try:
        found = spark.read.schema(keys).parquet(_snapshots(root)).groupBy(UPTO).agg(F.max(ATTEMPT).alias(ATTEMPT))
    except AnalysisException:
        return None
    newest = found.orderBy(F.col(UPTO).desc()).first()
    return newest and Base(f"{_snapshots(root)}/{UPTO}={newest[UPTO]}/{ATTEMPT}={newest[ATTEMPT]}", newest[UPTO])


def latest_per_key(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """For update-mode outputs: the row of each key from the newest batch that emitted it.

    Reads the newest compacted snapshot plus only the batches written after it.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    rows = read_batches(spark, root, schema)
    snapshot, upto = _newest_snapshot(spark, root, schema)
    if snapshot is not None:
        rows = rows.where(F.col(BATCH) > upto).unionByName(snapshot)
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("__v"))
    return newest.select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def compact(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]) -> None:
    """Write the current result once as a snapshot covering every batch so far.

    Later reads start from it, so reading stays proportional to the result plus
    the batches since, however long the stream runs.  Nothing is removed.
    """
    last = read_batches(spark, root, schema).agg(F.max(BATCH)).first()[0]
    _, upto = _newest_snapshot(spark, root, schema)
    if last is None or (upto is not None and last <= upto):
        return
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    current = latest_per_key(spark, root, schema, keys)
    current.write.mode("errorifexists").parquet(f"{_snapshots(root)}/{UPTO}={last}/{ATTEMPT}={attempt}")


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "update") -> None:
    """Process everything available now in micro-batches, then stop.

    Progress (offsets, commits and aggregation state) lives in ``checkpoint``;
    running again with the same checkpoint picks up only new input.
    """
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
