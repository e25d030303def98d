"""Streaming jobs: running counts, live popularity, feed ingestion and cell upserts.

Every job takes the folder its input files are delivered to and a job folder
(``out_dir``) holding its checkpoint and outputs.  It processes all delivered
input, then returns the current result as a batch DataFrame.  Calling it again
with the same ``out_dir`` after more files arrive processes only the new files.
No watermark is set: late rows always count towards their own key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import run_dir
from ..functions.codes import CART, FAVOURITE, PURCHASE, SALE_DAY
from ..operators import carts, text, visits
from ..operators import cells as C
from ..sources import feed
from ..sources.tables import read_table, stream_table
from . import batches

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def _running_counts(stream: DataFrame, keys: list[str], out_dir: str, schema: T.StructType) -> None:
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(batch, f"{out_dir}/results", batch_id)

    batches.run_to_end(counts.select(*[f.name for f in schema.fields]), handle, f"{out_dir}/checkpoint")


def stream_daily_action_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running row counts per (day, action type) of the streamed action log."""
    out_dir = out_dir or run_dir(spark, "stream_daily_action_counts")
    schema = _schema(("time_stamp", _I), ("action_type", _I), ("n", _L))
    keys = ["time_stamp", "action_type"]
    _running_counts(stream_table(spark, data_dir, "user_log", max_files_per_trigger), keys, out_dir, schema)
    batches.compact(spark, f"{out_dir}/results", schema, keys)
    return batches.latest_per_key(spark, f"{out_dir}/results", schema, keys)


def stream_word_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running occurrences of every word of the streamed corpus lines."""
    out_dir = out_dir or run_dir(spark, "stream_word_counts")
    schema = _schema(("word", _S), ("n", _L))
    tokens = text.words(stream_table(spark, data_dir, "corpus_lines", max_files_per_trigger))
    _running_counts(tokens, ["word"], out_dir, schema)
    batches.compact(spark, f"{out_dir}/results", schema, ["word"])
    return batches.latest_per_key(spark, f"{out_dir}/results", schema, ["word"])


def stream_sale_day_item_popularity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, day: int = SALE_DAY,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sale-day item popularity kept current while the log streams in.

    Cart and favourite rows pass a streaming de-duplication on (item, user,
    action), so each distinct carting or favouriting user arrives once; every
    purchase row passes.  One running count per item over that union is the
    popularity.  State is bounded by the distinct (item, user) pairs of the day.
    """
    out_dir = out_dir or run_dir(spark, "stream_sale_day_item_popularity")
    log = stream_table(spark, data_dir, "user_log", max_files_per_trigger).where(F.col("time_stamp") == day)
    firsts = (
        log.where(F.col("action_type").isin(CART, FAVOURITE))
        .dropDuplicates(["item_id", "user_id", "action_type"])
        .select("item_id")
    )
    purchases = log.where(F.col("action_type") == PURCHASE).select("item_id")
    scored = firsts.unionByName(purchases).groupBy("item_id").agg(F.count(F.lit(1)).alias("popularity"))
    schema = _schema(("item_id", _L), ("popularity", _L))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(batch, f"{out_dir}/results", batch_id)

    batches.run_to_end(scored, handle, f"{out_dir}/checkpoint")
    batches.compact(spark, f"{out_dir}/results", schema, ["item_id"])
    return batches.latest_per_key(spark, f"{out_dir}/results", schema, ["item_id"])


LOG_RECORDS = _schema(
    ("file_name", _S), ("line_no", _L), ("user_id", _L), ("item_id", _L), ("cat_id", _L), ("merchant_id", _L),
    ("brand_id", _L), ("time_stamp", _I), ("action_type", _I),
)


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append valid log lines of the delivered ``_log.csv`` files; quarantine the rest.

    Two stateless queries over the same stream write with Spark's Parquet file
    sink: typed records to ``out_dir/log`` and invalid lines (file name, line
    number, line as stored) to ``out_dir/rejected``.  The sink's commit log makes
    every append exactly-once, so any reader of those folders sees each line
    once, across stops and restarts.
    """
    out_dir = out_dir or run_dir(spark, "stream_feed_ingest")
    lines = stream_table(spark, data_dir, "raw_feed", max_files_per_trigger)
    outputs = {
        "log": feed.parse_records(lines, feed.LOG_RECORD),
        "rejected": feed.rejected_lines(lines, [feed.LOG_RECORD]),
    }
    queries = [
        frame.writeStream.format("parquet")
        .option("path", f"{out_dir}/{name}")
        .option("checkpointLocation", f"{out_dir}/checkpoint/{name}")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
        for name, frame in outputs.items()
    ]
    for query in queries:
        query.awaitTermination()
    return spark.read.schema(LOG_RECORDS).parquet(f"{out_dir}/log")


WRITES = _schema(("row_key", _S), ("family", _S), ("qualifier", _S), ("value", _S), ("version", _L), ("source", _I))


def stream_cell_upserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, table: str = "students",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert streamed cell writes into the student table; the newest version wins.

    ``table`` becomes a view over the stored cells and the writes of every batch,
    so each batch is visible as soon as it is written.  The winner is a maximum
    over (version, update-before-stored, value): a stale write never wins, and a
    replayed batch changes nothing.  After a run, the batches are merged into a new
    base, and later reads start from it.
    """
    out_dir = out_dir or run_dir(spark, "stream_cell_upserts")
    updates = f"{out_dir}/updates"
    base = batches.newest_base(spark, updates)
    if base is None:
        stored = C.latest_cells(read_table(spark, data_dir, "student_cells")).withColumn("source", F.lit(C.STORED))
        batches.write_batch(spark.createDataFrame([], WRITES).coalesce(1), updates, -1)
        base = batches.write_base(stored, updates, -1)
    C.publish_live_view(spark, table, base.path, updates, base.upto)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(C.newest_writes(batch).withColumn("source", F.lit(C.UPDATE)), updates, batch_id)

    batches.run_to_end(stream_table(spark, data_dir, "cell_updates", max_files_per_trigger), handle, f"{out_dir}/checkpoint", mode="append")
    writes = batches.read_batches(spark, updates, WRITES).where(F.col(batches.BATCH) > base.upto)
    last = writes.agg(F.max(batches.BATCH)).first()[0]
    if last is not None:
        merged = spark.read.schema(WRITES).parquet(base.path).unionByName(writes.drop(batches.BATCH))
        base = batches.write_base(C.merge_sources(merged), updates, last)
        C.publish_live_view(spark, table, base.path, updates, base.upto)
    return spark.table(table).select(*C.CELL_COLUMNS)


def _merged_summary(
    spark: SparkSession, stream: DataFrame, summarise: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame], out_dir: str
) -> DataFrame:
    """Summarise each micro-batch, and merge all summaries after the run.

    ``merge`` must give the same result in whatever order and groups it meets the
    summaries, so late rows count like others.  What it returns is stored as the base of
    the next run.  A batch that is replayed replaces its summary, or is already covered.
    """
    root = f"{out_dir}/summaries"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(summarise(batch), root, batch_id)

    batches.run_to_end(stream, handle, f"{out_dir}/checkpoint", mode="append")
    schema = summarise(spark.createDataFrame([], stream.schema)).schema
    rows, base = batches.read_batches(spark, root, schema), batches.newest_base(spark, root)
    if base:
        rows = rows.where(F.col(batches.BATCH) > base.upto)
    last = rows.agg(F.max(batches.BATCH)).first()[0]
    if last is not None:
        rows = rows.drop(batches.BATCH)
        base = batches.write_base(merge(rows.unionByName(spark.read.schema(schema).parquet(base.path)) if base else rows), root, last)
    return spark.read.schema(schema).parquet(base.path) if base else spark.createDataFrame([], schema)


def stream_user_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Visits of every user while events stream in, with their events and purchases.

    A late event extends its visit or joins two into one.
    """
    out_dir = out_dir or run_dir(spark, "stream_user_sessions")
    events = stream_table(spark, data_dir, "events", max_files_per_trigger)
    spans = _merged_summary(spark, events, lambda batch: visits.event_spans(batch, {"n_purchases": "purchase"}), visits.merge_spans, out_dir)
    return visits.with_end(spans)


def stream_abandoned_carts(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Users who filled a cart at a merchant while the log streamed in, and bought nothing there within a week.

    A purchase that arrives late withdraws the report of its cart.
    """
    out_dir = out_dir or run_dir(spark, "stream_abandoned_carts")
    log = stream_table(spark, data_dir, "user_log", max_files_per_trigger)
    return carts.abandoned(_merged_summary(spark, log, carts.cart_days, carts.merge_cart_days, out_dir))


# Expected-result SQL (DuckDB dialect) for the final result once every row has arrived.
STREAM_DAILY_ACTION_COUNTS_SQL = (
    "SELECT time_stamp, action_type, CAST(count(*) AS BIGINT) AS n FROM user_log GROUP BY time_stamp, action_type"
)

STREAM_ABANDONED_CARTS_SQL = """
WITH days AS (SELECT DISTINCT user_id, merchant_id, action_type, time_stamp, make_date(2000, time_stamp // 100, time_stamp % 100) AS day FROM user_log)
SELECT user_id, merchant_id, time_stamp AS cart_day FROM days c
WHERE action_type = 1 AND day + 7 < (SELECT max(day) FROM days) AND NOT EXISTS (
    SELECT 1 FROM days b WHERE b.action_type = 2 AND b.user_id = c.user_id AND b.merchant_id = c.merchant_id AND b.day BETWEEN c.day AND c.day + 7)
"""
