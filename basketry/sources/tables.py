"""Typed access to the stored input tables.

Every table is read with an explicit schema so that a file with drifting types
fails loudly instead of being coerced, and so that Catalyst can prune columns
and push filters straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USER_LOG = _schema(
    ("user_id", _L), ("item_id", _L), ("cat_id", _L), ("merchant_id", _L),
    ("brand_id", _L), ("time_stamp", _I), ("action_type", _I),
)
USER_INFO = _schema(("user_id", _L), ("age_range", _I), ("gender", _I))
PAIR_LABELS = _schema(("user_id", _L), ("merchant_id", _L), ("label", _I))
RAW_FEED = _schema(("file_name", _S), ("line_no", _L), ("line", _S))
STOP_WORDS = _schema(("word", _S))
CORPUS_LINES = _schema(("file_name", _S), ("line_no", _L), ("text", _S))
FRIEND_LINES = _schema(("source_file", _S), ("line", _S))
POINT_LINES = _schema(("point_id", _L), ("line", _S))
CELLS = _schema(
    ("row_key", _S), ("family", _S), ("qualifier", _S), ("value", _S), ("version", _L),
)

EVENTS = _schema(
    ("event_id", _L), ("ts", T.TimestampNTZType()), ("user_id", _L), ("event_type", _S), ("value", T.DoubleType()), ("props", _S),
)
DOCUMENTS = _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L))
BENCHMARK = _schema(("item_id", _L), ("text", _S))

SCHEMAS: dict[str, T.StructType] = {
    "user_log": USER_LOG,
    "user_info": USER_INFO,
    "train_pairs": PAIR_LABELS,
    "test_pairs": PAIR_LABELS,
    "raw_feed": RAW_FEED,
    "stop_words": STOP_WORDS,
    "corpus_lines": CORPUS_LINES,
    "friend_lines": FRIEND_LINES,
    "point_lines": POINT_LINES,
    "student_cells": CELLS,
    "cell_updates": CELLS,
    "events": EVENTS,
    "documents": DOCUMENTS,
    "benchmark": BENCHMARK,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of the Parquet files delivered for it.

    These are ``<name>.parquet``, a file or a folder of files, and the later
    deliveries ``<name>_part*.parquet`` beside it.  New files become input of later
    micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}{{,_part*}}.parquet")
