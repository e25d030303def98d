"""Readers for plain files: text corpora and headerless delimited tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_corpus(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the text files under ``paths``: (file_name, text).

    Files are split across tasks like any text source; the file name comes from
    the scan's file metadata.
    """
    lines = spark.read.text(paths)
    return lines.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text"))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Headerless delimited text with positional columns named and typed by ``schema``.

    Empty fields are NULL; a field that does not parse as its type is NULL too
    (use :mod:`basketry.sources.feed` to quarantine such lines instead).
    """
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_routed_files(spark: SparkSession, folder: str, suffixes: list[str]) -> dict[str, DataFrame]:
    """Lines of the files in ``folder`` routed by name suffix: {suffix: (file_name, line)}.

    Each suffix is its own scan restricted by a file-name glob, so files that
    match no suffix are never read.
    """
    routed = {}
    for suffix in suffixes:
        lines = spark.read.option("pathGlobFilter", f"*{suffix}").text(folder)
        routed[suffix] = lines.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    return routed
