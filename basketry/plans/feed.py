"""Jobs over the delivered text files: typed records, rejected lines, enriched log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..config import run_dir
from ..operators.profiles import enrich_log
from ..sources import feed
from ..sources.sinks import read_written_table, write_table
from ..sources.tables import USER_INFO, USER_LOG, read_table

ENRICHED_LOG = T.StructType(USER_LOG.fields + USER_INFO.fields[1:])


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_feed")


def feed_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid action-log lines of the ``_log.csv`` files, typed, with file name and line number."""
    return feed.parse_records(_feed(spark, data_dir), feed.LOG_RECORD)


def feed_profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid profile lines of the ``_info.csv`` files, typed, with file name and line number."""
    return feed.parse_records(_feed(spark, data_dir), feed.PROFILE_RECORD)


def feed_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid line of a data file, blank lines included, exactly as stored."""
    return feed.rejected_lines(_feed(spark, data_dir))


def enrich_feed_log(spark: SparkSession, data_dir: str, out_dir: str | None = None, sep: str = ",") -> DataFrame:
    """Route files by suffix, validate, quarantine bad lines, join log to profiles, write.

    Writes ``rejected/`` (file name, line number, line as stored) and ``enriched/``
    (headerless delimited log records with the profile's age band and gender)
    under ``out_dir``, and returns the enriched log as written.
    """
    out_dir = out_dir or run_dir(spark, "enrich_feed_log")
    raw = _feed(spark, data_dir)
    feed.rejected_lines(raw).write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    log = feed.parse_records(raw, feed.LOG_RECORD, keep=())
    profiles = feed.parse_records(raw, feed.PROFILE_RECORD, keep=())
    write_table(enrich_log(log, profiles), f"{out_dir}/enriched", sep=sep)
    return read_written_table(spark, f"{out_dir}/enriched", ENRICHED_LOG, sep=sep)


def _record_sql(record: feed.RecordType) -> tuple[str, str, list[str]]:
    """Expected-result SQL (DuckDB) for the valid records of one type and their validity test."""
    clean = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"
    n = len(record.fields)
    checks = [f"len(f) = {n}"]
    values = []
    for i, fld in enumerate(record.fields, start=1):
        typed = f"CASE WHEN regexp_full_match(f[{i}], '[0-9]+') THEN TRY_CAST(f[{i}] AS {fld.dtype.upper()}) END"
        present = f"({typed}) IS NOT NULL"
        checks.append(present if fld.required else f"({present} OR f[{i}] = '')")
        values.append(f"{typed} AS {fld.name}")
    src = f"(SELECT *, string_split({clean}, ',') AS f FROM raw_feed WHERE suffix(file_name, '{record.suffix}'))"
    valid = " AND ".join(f"coalesce({c}, false)" for c in checks)
    return src, valid, values


def _records_sql(record: feed.RecordType) -> str:
    src, valid, values = _record_sql(record)
    return f"SELECT file_name, line_no, {', '.join(values)} FROM {src} WHERE {valid}"


def _rejected_sql() -> str:
    parts = []
    for record in feed.RECORD_TYPES:
        src, valid, _ = _record_sql(record)
        parts.append(f"SELECT file_name, line_no, line FROM {src} WHERE NOT ({valid})")
    return " UNION ALL ".join(parts)


FEED_LOG_RECORDS_SQL = _records_sql(feed.LOG_RECORD)
FEED_PROFILE_RECORDS_SQL = _records_sql(feed.PROFILE_RECORD)
FEED_REJECTED_LINES_SQL = _rejected_sql()
ENRICH_FEED_LOG_SQL = f"""
SELECT l.user_id, l.item_id, l.cat_id, l.merchant_id, l.brand_id, l.time_stamp, l.action_type, p.age_range, p.gender
FROM ({FEED_LOG_RECORDS_SQL}) l JOIN ({FEED_PROFILE_RECORDS_SQL}) p ON l.user_id = p.user_id
WHERE p.gender IS NOT NULL
"""
