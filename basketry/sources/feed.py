"""Validation of delivered delimited text lines into typed records.

A delivery is a table of ``(file_name, line_no, line)``.  Files are routed to a
record type by the suffix of their name (``_log.csv`` action-log records,
``_info.csv`` profile records); other files are not data.  A line is valid when,
after dropping one trailing carriage return, splitting it on commas gives exactly
the record's number of fields, and every field is either empty (only where the
column may be missing) or ASCII digits that fit the column's type.  Anything
else -- blanks, signs, decimals, full-width digits, other separators, blank
lines -- is rejected and kept aside with its file name and line number.

Validation is a per-row projection: it runs inside whole-stage code generation
with no shuffle, so it scales with the number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    name: str
    dtype: str  # "bigint" or "int"
    required: bool


@dataclass(frozen=True)
class RecordType:
    suffix: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]


LOG_RECORD = RecordType(
    "_log.csv",
    (
        Field("user_id", "bigint", True),
        Field("item_id", "bigint", True),
        Field("cat_id", "bigint", True),
        Field("merchant_id", "bigint", True),
        Field("brand_id", "bigint", False),
        Field("time_stamp", "int", True),
        Field("action_type", "int", True),
    ),
)
PROFILE_RECORD = RecordType(
    "_info.csv",
    (
        Field("user_id", "bigint", True),
        Field("age_range", "int", False),
        Field("gender", "int", False),
    ),
)
RECORD_TYPES = (LOG_RECORD, PROFILE_RECORD)


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _typed_fields(line_col: str, record: RecordType) -> tuple[Column, list[Column]]:
    parts = F.split(strip_one_cr(F.col(line_col)), ",", -1)
    checks = [F.size(parts) == len(record.fields)]
    values = []
    for i, field in enumerate(record.fields):
        raw = F.get(parts, i)
        typed = F.when(raw.rlike("^[0-9]+\\z"), raw.try_cast(field.dtype))
        present = typed.isNotNull()
        checks.append(present if field.required else (present | (raw == F.lit(""))))
        values.append(typed.alias(field.name))
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & F.coalesce(c, F.lit(False))
    return valid, values


def route(feed: DataFrame, record: RecordType) -> DataFrame:
    """Lines of the files whose name ends with the record type's suffix."""
    return feed.where(F.col("file_name").endswith(record.suffix))


def parse_records(feed: DataFrame, record: RecordType, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Valid lines of ``record``'s files as typed records, with ``keep`` columns first."""
    valid, values = _typed_fields("line", record)
    return route(feed, record).where(valid).select(*keep, *values)


def rejected_lines(feed: DataFrame, records: Sequence[RecordType] = RECORD_TYPES) -> DataFrame:
    """Every line of a data file that is not a valid record of its file's type, as stored."""
    bad = F.lit(False)
    for record in records:
        valid, _ = _typed_fields("line", record)
        bad = bad | (F.col("file_name").endswith(record.suffix) & ~valid)
    return feed.where(bad).select("file_name", "line_no", "line")


def read_checked(feed_lines: DataFrame, record: RecordType) -> tuple[DataFrame, DataFrame]:
    """Split a record type's lines into (valid typed records, rejected lines as stored)."""
    return parse_records(feed_lines, record), rejected_lines(feed_lines, [record])
