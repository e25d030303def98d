"""Exact de-duplication by Grace hashing: equal texts are found by comparing their whole content.

Spark's shuffle is the first partitioning step.  Inside a task, texts go to an
open-addressing table; what does not fit is partitioned to spill files by
further hash bits, and each file is handled the same way.  Before the shuffle,
every input task merges its own copies, so a text that makes up a third of the
corpus reaches its reducer once per input task, not once per row.
"""

from __future__ import annotations

import hashlib
import struct
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stored

#: Bytes of text that one table holds before it spills.
TABLE_BYTES = 64 << 20
_FANOUT = 16
_RECORD = struct.Struct("<QqqqI")
#: Stands for "no row of this text has an id".
_NO_ID = -(1 << 63)

#: hash, text, largest id, rows that carry that id, rows
Record = tuple[int, bytes, int, int, int]


class ContentTable:
    """Open-addressing hash table of texts, probed linearly, that compares whole contents."""

    def __init__(self) -> None:
        self._slots = [-1] * 1024
        self._entries: list[list] = []
        self.n_bytes = 0

    def _find(self, digest: int, text: bytes) -> int:
        """The slot that holds ``text``, or the free slot where it belongs."""
        mask = len(self._slots) - 1
        slot = digest & mask
        while (at := self._slots[slot]) >= 0:
            entry = self._entries[at]
            if entry[0] == digest and entry[1] == text:
                return slot
            slot = (slot + 1) & mask
        return slot

    def merge(self, record: Record) -> bool:
        """Add ``record`` to the entry of its text; False if the table lacks that text."""
        at = self._slots[self._find(record[0], record[1])]
        if at < 0:
            return False
        entry, (_, _, top, n_top, n) = self._entries[at], record
        if top > entry[2]:
            entry[2:4] = top, n_top
        elif top == entry[2]:
            entry[3] += n_top
        entry[4] += n
        return True

    def insert(self, record: Record) -> None:
        """Add a text that the table lacks."""
        if 3 * len(self._entries) >= 2 * len(self._slots):
            self._slots = [-1] * (2 * len(self._slots))
            for at, entry in enumerate(self._entries):
                self._slots[self._find(entry[0], entry[1])] = at
        self._slots[self._find(record[0], record[1])] = len(self._entries)
        self._entries.append(list(record))
        self.n_bytes += len(record[1]) + 200

    def records(self) -> Iterator[Record]:
        return map(tuple, self._entries)


def combine(records: Iterable[Record], table_bytes: int = TABLE_BYTES) -> Iterator[Record]:
    """Merge copies that lie near each other; a full table is emitted and started anew."""
    table = ContentTable()
    for record in records:
        if not table.merge(record):
            if table.n_bytes >= table_bytes:
                yield from table.records()
                table = ContentTable()
            table.insert(record)
    yield from table.records()


def _read_spill(file) -> Iterator[Record]:
    file.seek(0)
    while head := file.read(_RECORD.size):
        digest, top, n_top, n, length = _RECORD.unpack(head)
        yield digest, file.read(length), top, n_top, n
    file.close()


def merge_all(records: Iterable[Record], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Record]:
    """One record per distinct text, whatever the input size.

    Texts met after the table is full go to spill files by hash, each of which is
    merged in turn.  Every level keeps at least one text, so the recursion ends.
    """
    table, spills = ContentTable(), {}
    for record in records:
        if table.merge(record):
            continue
        if table.n_bytes < table_bytes:
            table.insert(record)
            continue
        digest, text, top, n_top, n = record
        bucket = xxhash.xxh64_intdigest(struct.pack("<Q", digest), seed=level) % _FANOUT
        if bucket not in spills:
            spills[bucket] = tempfile.TemporaryFile()
        spills[bucket].write(_RECORD.pack(digest, top, n_top, n, len(text)) + text)
    yield from table.records()
    del table
    for file in spills.values():
        yield from merge_all(_read_spill(file), table_bytes, level + 1)


_PARTIAL = "slot long, content binary, top long, n_top long, n long"
_GROUPS = "text_sha256 string, keep_id long, n_keep long, group_size long"


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType], batch_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``rows`` whose second field, a text, fills about ``batch_bytes``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[1]) + 40
        if size >= batch_bytes:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


def _combine_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[Record]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                content = text.as_py()
                yield xxhash.xxh64_intdigest(content), content, _NO_ID if doc_id is None else doc_id, 1, 1

    signed = ((h - (1 << 64) if h >> 63 else h, text, top, n_top, n) for h, text, top, n_top, n in combine(rows()))
    yield from _batches(signed, ["slot", "content", "top", "n_top", "n"], [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()])


def _merge_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[Record]:
        for batch in batches:
            slot, content, *counts = (batch.column(i) for i in range(5))
            for h, text, top, n_top, n in zip(slot.to_pylist(), content, *(c.to_pylist() for c in counts)):
                yield h % (1 << 64), text.as_py(), top, n_top, n

    found = (
        (hashlib.sha256(text).hexdigest(), b"", None if top == _NO_ID else top, n_top, n) for _, text, top, n_top, n in merge_all(rows()) if n > 1
    )
    for batch in _batches(found, ["text_sha256", "content", "keep_id", "n_keep", "group_size"], [pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]):
        yield batch.drop_columns(["content"])


def copy_groups(docs: DataFrame) -> DataFrame:
    """The texts that several rows of ``docs`` share, null counting as empty.

    One row per text: ``text_sha256``, ``keep_id`` (largest id, null if no row has
    one), ``n_keep`` (rows that carry that id) and ``group_size``.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    partial = docs.select(F.col("doc_id").cast("long").alias("doc_id"), content.alias("content")).mapInArrow(_combine_task, _PARTIAL)
    return partial.repartition("slot").mapInArrow(_merge_task, _GROUPS)


def _text_digest() -> F.Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def mark_copies(docs: DataFrame) -> DataFrame:
    """For every row, the row of its text that stays: the one with the largest id.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Null text counts as empty.  Rows that share both text and id are all marked
    the same; a row without an id stays only if no copy has one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_digest().alias("text_sha256"))
    return rows.join(copy_groups(docs), "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text: the row with the largest id.

    Exactly repeated rows leave one row.  All columns are returned as they came.
    """
    groups = stored(copy_groups(docs), "copy_groups").select(F.struct("text_sha256", "keep_id", "n_keep").alias("_group"))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"), _text_digest().alias("_digest"))
    joined = rows.join(groups, F.col("_digest") == F.col("_group.text_sha256"), "left")
    stay = joined.where(F.col("_group").isNull() | F.col("_row.doc_id").cast("long").eqNullSafe(F.col("_group.keep_id")))
    repeated = F.coalesce(F.col("_group.n_keep") > 1, F.lit(False))
    if groups.where(F.col("_group.n_keep") > 1).isEmpty():
        return stay.select("_row.*")
    return stay.where(~repeated).unionByName(stay.where(repeated).dropDuplicates(["_digest"])).select("_row.*")
