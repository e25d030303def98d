"""Removing long passages that stand earlier in the corpus, found with a run-length compressed index.

Every window of ``length`` bytes gets an anchor: the 32 bytes in it with the smallest
hash.  Equal windows have equal anchors, so only texts around anchors that occur more
than once need comparing, and windows with one anchor form a *span*.  Of equal spans,
all but the first are repeats.  Different spans around one anchor go to an index:
their Burrows-Wheeler transform, kept as runs.  Streaming each span backwards through
it gives for every window the class of equal windows, and the class's sample tells
where it stands first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import stored

_GRAM = 32
#: Starts handled at once in a long text; positions in such a slice fit 24 bits.
_SLICE = 1 << 22
#: Bytes of one index.
_INDEX_BYTES = 1 << 20
#: An anchor with more different spans than this has them cut into single windows, which are compared by digest.
LARGE_GROUP = 16_000
#: Parts in which the spans of a common anchor are dealt out.
_SHARES = 256
_SPAN_ROW = "anchor long, digest long, doc_id long, start long, n_windows int"


def _gram_hashes(content: np.ndarray) -> np.ndarray:
    """A hash of every 32 bytes in a row: hashes of 1, 2, 4... bytes are joined in pairs."""
    hashes, width = content.astype(np.uint64) + np.uint64(1), 1
    factor = 0x9E3779B97F4A7C15
    while width < _GRAM:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def anchored_spans(content: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Spans of windows that share an anchor: the anchor's hash, the first window's start, and the number of windows."""
    low = np.uint64((1 << 24) - 1)
    for at in range(0, len(content) - length + 1, _SLICE):
        hashes = _gram_hashes(np.frombuffer(content, np.uint8)[at : at + _SLICE + length - 1])
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        width, wanted = 1, length - _GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & low).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        yield hashes[anchor[first]].view(np.int64), first + at, np.diff(first, append=len(anchor))


class RunLengthIndex:
    """Run-length compressed Burrows-Wheeler transform of many short texts, with a sample for each class of equal windows.

    For every run: where it begins, and where its first entry goes in a step to the
    left; the run's other entries follow it.  Windows that agree over ``length`` bytes
    lie side by side, and a class's sample is the first place where they stand.  The run
    and the class of every place are looked up, not searched for.
    """

    def __init__(self, texts: list[bytes], n_windows: np.ndarray, length: int) -> None:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.begins = np.cumsum(sizes) - sizes
        joined = b"\0".join([*texts, b""])
        n, longest = len(joined), int(sizes.max())
        content = np.frombuffer(joined, np.uint8)
        # 1 to 256 for the bytes of texts, 0 for their ends
        rank = content.astype(np.int64) + 1
        rank[self.begins[1:] - 1] = 0
        rank[-1] = 0
        left = np.repeat(self.begins + sizes, sizes) - np.arange(n)  # bytes to the end of the text
        symbols, width, alike = rank, 1, None
        here, bits = np.arange(n), n.bit_length()

        def ranked(first: np.ndarray, *shifts: int) -> np.ndarray:
            """Ranks by ``first`` here, then by ``first`` at each of ``shifts`` further on in the same text."""
            keys, base = first + 1, int(first.max()) + 2
            for shift in shifts:
                keys = keys * base
                keys[: n - shift] += np.where(left[: n - shift] > shift, first[shift:] + 1, 0)
            if int(keys.max()).bit_length() + bits > 63:
                return np.unique(keys, return_inverse=True)[1]
            # sorting plain numbers that end in their place is much faster than sorting places by number
            keys = np.sort(keys << bits | here)
            ranks = np.empty(n, np.int64)
            ranks[keys & ((1 << bits) - 1)] = np.cumsum(np.diff(keys >> bits, prepend=keys[0] >> bits) != 0)
            return ranks

        while width < longest:
            # as many ranks as fit 63 bits beside a place are joined at once: every sort counts
            joins = max(2, (63 - bits) // (int(rank.max()) + 2).bit_length())
            if width < length <= joins * width:
                alike = ranked(rank, *range(width, length - width, width), length - width)
            rank, width = ranked(rank, *range(width, min(joins * width, n), width)), joins * width
        order = np.sort(rank << bits | here) & ((1 << bits) - 1)  # equal endings in the order of their texts
        place = np.empty(n, np.int64)
        place[order] = here
        begins = np.zeros(n, bool)
        begins[self.begins] = True
        before = np.where(begins[order], 0, symbols[order - 1])
        starts = np.diff(before, prepend=-1) != 0
        self.runs, self.run_at = np.flatnonzero(starts), np.cumsum(starts) - 1
        self.goes = place[order[self.runs] - 1]
        starts = np.diff(alike[order], prepend=-1) != 0
        self.classes, self.class_at = np.flatnonzero(starts), np.cumsum(starts) - 1
        # places that start no window of their own aren't samples
        own = np.arange(n) - np.repeat(self.begins, sizes) < np.repeat(n_windows, sizes)
        self.samples = np.minimum.reduceat(np.where(own[order], order, n), self.classes)
        self.n_windows = n_windows
        self.last = place[self.begins + n_windows - 1]

    def first_places(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stream all texts from their last window to the first: text, window, and whether it stands earlier."""
        text, at, window = np.arange(len(self.last)), self.last, self.n_windows - 1
        while len(text):
            sample = self.samples[self.class_at[at]]
            yield text, window, sample < self.begins[text] + window
            go_on = window > 0
            text, at, window = text[go_on], at[go_on], window[go_on] - 1
            run = self.run_at[at]
            at = self.goes[run] + at - self.runs[run]


def repeated_windows(ids: np.ndarray, starts: np.ndarray, n_windows: np.ndarray, texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of each window that stands earlier in the same texts, in the order of id and start."""
    order = np.lexsort((starts, ids))
    index = RunLengthIndex([texts[i] for i in order], n_windows[order], length)
    found = [(text[again], window[again]) for text, window, again in index.first_places()]
    text, window = (np.concatenate(c) for c in zip(*found))
    return ids[order][text], starts[order][text] + window


def _span_rows(length: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                content = content.as_py()
                for grams, starts, counts in anchored_spans(content, length):
                    digests = np.fromiter(
                        (xxhash.xxh3_64_intdigest(content[a:b]) for a, b in zip(starts.tolist(), (starts + counts + length - 1).tolist())), np.uint64, len(starts)
                    )
                    columns = [grams, digests.view(np.int64), np.full(len(starts), doc_id), starts, counts.astype(np.int32)]
                    yield pa.record_batch([pa.array(c) for c in columns], names=["anchor", "digest", "doc_id", "start", "n_windows"])

    return task


def _unlike_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Texts of the spans to compare."""
    for batch in batches:
        rows = []
        for doc_id, content, spans in zip(*(batch.column(i).to_pylist() for i in range(3))):
            for span in spans:
                start, n = span["start"], span["n_windows"]
                rows.append((span["anchor"], doc_id, start, n, content[start : start + n + length - 1]))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["anchor", "doc_id", "start", "n_windows", "content"])


def _single_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every window of the spans, with a 128-bit digest of its content."""
    for batch in batches:
        for doc_id, content, spans in zip(*(batch.column(i).to_pylist() for i in range(3))):
            starts = [s for span in spans for s in range(span["start"], span["start"] + span["n_windows"])]
            digests = [xxhash.xxh3_128_digest(content[s : s + length]) for s in starts]
            columns = [pa.array(digests, pa.binary()), pa.array([doc_id] * len(starts), pa.int64()), pa.array(starts, pa.int64())]
            yield pa.record_batch(columns, names=["window", "doc_id", "start"])


def _later_windows(windows: DataFrame) -> DataFrame:
    """Those of ``window``, ``doc_id``, ``start`` that stand earlier too.

    Equal windows are merged before they are dealt out, and their first places are
    written before the join, so that Spark can split a common one.
    """
    place = F.struct("doc_id", "start")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = stored(first.drop("n"), "first_windows")
    return windows.join(first, "window").where(place > F.col("first")).select("doc_id", "start", F.lit(1).alias("n_windows"))


def _index_task(length: int):
    """Compare spans that come sorted by anchor, as many anchors at once as fill an index."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        ids, starts = repeated_windows(
            table["doc_id"].to_numpy(), table["start"].to_numpy(), table["n_windows"].to_numpy().astype(np.int64), table["content"].to_pylist(), length
        )
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        first = np.flatnonzero((np.diff(ids, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        counts = np.diff(first, append=len(ids)).astype(np.int32)
        return pa.record_batch([pa.array(ids[first]), pa.array(starts[first]), pa.array(counts)], names=["doc_id", "start", "n_windows"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, len(batch), 4096):
                held.append(batch.slice(at, 4096))
                if sum(b.column(4).nbytes for b in held) > _INDEX_BYTES:
                    table = pa.Table.from_batches(held)
                    anchors = table["anchor"].to_numpy()
                    whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
                    if whole:
                        yield compare(table.slice(0, whole))
                        held = table.slice(whole).to_batches()
        if held:
            yield compare(pa.Table.from_batches(held))

    return task


def _common_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Anchors that stand out in one of 64 documents; at most 100,000, so that they can be broadcast.

    They only decide how spans are dealt to tasks, not what is found.
    """
    spans = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(64)) == 0).mapInArrow(_span_rows(length), _SPAN_ROW)
    often = spans.groupBy("anchor").count().where(F.col("count") >= 16)
    return often.orderBy(F.desc("count"), "anchor").limit(100_000).select("anchor", F.lit(True).alias("common"))


def _marked_spans(texts: DataFrame, length: int) -> DataFrame:
    """Spans whose anchor occurs more than once, whether an equal one stands earlier (``alike``), and the number of unlike ones.

    The spans of a common anchor are first dealt over many tasks, each of which marks
    the copies that it sees.  What is left, a few copies of each span at most, is then
    compared per content.
    """
    spans = texts.mapInArrow(_span_rows(length), _SPAN_ROW).join(F.broadcast(_common_anchors(texts, length)), "anchor", "left")
    spans = spans.withColumn("share", F.when(F.col("common"), F.pmod(F.xxhash64("doc_id", "start"), F.lit(_SHARES))).otherwise(0))

    def copies(*group: str) -> dict[str, Column]:
        in_order = Window.partitionBy(*group).orderBy("digest", "doc_id", "start")
        alike = F.coalesce(F.lag("digest").over(in_order) == F.col("digest"), F.lit(False))
        again = alike & (F.lag("doc_id").over(in_order) == F.col("doc_id")) & (F.lag("start").over(in_order) == F.col("start"))
        return {"alike": alike, "again": again}

    marked = spans.withColumns(copies("anchor", "share"))
    marked = marked.withColumn("n_unlike", F.count(F.when(~F.col("alike"), 1)).over(Window.partitionBy("anchor", "share")))
    marked = stored(marked.where("NOT again AND (common OR alike OR n_unlike > 1)").drop("again", "share"), "marked_spans")
    rest = marked.where("common AND NOT alike").drop("n_unlike").withColumns(copies("anchor", "digest"))
    rest = stored(rest.drop("again"), "common_spans")
    n_unlike = rest.where("NOT alike").groupBy("anchor").agg(F.count("*").alias("n_unlike"))
    rest = rest.join(F.broadcast(n_unlike), "anchor").where("alike OR n_unlike > 1")
    return marked.where("common IS NULL OR alike").unionByName(rest)


def repeated_spans(docs: DataFrame, length: int = 100, large_group: int = LARGE_GROUP) -> DataFrame:
    """Windows of ``length`` bytes that stand earlier in the corpus: ``doc_id`` and ``spans`` of ``start``, ``n_windows``.

    Earlier is a smaller ``doc_id``, or a smaller start in the same text.  Only
    documents with such windows are returned.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("content"))
    texts = texts.where(F.octet_length("content") >= length)
    marked = _marked_spans(texts, length)
    span = F.struct("anchor", "start", "n_windows", F.when(F.col("alike"), 0).otherwise(F.col("n_unlike")).alias("unlike"))
    by_doc = stored(marked.groupBy("doc_id").agg(F.collect_list(span).alias("spans")), "spans_by_document")

    def compared(wanted: Callable[[Column], Column]) -> DataFrame:
        """Documents with the spans that are ``wanted``."""
        chosen = by_doc.select(F.col("doc_id").alias("of"), F.filter("spans", wanted).alias("spans")).where(F.size("spans") > 0)
        return texts.join(chosen, F.col("doc_id") == F.col("of")).select("doc_id", "content", "spans")

    few = compared(lambda s: s["unlike"].between(1, large_group))
    pieces = few.mapInArrow(partial(_unlike_spans, length=length), "anchor long, doc_id long, start long, n_windows int, content binary")
    sorted_pieces = pieces.repartition("anchor").sortWithinPartitions("anchor")
    found = sorted_pieces.mapInArrow(_index_task(length), "doc_id long, start long, n_windows int")
    if not by_doc.where(F.exists("spans", lambda s: s["unlike"] > large_group)).isEmpty():
        many = compared(lambda s: s["unlike"] > large_group)
        windows = many.mapInArrow(partial(_single_windows, length=length), "window binary, doc_id long, start long")
        found = found.unionByName(_later_windows(stored(windows, "single_windows")))
    equal = by_doc.select("doc_id", F.explode(F.filter("spans", lambda s: s["unlike"] == 0)).alias("s")).select("doc_id", "s.start", "s.n_windows")
    every = equal.unionByName(found).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_windows")).alias("spans"))
    return stored(every, "repeated_spans")


def _without(length: int):
    @F.arrow_udf("content binary, n_spans long")
    def without(contents: pa.Array, marks: pa.Array) -> pa.Array:
        """Each text without the bytes that its marked windows cover, and the number of gaps."""
        kept, gaps = [], []
        for content, spans in zip(contents, marks):
            content, parts, end, n_gaps = content.as_py(), [], 0, 0
            for start, stop in sorted((s["start"], s["start"] + s["n_windows"] + length - 1) for s in spans.as_py()):
                if start > end or not n_gaps:
                    parts.append(content[end:start])
                    n_gaps += 1
                end = max(end, stop)
            kept.append(b"".join([*parts, content[end:]]))
            gaps.append(n_gaps)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(gaps, pa.int64())], names=["content", "n_spans"])

    return without


def remove_repeats(docs: DataFrame, length: int = 100, large_group: int = LARGE_GROUP) -> DataFrame:
    """Every document without the bytes of passages that stand earlier in the corpus.

    A byte goes if a string of ``length`` bytes that covers it also starts earlier, in
    a document with a smaller id or before it in the same one.  Returns ``doc_id``,
    ``n_bytes``, ``n_spans`` (gaps) and ``content``, the UTF-8 bytes that stay.  Null
    text counts as empty.  Rows without an id stay as they are, and exactly repeated
    rows are treated alike.
    """
    spans = repeated_spans(docs, length, large_group).select(F.col("doc_id").alias("of"), "spans")
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), content.alias("content")).join(spans, F.col("doc_id") == F.col("of"), "left")
    size = F.octet_length("content").cast("long").alias("n_bytes")
    whole = rows.where("of IS NULL").select("doc_id", size, F.lit(0).cast("long").alias("n_spans"), "content")
    cut = rows.where("of IS NOT NULL").select("doc_id", size, _without(length)("content", "spans").alias("left"))
    return whole.unionByName(cut.select("doc_id", "n_bytes", "left.n_spans", "left.content"))
