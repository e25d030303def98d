"""Near-duplicate documents by SimHash fingerprints, searched with Burkhard-Keller trees.

A text's fingerprint sums up the hashes of its word shingles; similar texts differ
in few bits.  Fingerprints are sharded so that any two within the allowed distance
meet in a shard: bits are cut into blocks, two more than bits may differ, so at
least two blocks agree.  Each shard is a tree whose children are keyed by their
Hamming distance to the parent, and a search follows only edges within the radius.
A shard's tree goes to the tasks that search it through Spark's shuffle; the driver
never sees it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from ..sources.sinks import stored

_BITS = 64
_SEED = 42
#: Fingerprints that one shard holds before it is split.
SHARD_SIZE = 4096
#: Fingerprints a task searches at once, and steps of a search it takes at once.
_FOREST_SIZE = 500_000
_STEPS = 1 << 20


def shingle_fingerprint(content: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text, a signed 64-bit integer.

    Words are runs of anything but ASCII blanks, with A-Z in lower case.  A text with
    fewer words than a shingle counts as one shingle, a text without words is zero.
    A bit is set if it is set in over half of the shingles' XXH64 hashes.
    """
    words = content.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(words) - shingle + 1)].tolist()
    ends = (ends - 1)[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], _SEED) for a, b in zip(starts, ends)), np.uint64, len(starts))
    counts = np.zeros(_BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, _BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text, shingle: int) -> F.Column:
    """Column with the fingerprint of each text; null counts as empty."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_fingerprint(t.as_py() or b"", shingle) for t in texts], pa.int64())

    return fingerprint(F.col(text).cast("binary"))


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


class TreeForest:
    """One Burkhard-Keller tree per shard over arrays: nodes are positions, children lie side by side."""

    def __init__(self, shards: np.ndarray, prints: np.ndarray) -> None:
        n, prints = len(prints), prints.view(np.uint64)
        self.prints, self.edge = prints, np.zeros(n, np.int64)
        parent = np.full(n, -1)
        _, first, group = np.unique(shards, return_index=True, return_inverse=True)
        self.root = first[group]
        at, waiting = self.root.copy(), np.flatnonzero(self.root != np.arange(n))
        while len(waiting):
            apart = _distance(prints[waiting], prints[at[waiting]]).astype(np.int64)
            _, first, group = np.unique(at[waiting] * (_BITS + 1) + apart, return_index=True, return_inverse=True)
            child = waiting[first]  # the first to come along an edge becomes the child there
            parent[child], self.edge[child] = at[child], apart[first]
            at[waiting] = child[group]
            waiting = waiting[at[waiting] != waiting]
        self.children = np.argsort(parent, kind="stable")[np.count_nonzero(parent < 0) :]
        self.n_children = np.bincount(parent[parent >= 0], minlength=n)
        self.first_child = np.cumsum(self.n_children) - self.n_children

    def search(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions whose fingerprints are in one shard and within ``radius``."""
        n = len(self.prints)
        work = [(np.arange(at, min(n, at + _STEPS)), self.root[at : at + _STEPS]) for at in range(0, n, _STEPS)]
        while work:
            seek, node = work.pop()
            apart = _distance(self.prints[seek], self.prints[node]).astype(np.int64)
            near = (apart <= radius) & (seek != node)
            yield seek[near], node[near]
            n_next = self.n_children[node]
            each = np.repeat(np.arange(len(node)), n_next)
            child = self.children[np.arange(len(each)) - np.repeat(np.cumsum(n_next) - n_next, n_next) + self.first_child[node][each]]
            follow = np.abs(self.edge[child] - apart[each]) <= radius
            seek, node = seek[each[follow]], child[follow]
            work += [(seek[at : at + _STEPS], node[at : at + _STEPS]) for at in range(0, len(seek), _STEPS)]


def _join_linked(lead: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all positions that the pairs connect one common leader, the smallest."""
    while len(a):
        a, b = lead[a], lead[b]
        apart = a != b
        a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
        lead[a] = b
        while (up := lead[lead]).tobytes() != lead.tobytes():
            lead[:] = up


def _shard_links(radius: int):
    """A task's work: fingerprints sorted by shard in, one link from each connected fingerprint to its leader out."""

    def links(shards: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        forest, lead = TreeForest(shards, prints), np.arange(len(prints))
        for a, b in forest.search(radius):
            _join_linked(lead, a, b)
        linked = np.flatnonzero(lead != np.arange(len(lead)))
        return pa.record_batch([pa.array(prints[linked]), pa.array(prints[lead[linked]])], names=["a", "b"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            shards = np.concatenate([shards, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            if len(prints) >= _FOREST_SIZE:
                whole = np.searchsorted(shards, shards[-1])  # the last shard may go on
                yield links(shards[:whole], prints[:whole])
                shards, prints = shards[whole:], prints[whole:]
        yield links(shards, prints)

    return task


def _block_keys(max_distance: int) -> list[F.Column]:
    """Shard keys of column ``fingerprint``: the bits of every pair of blocks, and which pair it is."""
    n_blocks = max_distance + 2
    edges = [_BITS * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in itertools.pairwise(edges)]
    return [F.xxhash64(F.lit(i), x, y) for i, (x, y) in enumerate(itertools.combinations(blocks, 2))]


def linked_fingerprints(prints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``max_distance`` bits, directly or over others.

    A shard with more than ``shard_size`` fingerprints is dealt into parts, and every
    two parts meet in a task of their own.
    """
    keyed = prints.select("fingerprint", F.explode(F.array(*_block_keys(max_distance))).alias("shard"))
    large = stored(keyed.groupBy("shard").count().where(F.col("count") > shard_size).withColumnRenamed("shard", "large"), "large_shards")
    n_parts = F.coalesce(F.ceil(F.col("count") / shard_size), F.lit(1))
    part = F.pmod(F.xxhash64("fingerprint"), n_parts)
    dealt = (
        keyed.join(large, F.col("shard") == F.col("large"), "left")
        .select("fingerprint", "shard", part.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), n_parts - 1)).alias("other"))
        .select(F.xxhash64("shard", F.least("part", "other"), F.greatest("part", "other")).alias("shard"), "fingerprint")
    )
    return dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(_shard_links(max_distance), "a long, b long")


def near_groups(rows: DataFrame, max_distance: int) -> DataFrame:
    """For every distinct ``fingerprint`` of ``rows``, the smallest ``doc_id`` reachable over links: ``component_id``."""
    firsts = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    leaders = components(linked_fingerprints(firsts, max_distance), "near_links")
    led = firsts.join(leaders, F.col("fingerprint") == F.col("a"), "left").select("fingerprint", "first_id", F.coalesce("b", "fingerprint").alias("leader"))
    least = led.groupBy("leader").agg(F.min("first_id").alias("component_id"))
    return led.join(least, "leader").select(F.col("fingerprint").alias("of"), "component_id")


def near_components(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Near-duplicate class of every document: ``doc_id``, ``fingerprint`` (long), ``component_id``.

    Fingerprints that differ in at most ``max_distance`` bits are linked; the class is
    the smallest id reachable.  Null text counts as empty, and empty texts are copies
    of each other.  Rows without an id are classed too; a class without any id is null.
    """
    prints = docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprints("text", shingle).alias("fingerprint"))
    rows = stored(prints, "near_prints")
    return rows.join(near_groups(rows, max_distance), F.col("fingerprint") == F.col("of")).select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the one with the smallest id.

    Where that id repeats, or no row of a class has one, one row of each fingerprint
    among those rows stays.  All columns are returned as they came.
    """
    classes = stored(near_components(docs, shingle, max_distance), "near_classes")
    heads = classes.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id", "fingerprint").count()
    heads = stored(heads.select(F.col("doc_id").alias("head_id"), F.col("fingerprint").alias("head_print"), "count"), "near_heads")
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row")
    if heads.where("head_id IS NULL OR count > 1").isEmpty():
        return docs.select(row).join(heads, F.col("_row.doc_id") == F.col("head_id"), "left_semi").select("_row.*")
    keyed = docs.select(row, fingerprints("text", shingle).alias("_print"))
    found = keyed.join(heads, F.col("_row.doc_id").eqNullSafe(F.col("head_id")) & (F.col("_print") == F.col("head_print")))
    return found.dropDuplicates(["head_id", "head_print"]).select("_row.*")
