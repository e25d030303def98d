"""A trie of conversations: which openings are shared, by how many, and what sharing them saves.

Every prefix of a conversation has a digest, chained from turn to turn.  A count-min
sketch of all digests never estimates too low, so an estimate of one proves that a
prefix belongs to one conversation alone.  Such tails are finished where they are;
only prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import stored
from .counters import count_cells

#: Digest of the prefix without turns.
ROOT = bytes(16)
#: Most counters in each of the sketch's two rows, of one byte each.  With more prefixes, more unshared ones are grouped too.
MAX_WIDTH = 1 << 24
_PREFIX = "conv_id long, depth long, node binary, parent binary, size long, is_end boolean"


class Trie(NamedTuple):
    """``nodes`` has a row per distinct prefix, ``ends`` names the ``node`` where a ``conv_id`` ends, if others may share it."""

    nodes: DataFrame
    ends: DataFrame


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All prefixes of conversations whose turns come in order, one conversation after the other."""
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    names = ["conv_id", "depth", "node", "parent", "size", "is_end"]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    held = None  # the newest prefix, until it is known whether its conversation goes on
    for batch in batches:
        rows = []
        for conv_id, is_turn, digest, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "digest", "size"))):
            if held is None or held[0] != conv_id:
                rows += [(*held, True)] if held else []
                held = (conv_id, 0, ROOT, None, 0)
            if is_turn:
                rows.append((*held, False))
                held = (conv_id, held[1] + 1, hashlib.blake2b(held[2] + digest, digest_size=16).digest(), held[2], size)
        if rows:
            yield table(rows)
    if held:
        yield table([(*held, True)])


def _cells(nodes: pa.Array, width: int) -> np.ndarray:
    """The counters of each 16-byte digest, one in either row of the sketch."""
    halves = np.frombuffer(b"".join(nodes.to_pylist()), np.uint64).reshape(-1, 2)
    return (halves % np.uint64(width)).astype(np.int64) + np.array([0, width])


def _maybe_shared(prefixes: DataFrame, max_width: int) -> Column:
    """Column function: False only for digests that the sketch proves to belong to one conversation."""
    width = min(max_width, 1 << max(10, (4 * prefixes.count()).bit_length()))
    counts = count_cells(prefixes.select("node"), lambda batch: _cells(batch.column(0), width).ravel(), 2 * width, limit=2)

    @F.arrow_udf("boolean")
    def shared(nodes: pa.Array) -> pa.Array:
        return pa.array(counts[_cells(nodes, width)].min(1) > 1)

    return shared


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, max_width: int = MAX_WIDTH) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by number, null first, and by their digest where numbers are
    equal; null roles and texts count as empty, repeated rows are repeated turns, and
    rows without ``conv_id`` are left out.  ``conversations`` may name further
    ``conv_id`` that have no turns.  Without any conversation there is no node.

    A node has ``node`` and ``parent`` (digests), ``depth``, ``n_convs`` that begin
    with it and ``n_ends`` that end there, ``conv_id`` (the smallest of them),
    ``parent_conv_id``, ``n_children``, ``n_leaves`` below or at it, and
    ``saved_tokens``: characters of texts below or at it that need no second copy.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.left(F.sha2(F.concat(F.sha2(role, 256), text), 256), F.lit(32)))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(conv_id, F.lit(True).alias("is_turn"), F.col("turn").cast("long").alias("turn"), digest.alias("digest"), F.length(text).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv_id, F.lit(False).alias("is_turn")), allowMissingColumns=True)
    ordered = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "digest")
    prefixes = stored(ordered.mapInArrow(_prefixes, _PREFIX), "prefixes")

    shared = _maybe_shared(prefixes, max_width)
    marked = prefixes.withColumns({"shared": shared("node"), "below_shared": shared(F.coalesce("parent", "node"))})
    tails, common = marked.where("NOT shared"), marked.where("shared")
    groups = common.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("size").alias("size"),
        F.count(F.lit(1)).alias("n_convs"), F.count_if("is_end").alias("n_ends"),
    )
    groups = stored(groups.withColumn("saved", (F.col("n_convs") - 1) * F.col("size")), "shared_prefixes")

    # A node's subtree is covered by the conversations that begin with it.  Each stands for the nodes where it is
    # the smallest: the last ones of its own, so all of them lie below the node unless it stands for the node too.
    leaf = F.max((F.col("n_ends") == F.col("n_convs")).cast("long"))
    of_groups = groups.groupBy("conv_id").agg(F.sum("saved").alias("saved"), leaf.alias("leaf"))
    of_tails = tails.where("is_end").select("conv_id", F.lit(0).cast("long").alias("saved"), F.lit(1).cast("long").alias("leaf"))
    stands_for = of_groups.unionByName(of_tails).groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.max("leaf").alias("leaf"))
    stands_for = stored(stands_for.where("saved > 0 OR leaf > 0"), "prefix_owners")
    below = common.select("node", "conv_id").join(stands_for, "conv_id").select("node", "saved", "leaf", F.lit(0).cast("long").alias("child"))
    none = F.lit(0).cast("long")
    children = groups.select("parent").unionByName(tails.where("below_shared").select("parent")).where("parent IS NOT NULL")
    children = children.select(F.col("parent").alias("node"), none.alias("saved"), none.alias("leaf"), F.lit(1).cast("long").alias("child"))
    sums = below.unionByName(children).groupBy("node").agg(F.sum("saved").alias("all_saved"), F.sum("leaf").alias("n_leaves"), F.sum("child").alias("n_children"))
    above = F.coalesce(F.sum("saved").over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)), none)
    inner = groups.withColumn("above", above).join(sums, "node").withColumn("saved_tokens", F.col("all_saved") - F.col("above"))

    columns = ["node", "parent", "depth", "conv_id", "n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"]
    ends, one = F.col("is_end").cast("long"), F.lit(1).cast("long")
    alone = tails.select("node", "parent", "depth", "conv_id", one.alias("n_convs"), ends.alias("n_ends"), (1 - ends).alias("n_children"), one.alias("n_leaves"), none.alias("saved_tokens"), "below_shared")
    parents = groups.select(F.col("node").alias("of"), F.col("conv_id").alias("parent_conv_id"))
    to_look_up = inner.select(columns).unionByName(alone.where("below_shared").select(columns))
    found = to_look_up.join(parents, F.col("parent") == F.col("of"), "left").drop("of")
    known = alone.where("NOT below_shared").select(*columns, F.lit(None).cast("long").alias("parent_conv_id"))
    own = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))  # an unshared parent has the same conversation
    return Trie(found.unionByName(known).withColumn("parent_conv_id", own), common.where("is_end").select("node", "conv_id"))


#: Ends whose ids are joined at once; ids in a block share all but their last bits.
_BLOCK_BITS = 12


def ends_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids that end at each ``node``, ascending: ``node``, ``ends_sha256``.

    Blocks of ids are joined apart, so that one very common conversation leaves a
    task only the hashing, block after block.
    """
    blocks = ends.groupBy("node", F.shiftright("conv_id", _BLOCK_BITS).alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node != held:
                    done += [(held, state.hexdigest())] if held else []
                    held, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
        if held:
            yield pa.record_batch([pa.array([held]), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    in_order = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return in_order.mapInArrow(digests, "node binary, ends_sha256 string")


def described_nodes(trie: Trie) -> DataFrame:
    """The nodes of a trie by their smallest conversation and depth, with a digest of the conversations that end there."""
    alone = F.col("n_convs") == 1
    own = F.sha2(F.when(F.col("n_ends") > 0, F.col("conv_id").cast("string")).otherwise(""), 256)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    digests = ends_digest(trie.ends).withColumnRenamed("node", "of")
    several = trie.nodes.where(~alone).join(digests, F.col("node") == F.col("of"), "left").select(*columns, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    return trie.nodes.where(alone).select(*columns, own.alias("ends_sha256")).unionByName(several)
