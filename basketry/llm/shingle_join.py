"""Joining documents whose sets of word shingles have a high Jaccard similarity.

Shingles are ordered from rare to common.  Two similar sets share one of their first
few shingles, their *prefixes*.  Sets with equal prefixes and sizes form a group, and
a prefix shingle brings together the groups that hold it.  One leader per shingle is
compared with the others first, which settles families of near copies with one
comparison each.  Then groups are expanded, and every two sets that share a prefix
shingle and aren't connected yet are compared, so that no link is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from ..sources.sinks import stored
from .counters import count_cells, mixed

#: Counters for the rough frequency of shingles, which only sets their order.
_CELLS = 1 << 20
#: Sets of one shingle that a task compares at once; more are dealt into parts, and every two parts meet.
PART_SIZE = 4096
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def shingle_hashes(content: bytes | None, shingle: int) -> np.ndarray:
    """Hashes of the distinct shingles of a UTF-8 text, ascending.

    Words are runs of anything but ASCII blanks, with A-Z in lower case.  A text with
    fewer words than a shingle has is one shingle, a text without words has none.
    """
    words = (content or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < shingle:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - shingle + 1
    joined = np.zeros(n, np.uint64)
    for i in range(shingle):
        joined = mixed(joined * np.uint64(_FACTORS[0]) + hashes[i : i + n])
    return np.unique(joined)


def _prefix_rows(shingle: int, percent: int, counts: np.ndarray):
    """A task's work: each document's set size, digest, and prefix, rarest shingle first."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, prefixes = [], [], []
            for content in batch.column(1):
                found = shingle_hashes(content.as_py(), shingle)
                n = len(found)
                kept = n - -(-percent * n // 100) + 1 if n else 0
                # nine bits for the frequency, then the hash, so that tokens sort as the order says
                rarity = (16 * np.log2(1.0 + counts[found % np.uint64(_CELLS)])).astype(np.uint64)
                tokens = (rarity << np.uint64(54)) | (found >> np.uint64(10))
                sizes.append(n)
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                prefixes.append(np.sort(tokens)[:kept].view(np.int64))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "digest", "prefix"])

    return task


def _promising(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose prefixes don't differ too much already, up to where the first of them ends."""
    left, right = (sets.select(F.col("id").alias(f"{side}_id"), F.col("size").alias(f"{side}_size"), F.col("prefix").alias(f"{side}_prefix")) for side in "ab")
    both = pairs.join(left, F.col("a") == F.col("a_id")).join(right, F.col("b") == F.col("b_id"))
    both = both.withColumn("end", F.least(F.element_at("a_prefix", -1), F.element_at("b_prefix", -1)))
    seen = sum(F.size(F.filter(f"{side}_prefix", lambda token: token <= F.col("end"))) for side in "ab")
    unlike = seen - 2 * F.size(F.array_intersect("a_prefix", "b_prefix"))
    total = F.col("a_size") + F.col("b_size")
    return both.where((100 + percent) * (total - unlike) >= 2 * percent * total).select("a", "b")


def _similar(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose whole sets are similar enough."""

    @F.arrow_udf("array<long>")
    def hashes(contents: pa.Array) -> pa.Array:
        return pa.array([shingle_hashes(c.as_py(), shingle).view(np.int64) for c in contents], pa.list_(pa.int64()))

    named = stored(pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "named"), "compared_ids")
    sets = stored(texts.join(named, F.col("doc_id") == F.col("named"), "left_semi").select("doc_id", hashes("content").alias("hashes")), "compared_sets")
    left, right = (sets.select(F.col("doc_id").alias(f"{side}_id"), F.col("hashes").alias(f"{side}_set")) for side in "ab")
    both = pairs.join(left, F.col("a") == F.col("a_id")).join(right, F.col("b") == F.col("b_id"))
    common, total = F.size(F.array_intersect("a_set", "b_set")), F.size("a_set") + F.size("b_set")
    return both.where(100 * common >= percent * (total - common)).select("a", "b")


def _unconnected_pairs(percent: int):
    """A task's work: pairs of sets in one bucket that may be similar and have different labels.

    Rows come sorted by bucket and size.  Each is compared with the one before it, then
    with the one before that, until the bucket ends or the sets become too small.
    """
    names = ("bucket", "id", "size", "at", "label", "part", "one_part")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((len(names), 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([batch.column(n).to_numpy() for n in names])], axis=1)
            bucket, own, size, at, label, part, one_part = rows
            later, back = np.arange(held.shape[1], rows.shape[1]), 1
            while len(later := later[later >= back]):
                near = later - back
                go_on = (bucket[near] == bucket[later]) & (100 * size[near] >= percent * size[later])
                later, near = later[go_on], near[go_on]
                common = np.minimum(size[later] - at[later], size[near] - at[near])
                # where two parts meet, those of one part are left to the task that has it alone
                new = (label[near] != label[later]) & ((part[near] != part[later]) | (one_part[later] == 1))
                fits = new & ((100 + percent) * common >= percent * (size[later] + size[near]))
                if fits.any():
                    yield pa.record_batch([pa.array(own[later[fits]]), pa.array(own[near[fits]])], names=["a", "b"])
                back += 1
            held = rows[:, (bucket == bucket[-1]) & (100 * size >= percent * size[-1])] if rows.shape[1] else rows

    return task


def _shared_postings(sets: DataFrame) -> DataFrame:
    """Each prefix shingle ``token`` that several sets have, with its place ``at`` in the order of each of them."""
    postings = sets.select("id", "size", F.posexplode("prefix").alias("at", "token")).withColumn("at", F.col("at").cast("long"))
    shared = postings.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("token").alias("of"))
    return postings.join(stored(shared, "shared_shingles"), F.col("token") == F.col("of"), "left_semi")


def _leader_pairs(sets: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of groups that share a prefix shingle with the leader ``b`` of those of about their size, and of members with their group's first."""
    sized = sets.select("id", "size", F.xxhash64("size", "prefix").alias("group"))
    groups = stored(sized.groupBy("group").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("group").alias("of"), "first_id"), "prefix_groups")
    members = stored(sized.join(groups, F.col("group") == F.col("of")).where("id != first_id").select(F.col("id").alias("a"), F.col("first_id").alias("b")), "group_members")
    size_class = F.floor(F.ln("size") / (2 * math.log(100 / percent)))
    firsts = postings.join(members, F.col("id") == F.col("a"), "left_anti").withColumn("class", size_class)
    # with few rare shingles of its own, a leader is close to the middle of its family
    leaders = stored(firsts.groupBy("token", "class").agg(F.min(F.struct("at", "id", "size")).alias("leader")), "prefix_leaders")
    common = F.least(F.col("size") - F.col("at"), F.col("leader.size") - F.col("leader.at"))
    met = firsts.join(leaders, ["token", "class"]).where((100 + percent) * common >= percent * (F.col("size") + F.col("leader.size")))
    return met.select(F.col("id").alias("a"), F.col("leader.id").alias("b")).where("a != b").unionByName(members).distinct()


def _remaining_pairs(postings: DataFrame, labels: DataFrame, percent: int, part_size: int) -> DataFrame:
    """Every pair ``a``, ``b`` of sets with different labels that may be similar enough."""
    postings = postings.join(labels, F.col("id") == F.col("of"), "left").drop("of").withColumn("label", F.coalesce("label", "id"))
    shared = postings.groupBy("token").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.count(F.lit(1)).alias("n"))
    shared = stored(shared.where("least < most").select("token", F.ceil(F.col("n") / part_size).alias("parts")), "open_shingles")
    part, other = F.pmod(F.xxhash64("id"), "parts"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = postings.join(shared, "token").withColumn("part", part).withColumn("other", other)
    bucket = F.xxhash64("token", F.least("part", "other"), F.greatest("part", "other")).alias("bucket")
    rows = dealt.select(bucket, "id", "size", "at", "label", "part", (F.col("part") == F.col("other")).cast("long").alias("one_part"))
    in_order = rows.repartition("bucket").sortWithinPartitions("bucket", "size")
    return in_order.mapInArrow(_unconnected_pairs(percent), "a long, b long").distinct()


def similar_documents(docs: DataFrame, shingle: int = 3, percent: int = 90, part_size: int = PART_SIZE) -> DataFrame:
    """Class of each document under links between similar ones: ``doc_id``, ``n_shingles``, ``component_id``.

    Two documents are linked if their sets of ``shingle``-word shingles have at least
    ``percent`` % of their union in common; a class is named after the smallest id
    reachable.  Null texts and texts without words have no shingles and are linked
    with nothing.  Rows with the same id count as one document, and rows without an id
    are in no class.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("content"))

    def cells(batch: pa.RecordBatch) -> np.ndarray:
        hashes = [shingle_hashes(c.as_py(), shingle) for c in batch.column(0)]
        return (np.concatenate([np.zeros(0, np.uint64), *hashes]) % np.uint64(_CELLS)).astype(np.int64)

    counts = count_cells(texts.select("content"), cells, _CELLS, limit=(1 << 31) - 1)
    schema = "doc_id long, n_shingles long, digest binary, prefix array<long>"
    rows = stored(texts.mapInArrow(_prefix_rows(shingle, percent, counts), schema), "shingle_prefixes")
    named = rows.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("digest")
    sets = stored(named.agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("prefix").alias("prefix")), "shingle_sets")

    # smaller sets are similar to none but their copies
    comparable = sets.where((100 - percent) * F.col("size") >= percent)
    postings = stored(_shared_postings(comparable), "shared_postings")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = stored(_promising(stored(pairs, "met_pairs"), comparable, percent), "compared_pairs")
        return stored(_similar(pairs, texts, shingle, percent), "shingle_links")

    links = linked(_leader_pairs(comparable, postings, percent))
    labels = components(links, "shingle_classes").withColumnsRenamed({"a": "of", "b": "label"})
    further = linked(_remaining_pairs(postings, labels, percent, part_size))
    if not further.isEmpty():
        labels = components(links.unionByName(further), "shingle_classes").withColumnsRenamed({"a": "of", "b": "label"})
    classes = sets.join(labels, F.col("id") == F.col("of"), "left").select(F.col("digest").alias("of"), F.coalesce("label", "id").alias("label"))
    found = rows.join(stored(classes, "set_classes"), F.col("digest") == F.col("of"), "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id")).alias("component_id"))
