"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a word budget from its weight.  Whole epochs of the source come
first; the rest of the budget is a weighted sample without replacement: each
document draws an exponential key scaled by its quality, and documents are taken
in key order until their words add up to the budget.

Prefix sums are found in two steps, first over bins of the key range and then
inside the one bin where a source's budget ends, so no task sorts a whole source.
The outcome is one small row per source (its *cut*) that tells for any document
how many of its words the mix takes.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import stored
from .quality import QualityModel, train_quality_model

#: Bins of sampling keys for each time they grow by e, so that texts of any quality spread well.  A bin is what one task sorts.
KEY_BINS = 1024


def _measures(text: str, model: QualityModel) -> F.Column:
    """Words of each text (runs of anything but ASCII blanks) as ``size``, and its ``quality`` from 0 to 1."""

    @F.arrow_udf("size long, quality double")
    def measure(texts: pa.Array) -> pa.Array:
        contents = [content.as_py() or b"" for content in texts]
        sizes, qualities = [len(c.split()) for c in contents], [model.quality(c) for c in contents]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(qualities, pa.float64())], names=["size", "quality"])

    return measure(F.col(text).cast("binary"))


def _measured(docs: DataFrame, model: QualityModel, seed: int, sharpness: float) -> DataFrame:
    """``doc`` (the row as it came), ``source``, ``size`` and the sampling ``key``, smallest first.

    The key is -ln(u) / weight, where u is a uniform hash of the id and the seed.
    The weight is the text's quality to the power ``sharpness``.
    """
    uniform = (F.xxhash64(F.lit(seed), F.col("doc.doc_id")).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))
    weight = F.pow(F.greatest(F.col("m.quality"), F.lit(0.1)), F.lit(sharpness))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), _measures("text", model).alias("m"))
    return rows.select("doc", F.col("doc.source").alias("source"), F.col("m.size").alias("size"), (-F.log(uniform) / weight).alias("key"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """Word budget of each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source.  Sources in code-point order, null last, take
    the ``weights`` in turn and divide ``share`` times all words.  No budget exceeds
    ``cap`` times the source's size; what is over goes to the others by weight.
    From the smallest cap per weight upwards, a source is full if the level (words per
    weight) that remains after the full ones before it is at least its own cap.  After
    the first source that isn't full, levels only fall, so the largest is the final one.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_cap = Window.orderBy("most", F.col("source").asc_nulls_last())
    weighed = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("most", cap * F.col("source_size") / F.col("weight"))
        .withColumn("full_before", F.sum(cap * F.col("source_size")).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("weight_left", F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("words", F.sum("source_size").over(everything))
        .withColumn("level", (share * F.col("words") - F.coalesce("full_before", F.lit(0.0))) / F.col("weight_left"))
        .withColumn("final_level", F.max(F.when(F.col("level") < F.col("most"), F.col("level"))).over(everything))
    )
    own = F.when(F.col("level") < F.col("most"), F.col("final_level") * F.col("weight")).otherwise(cap * F.col("source_size"))
    return weighed.select("source", "source_size", own.cast("double").alias("target"))



def source_cuts(measured: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """One row per source: its size and target, whole epochs, and where the sample ends.

    Documents with a key below ``cut_key`` are in the sample; those at the key take
    the part ``cut_share`` of their words.
    """
    size_bin = F.floor(KEY_BINS * F.log("key"))
    rows = measured.select("source", "size", "key", size_bin.alias("bin"))
    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, share, cap)
    wanted = F.round("target").cast("long")
    targets = stored(
        targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(F.lit(0)).cast("long"))
        .withColumn("rest", wanted - F.col("epochs") * F.col("source_size")),
        "source_targets",
    )

    def crossing(sums: DataFrame, order: str, size: str) -> DataFrame:
        """Of each source's sums in ``order``, the one in which its remaining budget ends."""
        before = F.sum(size).over(Window.partitionBy("source").orderBy(order)) - F.col(size)
        found = sums.withColumn("before", before).join(targets.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
        return found.where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col(size))).drop("of")

    last_bins = stored(crossing(bins, "bin", "bin_size").select(F.col("source").alias("of"), F.col("bin").alias("last_bin"), F.col("before").alias("offset")), "last_bins")
    inside = (
        rows.join(last_bins, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("last_bin")))
        .groupBy("source", "key")
        .agg(F.sum("size").alias("key_size"), F.first("offset").alias("offset"))
    )
    before = F.sum("key_size").over(Window.partitionBy("source").orderBy("key")) - F.col("key_size") + F.col("offset")
    ends = (
        inside.withColumn("before", before)
        .join(targets.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("key_size")))
        .select(F.col("source").alias("of"), F.col("key").alias("cut_key"), ((F.col("rest") - F.col("before")) / F.col("key_size")).alias("cut_share"))
    )
    cuts = targets.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
    return stored(cuts.select(F.col("source").alias("cut_source"), "source_size", "target", "epochs", "cut_key", "cut_share"), "source_cuts")


def _taken() -> F.Column:
    sampled = F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(F.col("key") == F.col("cut_key"), F.round(F.col("size") * F.col("cut_share"))).otherwise(0)
    return (F.col("epochs") * F.col("size") + sampled).cast("long")


def _model(docs: DataFrame, labels: DataFrame | None) -> QualityModel:
    return train_quality_model(docs, labels) if labels is not None else QualityModel()


def mix_sources(
    docs: DataFrame, labels: DataFrame | None = None, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, cap: float = 2.0, seed: int = 7, sharpness: float = 4.0
) -> DataFrame:
    """How many words the mix takes from each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    Null text has no words.  Null is a source of its own, the last one.  Repeated
    rows share one key and are taken alike.  The same input gives the same mix.

    ``labels`` tell the ``quality`` of some documents, from which that of all is learned;
    better ones are taken first.  Without labels all are alike.
    """
    measured = _measured(docs.select("doc_id", "source", "text"), _model(docs, labels), seed, sharpness)
    narrow = stored(measured.select(F.struct("doc.doc_id").alias("doc"), "source", "size", "key"), "mix_sizes")
    cuts = source_cuts(narrow, weights, share, cap)
    return narrow.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))).select("doc.doc_id", "size", "source_size", "target", _taken().alias("taken"))


def mixed_documents(
    docs: DataFrame, labels: DataFrame | None = None, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, cap: float = 2.0, seed: int = 7, sharpness: float = 4.0
) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, whole.

    A document at the end of its source's sample is included if at least half of it
    is due.  Documents without words are never taken.
    """
    measured = _measured(docs, _model(docs, labels), seed, sharpness)
    narrow = stored(measured.select("source", "size", "key"), "mix_sizes")
    cuts = source_cuts(narrow, weights, share, cap)
    copies = F.when(F.col("size") > 0, F.round(_taken() / F.col("size"))).otherwise(0).cast("int")
    taken = measured.join(cuts, F.col("source").eqNullSafe(F.col("cut_source"))).select("doc", copies.alias("copies")).where("copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
