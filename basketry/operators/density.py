"""Clusters of 2-D points by density, over a grid.

Cells are so small that all points in one are neighbours.  So a cell with enough points
has only core points, and clusters are found by linking cells.  Two cells are linked
over one point for each part of them where that suffices; all their points are compared
only where it doesn't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.points import POINT_2D
from ..sources.sinks import stored
from .components import components

#: Digits of coordinates: up to 17 decimals are exact.
_EXACT = "decimal(30,17)"
#: Cells per ten units; the diagonal of a cell is just below one.
_PER_TEN = 15


def exact_points(lines: DataFrame) -> DataFrame:
    """``point_id``, ``x`` and ``y`` of lines with two numbers, as exact decimals."""
    x, y = (F.regexp_extract("line", POINT_2D, i) for i in (1, 2))
    return lines.where(x != "").select("point_id", x.cast(_EXACT).alias("x"), y.cast(_EXACT).alias("y"))


def _cell(value: str, parts: int = 1) -> Column:
    return F.floor(F.col(value) * (_PER_TEN * parts) / 10).cast("long")


def _near(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pairs of rows from both tables (``of``, ``cx``, ``cy``, ``x``, ``y``; those of ``b`` named ``b_...``) at most one apart, in the same or nearby cells."""
    steps = F.sequence(F.lit(-2), F.lit(2))
    around = a.withColumn("to_x", F.explode(steps)).withColumn("to_y", F.explode(steps)).withColumns({"to_x": F.col("to_x") + F.col("cx"), "to_y": F.col("to_y") + F.col("cy")})
    met = around.join(b.select(*[F.col(c).alias(f"b_{c}") for c in b.columns]), (F.col("to_x") == F.col("b_cx")) & (F.col("to_y") == F.col("b_cy")))
    dx, dy = F.abs(F.col("x") - F.col("b_x")), F.abs(F.col("y") - F.col("b_y"))
    # within one, differences have one digit before the point, so their squares are exact too
    square = [F.when(d <= 1, d).cast("decimal(18,17)") for d in (dx, dy)]
    return met.where(square[0] * square[0] + square[1] * square[1] <= 1)


def density_clusters(points: DataFrame, least: int = 4) -> DataFrame:
    """``cluster_id`` and ``is_core`` of every point (``point_id``, ``x``, ``y``), with neighbours at most one apart.

    A point with ``least`` neighbours, itself included, is a core point.  Core points
    linked by neighbouring ones form a cluster, named after their smallest id.  Others
    join the smallest cluster of their neighbouring core points, or none.
    """
    placed = stored(points.select(F.col("point_id").alias("of"), _cell("x").alias("cx"), _cell("y").alias("cy"), "x", "y"), "placed_points")
    full = stored(placed.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n")).withColumn("full", F.col("n") >= least).drop("n"), "point_cells")
    in_cell = placed.join(full, ["cx", "cy"]).select("of", "cx", "cy", "x", "y", "full")
    sparse = in_cell.where("NOT full").drop("full")
    counted = _near(sparse, placed).groupBy("of").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select(F.col("of").alias("core"))
    counted = stored(counted, "sparse_core_points")
    core_columns = ["of", "cx", "cy", "x", "y"]
    core = in_cell.where("full").select(core_columns).unionByName(sparse.join(counted, F.col("of") == F.col("core"), "left_semi"))
    heads = stored(core.groupBy("cx", "cy").agg(F.min("of").alias("head")), "core_cells")
    core = stored(core.join(heads, ["cx", "cy"]).select(*core_columns, "head"), "core_points")

    few = core.groupBy("head", _cell("x", 4), _cell("y", 4)).agg(F.min(F.struct(*core.columns)).alias("p")).select("p.*")
    few = stored(few, "cell_samples")
    links = stored(_near(few, few).where("head < b_head").select(F.col("head").alias("a"), F.col("b_head").alias("b")).distinct(), "cell_links")
    labels = components(links, "cell_clusters").withColumnsRenamed({"a": "linked", "b": "label"})

    # nearby cells that aren't connected yet have all their points compared
    cells = heads.join(labels, F.col("head") == F.col("linked"), "left").select("cx", "cy", "head", F.coalesce("label", "head").alias("label"))
    cells = stored(cells, "labelled_cells")
    steps = F.explode(F.sequence(F.lit(-2), F.lit(2)))
    around = cells.withColumn("dx", steps).withColumn("dy", steps).select((F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"), F.col("label").alias("other"))
    open_cells = stored(cells.join(around, ["cx", "cy"]).where("label != other").select(F.col("head").alias("open"), "label").distinct(), "open_cells")
    unsettled = core.join(open_cells, F.col("head") == F.col("open")).select(*core.columns, "label")
    further = _near(unsettled, unsettled).where("label < b_label").select(F.col("label").alias("a"), F.col("b_label").alias("b")).distinct()
    labels = components(stored(links.unionByName(further), "cell_links"), "cell_clusters").withColumnsRenamed({"a": "linked", "b": "label"})

    clusters = core.join(labels, F.col("head") == F.col("linked"), "left").withColumn("cluster_id", F.coalesce("label", "head")).select(*core_columns, "cluster_id")
    clusters = stored(clusters, "clustered_points")
    others = sparse.join(counted, F.col("of") == F.col("core"), "left_anti")
    border = _near(others, clusters).groupBy(F.col("of").alias("point_id")).agg(F.min("b_cluster_id").alias("cluster_id"))
    rest = others.select(F.col("of").alias("point_id")).join(border, "point_id", "left").withColumn("is_core", F.lit(False))
    return clusters.select(F.col("of").alias("point_id"), "cluster_id", F.lit(True).alias("is_core")).unionByName(rest)
