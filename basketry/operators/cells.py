"""Bulk operations on a wide-column table stored as cells.

A cell is ``(row_key, family, qualifier, value, version)``; a cell's identity is
``(row_key, family, qualifier)``.  Reads keep the newest version(s); writes are
upserts in which, on equal versions, an update beats a stored cell and, among
updates, the greater value (code-point order) wins -- so the result does not
depend on the order or batching in which writes arrive, and re-applying the
same writes changes nothing.

Choosing a winner is a ``max`` over a struct ordered by (version, source,
value): a plain aggregate with partial aggregation before the shuffle, so a
row key with very many cells or versions is merged map-side first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.catalog import retire_table

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL + ["value", "version"]
CELL_SCHEMA = "row_key string, qualifier string, value string, version bigint, family string"
STORED, UPDATE = 0, 1


def _winner(frame: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("__w")
    rest = [c for c in order if c not in keys]
    return frame.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__w.{c}").alias(c) for c in rest])


def latest_cells(cells: DataFrame) -> DataFrame:
    """The greatest version of every cell (values unchanged)."""
    return _winner(cells.select(*CELL_COLUMNS), CELL, ["version", "value"]).select(*CELL_COLUMNS)


def newest_writes(updates: DataFrame) -> DataFrame:
    """The winning write per cell among ``updates`` alone: greatest version, then greatest value."""
    return _winner(updates.select(*CELL_COLUMNS), CELL, ["version", "value"]).select(*CELL_COLUMNS)


def put_cells(stored: DataFrame, updates: DataFrame, max_versions: int = 1) -> DataFrame:
    """Upsert ``updates`` into ``stored`` keeping the ``max_versions`` newest versions per cell."""
    candidates = stored.select(*CELL_COLUMNS, F.lit(STORED).alias("source")).unionByName(
        updates.select(*CELL_COLUMNS, F.lit(UPDATE).alias("source"))
    )
    if max_versions == 1:
        return _winner(candidates, CELL, ["version", "source", "value"]).select(*CELL_COLUMNS)
    per_version = _winner(candidates, CELL + ["version"], ["source", "value"])
    newest = Window.partitionBy(*CELL).orderBy(F.col("version").desc())
    kept = per_version.withColumn("__n", F.row_number().over(newest)).where(F.col("__n") <= max_versions)
    return kept.select(*CELL, "version", "value")


def cell_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Every cell that upserting ``updates`` adds or gives another value: ``change``, ``old_value``, ``new_value``.

    One pass finds both winners of a cell, the stored one and the one after the upsert.
    """
    writes = stored.select(*CELL_COLUMNS, F.lit(STORED).alias("source")).unionByName(updates.select(*CELL_COLUMNS, F.lit(UPDATE).alias("source")))
    order = F.struct("version", "source", "value")
    both = writes.groupBy(*CELL).agg(F.max(F.when(F.col("source") == STORED, order)).alias("old"), F.max(order).alias("new"))
    added = F.col("old").isNull()
    changed = both.where(added | ~F.col("new.value").eqNullSafe(F.col("old.value")))
    return changed.select(*CELL, F.when(added, "added").otherwise("changed").alias("change"), F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"))


def scan_cells(cells: DataFrame, all_versions: bool = False) -> DataFrame:
    """Cells in key order (row, family, qualifier, newest version first); newest only by default."""
    out = cells.select(*CELL_COLUMNS) if all_versions else latest_cells(cells)
    return out.orderBy("row_key", "family", "qualifier", F.col("version").desc())


def scan_rows(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    """One row per row key, ordered by key, with a qualifier->value map per family (NULL if none)."""
    maps = []
    for fam in families:
        entries = F.collect_list(F.when(F.col("family") == fam, F.struct("qualifier", "value")))
        m = F.map_from_entries(entries)
        maps.append(F.when(F.size(m) > 0, m).alias(fam))
    return latest_cells(cells).groupBy("row_key").agg(*maps).orderBy("row_key")


def select_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """(row_key, value) of the newest version of one column, for rows that have it."""
    col = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return latest_cells(col).select("row_key", "value")


def to_cells(df: DataFrame, row_key: str, mapping: Mapping[str, tuple[str, str]], version) -> DataFrame:
    """Turn records into cells: ``mapping`` sends a column to (family, qualifier).

    Values are cast to string; NULL values produce no cell.  ``version`` is a
    column name or a constant.
    """
    ver = F.col(version) if isinstance(version, str) else F.lit(version)
    cells = F.array(
        *[
            F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), F.col(src).cast("string").alias("value"))
            for src, (fam, qual) in mapping.items()
        ]
    )
    exploded = df.select(F.col(row_key).cast("string").alias("row_key"), ver.cast("long").alias("version"), F.explode(cells).alias("c"))
    return exploded.where(F.col("c.value").isNotNull()).select("row_key", "c.family", "c.qualifier", "c.value", "version")


def add_column(cells: DataFrame, values: DataFrame, family: str, qualifier: str, version, row_key: str = "row_key", value: str = "value") -> DataFrame:
    """Add (or overwrite) one qualifier -- possibly of a new family -- from (row_key, value) rows."""
    return put_cells(cells, to_cells(values, row_key, {value: (family, qualifier)}, version))


def publish_cells(spark: SparkSession, cells: DataFrame, table: str, location: str) -> DataFrame:
    """Write cells partitioned by family to ``location`` and (re)point ``table`` at it.

    The table is external: replacing it re-points the name at the new files and
    never deletes the files of an earlier publication.  A managed table of that
    name is renamed first.  The returned DataFrame reads this publication's files,
    whatever the name points at later.
    """
    cells.select(*CELL_COLUMNS).write.mode("errorifexists").partitionBy("family").parquet(location)
    retire_table(spark, table)
    spark.sql(f"CREATE TABLE {table} ({CELL_SCHEMA}) USING parquet PARTITIONED BY (family) LOCATION '{location}'")
    spark.catalog.recoverPartitions(table)
    return spark.read.schema(CELL_SCHEMA).parquet(location).select(*CELL_COLUMNS)


def publish_live_view(spark: SparkSession, table: str, base: str, updates: str, after: int) -> None:
    """Point the view ``table`` at the cells of ``base`` merged with every write under ``updates``.

    Both hold cells with their ``source``; ``updates`` has a folder per batch, of
    which those after number ``after`` are read.  Whoever reads the view sees the
    batches written until then.
    """
    retire_table(spark, table)
    columns = "row_key, family, qualifier, value, version, source"
    spark.sql(f"""
        CREATE VIEW {table} AS
        SELECT row_key, family, qualifier, w.value, w.version
        FROM (SELECT row_key, family, qualifier, max(struct(version, source, value)) AS w
              FROM (SELECT {columns} FROM parquet.`{base}`
                    UNION ALL SELECT {columns} FROM parquet.`{updates}` WHERE batch_id > {after})
              GROUP BY row_key, family, qualifier)""")


def merge_sources(candidates: DataFrame) -> DataFrame:
    """The winning candidate per cell with its ``source``, so that later writes can still be weighed against it."""
    return _winner(candidates, CELL, ["version", "source", "value"])
