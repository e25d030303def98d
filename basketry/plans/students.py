"""Jobs over the student wide-column table (cells of families description, courses, home)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import run_dir
from ..operators import cells as C
from ..sources.tables import read_table

FAMILIES = ("description", "courses", "home")
TABLE = "students"


def _stored(spark, d):
    return read_table(spark, d, "student_cells")


def _updates(spark, d):
    return read_table(spark, d, "cell_updates")


def load_student_table(spark: SparkSession, data_dir: str, table: str = TABLE, location: str | None = None) -> DataFrame:
    """Publish the newest version of every stored cell as ``table``, replacing any earlier one."""
    latest = C.latest_cells(_stored(spark, data_dir))
    return C.publish_cells(spark, latest, table, location or run_dir(spark, "load_student_table"))


def merge_cell_updates(spark: SparkSession, data_dir: str, table: str = TABLE, location: str | None = None) -> DataFrame:
    """Upsert the later writes into the stored cells and replace the published table with the result."""
    merged = C.put_cells(_stored(spark, data_dir), _updates(spark, data_dir))
    return C.publish_cells(spark, merged, table, location or run_dir(spark, "merge_cell_updates"))


def student_cell_versions(spark: SparkSession, data_dir: str, max_versions: int = 2) -> DataFrame:
    """Stored cells merged with the later writes, keeping the two newest versions of each cell."""
    return C.put_cells(_stored(spark, data_dir), _updates(spark, data_dir), max_versions=max_versions)


def student_contact_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest stored cells with the ``contact:email`` column added from the later writes.

    Only the email writes are applied (a bulk put of one new column, versions
    kept); every other cell stays as stored.
    """
    emails = _updates(spark, data_dir).where("family = 'contact' AND qualifier = 'email'")
    return C.add_column(
        C.latest_cells(_stored(spark, data_dir)), emails, "contact", "email", version="version"
    )


def scan_student_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per student in row-key order with a qualifier->value map per family."""
    return C.scan_rows(_stored(spark, data_dir), FAMILIES)


def select_cell_column(spark: SparkSession, data_dir: str, family: str = "home", qualifier: str = "province") -> DataFrame:
    """Newest value of one column (default home:province) for every student that has it."""
    return C.select_column(_stored(spark, data_dir), family, qualifier)


def course_scores_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with a score and their mean score, per home province (null if unknown) and course.

    Works on the current cells, later writes included.  A score is a value of ASCII
    digits only; blanks around values don't count.
    """
    cells = C.put_cells(_stored(spark, data_dir), _updates(spark, data_dir)).withColumn("value", F.trim("value"))
    homes = cells.where("family = 'home' AND qualifier = 'province' AND value <> ''").select("row_key", F.col("value").alias("province"))
    scores = cells.where((F.col("family") == "courses") & F.col("value").rlike("^[0-9]+\\z"))
    grouped = scores.join(homes, "row_key", "left").groupBy("province", F.col("qualifier").alias("course"))
    return grouped.agg(F.count(F.lit(1)).alias("n_students"), F.avg(F.col("value").cast("double")).alias("mean_score"))


def student_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell that merging the later writes would add or change, with its old and new value."""
    return C.cell_changes(_stored(spark, data_dir), _updates(spark, data_dir))


_LATEST = "(SELECT row_key, family, qualifier, arg_max(value, version) AS value, max(version) AS version FROM student_cells GROUP BY ALL)"

LOAD_STUDENT_TABLE_SQL = f"SELECT row_key, family, qualifier, value, version FROM {_LATEST}"

_CANDIDATES = """(SELECT row_key, family, qualifier, value, version, 0 AS source FROM student_cells
  UNION ALL SELECT row_key, family, qualifier, value, version, 1 AS source FROM cell_updates)"""

MERGE_CELL_UPDATES_SQL = f"""
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, source DESC, value DESC) AS rn
  FROM {_CANDIDATES}) WHERE rn = 1
"""

STUDENT_CELL_VERSIONS_SQL = f"""
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS vn FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, version ORDER BY source DESC, value DESC) AS rn
    FROM {_CANDIDATES}) WHERE rn = 1)
WHERE vn <= 2
"""

STUDENT_CONTACT_EMAILS_SQL = f"""
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, source DESC, value DESC) AS rn
  FROM (SELECT row_key, family, qualifier, value, version, 0 AS source FROM {_LATEST}
        UNION ALL
        SELECT row_key, family, qualifier, value, version, 1 AS source FROM cell_updates
        WHERE family = 'contact' AND qualifier = 'email'))
WHERE rn = 1
"""

SCAN_STUDENT_TABLE_SQL = f"""
SELECT row_key,
       CASE WHEN count(*) FILTER (WHERE family = 'description') > 0
            THEN map_from_entries(list({{'k': qualifier, 'v': value}}) FILTER (WHERE family = 'description')) END AS description,
       CASE WHEN count(*) FILTER (WHERE family = 'courses') > 0
            THEN map_from_entries(list({{'k': qualifier, 'v': value}}) FILTER (WHERE family = 'courses')) END AS courses,
       CASE WHEN count(*) FILTER (WHERE family = 'home') > 0
            THEN map_from_entries(list({{'k': qualifier, 'v': value}}) FILTER (WHERE family = 'home')) END AS home
FROM {_LATEST} GROUP BY row_key ORDER BY row_key
"""

SELECT_CELL_COLUMN_SQL = f"SELECT row_key, value FROM {_LATEST} WHERE family = 'home' AND qualifier = 'province'"

COURSE_SCORES_BY_PROVINCE_SQL = f"""
WITH cells AS (SELECT row_key, family, qualifier, trim(value, ' ') AS value FROM ({MERGE_CELL_UPDATES_SQL})),
homes AS (SELECT row_key, value AS province FROM cells WHERE family = 'home' AND qualifier = 'province' AND value <> '')
SELECT province, qualifier AS course, CAST(count(*) AS BIGINT) AS n_students, avg(CAST(value AS DOUBLE)) AS mean_score
FROM cells LEFT JOIN homes USING (row_key)
WHERE family = 'courses' AND regexp_full_match(value, '[0-9]+')
GROUP BY province, qualifier
"""

STUDENT_TABLE_CHANGES_SQL = """
WITH old AS (SELECT row_key, family, qualifier, arg_max(value, version) AS old_value FROM student_cells GROUP BY ALL),
     writes AS (SELECT *, 0 AS source FROM student_cells UNION ALL SELECT *, 1 FROM cell_updates),
     new AS (SELECT row_key, family, qualifier, max({'version': version, 'source': source, 'value': value}).value AS new_value FROM writes GROUP BY ALL)
SELECT row_key, family, qualifier, CASE WHEN old_value IS NULL THEN 'added' ELSE 'changed' END AS change, old_value, new_value
FROM new LEFT JOIN old USING (row_key, family, qualifier) WHERE old_value IS DISTINCT FROM new_value
"""
