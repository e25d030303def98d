"""Wide-column cell jobs against expected-result SQL and upsert properties."""

from __future__ import annotations

import pytest

from basketry.operators import cells as C
from basketry.plans import students as ST
from basketry.sources.catalog import retire_table
from tests.oracle import assert_matches_sql

CASES = [
    (ST.student_cell_versions, ST.STUDENT_CELL_VERSIONS_SQL),
    (ST.scan_student_table, ST.SCAN_STUDENT_TABLE_SQL),
    (ST.select_cell_column, ST.SELECT_CELL_COLUMN_SQL),
    (ST.student_contact_emails, ST.STUDENT_CONTACT_EMAILS_SQL),
    (ST.course_scores_by_province, ST.COURSE_SCORES_BY_PROVINCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf_mid, job, sql):
    assert_matches_sql(job(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_expected_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_publish_and_replace(spark, sf_mid, scratch_dir):
    loaded = ST.load_student_table(spark, sf_mid, table="t_students", location=f"{scratch_dir}/v1")
    assert_matches_sql(loaded, ST.LOAD_STUDENT_TABLE_SQL, sf_mid)
    merged = ST.merge_cell_updates(spark, sf_mid, table="t_students", location=f"{scratch_dir}/v2")
    assert_matches_sql(merged, ST.MERGE_CELL_UPDATES_SQL, sf_mid)
    assert_matches_sql(spark.table("t_students").select(*C.CELL_COLUMNS), ST.MERGE_CELL_UPDATES_SQL, sf_mid)
    assert spark.read.parquet(f"{scratch_dir}/v1").count() == loaded.count()
    retire_table(spark, "t_students")
    assert not spark.catalog.tableExists("t_students")


def _cells(spark, rows):
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version long")


def test_versions_and_idempotence(spark):
    stored = _cells(spark, [("r", "f", "q", "a", 1)])
    updates = _cells(spark, [("r", "f", "q", "b", 2), ("r", "f", "q", "b", 2)])
    assert [tuple(r) for r in C.put_cells(stored, updates).collect()] == [("r", "f", "q", "b", 2)]
    two = sorted(tuple(r) for r in C.put_cells(stored, updates, max_versions=2).collect())
    assert two == [("r", "f", "q", 1, "a"), ("r", "f", "q", 2, "b")]
    once = C.put_cells(stored, updates)
    twice = C.put_cells(once, updates)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_ties_update_wins_then_greater_value(spark):
    stored = _cells(spark, [("r", "f", "q", "zzz", 5)])
    updates = _cells(spark, [("r", "f", "q", "abc", 5), ("r", "f", "q", "abd", 5), ("r", "f", "q", "old", 4)])
    assert [r.value for r in C.put_cells(stored, updates).collect()] == ["abd"]


def test_add_column_and_to_cells(spark):
    stored = _cells(spark, [("1", "home", "province", "X", 1)])
    emails = spark.createDataFrame([("1", "a@example.com"), ("2", None)], "row_key string, value string")
    out = sorted(tuple(r) for r in C.add_column(stored, emails, "contact", "email", 9).collect())
    assert out == [("1", "contact", "email", "a@example.com", 9), ("1", "home", "province", "X", 1)]


def test_scan_cells_orders_keys_and_versions(spark):
    cells = _cells(spark, [("2", "f", "q", "a", 1), ("1", "f", "q", "b", 1), ("1", "f", "q", "c", 2)])
    assert [tuple(r) for r in C.scan_cells(cells).collect()] == [("1", "f", "q", "c", 2), ("2", "f", "q", "a", 1)]
    assert [r.version for r in C.scan_cells(cells, all_versions=True).collect()] == [2, 1, 1]


def test_managed_table_is_renamed_and_keeps_its_rows(spark, scratch_dir):
    spark.createDataFrame([(1,)], "x int").write.saveAsTable("t_managed")
    cells = _cells(spark, [("r", "007", "q", "a", 1)])
    published = C.publish_cells(spark, cells, "t_managed", f"{scratch_dir}/cells")
    for frame in (published, spark.table("t_managed").select(*C.CELL_COLUMNS)):
        assert [tuple(r) for r in frame.collect()] == [("r", "007", "q", "a", 1)]
    (old,) = [t.name for t in spark.catalog.listTables() if t.name.startswith("t_managed_replaced_")]
    assert spark.table(old).count() == 1
    spark.sql(f"DROP TABLE {old}")
    retire_table(spark, "t_managed")


def test_view_of_the_same_name_is_replaced(spark, scratch_dir):
    spark.sql("CREATE VIEW t_view AS SELECT 1 AS x")
    C.publish_cells(spark, _cells(spark, [("r", "f", "q", "a", 1)]), "t_view", f"{scratch_dir}/cells")
    assert spark.table("t_view").count() == 1 and "row_key" in spark.table("t_view").columns
    retire_table(spark, "t_view")
