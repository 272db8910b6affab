"""Jobs that assign ids: their rows equal the SQL statement without ids, and ids follow the rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from commitscope.plans import activity, expected_sql, tables
from tests.helpers import canonical, duckdb_over

CASES = {
    "append_with_ids": (tables.append_with_ids, expected_sql.APPEND_WITH_IDS_ROWS_SQL, ("repo_name", "date")),
    "apply_row_edits": (tables.apply_row_edits, expected_sql.APPLY_ROW_EDITS_ROWS_SQL, ("repo_name", "date")),
    "load_languages": (tables.load_languages, expected_sql.LOAD_LANGUAGES_ROWS_SQL, ("repo_name", "lang", "bytes")),
    "load_file_ids": (tables.load_file_ids, expected_sql.LOAD_FILE_IDS_ROWS_SQL, ("repo_name", "fileid")),
    "load_repo_daily_commits": (
        activity.load_repo_daily_commits, expected_sql.LOAD_REPO_DAILY_COMMITS_ROWS_SQL,
        ("repo_name", "date", "commits"),
    ),
    "build_last_commit_table": (
        activity.build_last_commit_table, expected_sql.BUILD_LAST_COMMIT_TABLE_ROWS_SQL, ("repo_name", "date"),
    ),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_rows_match_sql(spark, name, dataset):
    from tests.conftest import data_root

    folder = f"{data_root()}/{dataset}"
    job, sql, columns = CASES[name]
    got = job(spark, folder)
    expected = duckdb_over(folder).execute(sql).fetchall()
    assert canonical(got.select(*columns).collect()) == canonical(expected)
    ids = [r.id for r in got.select("id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) > 0


@pytest.mark.parametrize("name", ["load_file_ids", "load_repo_daily_commits"])
def test_new_tables_number_rows_one_to_n(spark, sf001, name):
    ids = sorted(r.id for r in CASES[name][0](spark, sf001).select("id").collect())
    assert ids == list(range(1, len(ids) + 1))


@pytest.mark.parametrize("name", ["append_with_ids", "apply_row_edits", "load_languages"])
def test_existing_ids_kept_and_new_ids_above(spark, sf001, name):
    table = "langs" if name == "load_languages" else "last_commit"
    old = spark.read.parquet(f"{sf001}/{table}.parquet")
    got = CASES[name][0](spark, sf001)
    top = old.agg(F.max("id")).first()[0]
    kept = got.where(F.col("id") <= top).join(old.select("id"), "id", "left_anti")
    assert kept.count() == 0
    new = got.where(F.col("id") > top).count()
    inserts = spark.read.parquet(f"{sf001}/row_edits.parquet").where(F.col("op") == "insert").count()
    if name != "load_languages":
        assert new == inserts
