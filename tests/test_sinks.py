"""Writers round-trip their data and refuse to overwrite."""

from __future__ import annotations

import glob

import pytest

from commitscope import schemas
from commitscope.sinks import files


def test_report_csv_keeps_blanks_and_refuses_overwrite(spark, scratch_dir):
    rows = [("2016-01-01", "go ", 1, 1, 2, 50.0), ("2016-01-01", " C, \"x\"", None, 1, 2, 50.0)]
    df = spark.createDataFrame(rows, "d string, lang string, bytes bigint, per_lang bigint, total bigint, percents double")
    report = df.selectExpr("cast(d as date) as date", "lang", "bytes", "per_lang", "total", "percents")
    path = f"{scratch_dir}/report"
    files.write_report_csv(report, path, sort_by=("date", "lang"))
    assert len(glob.glob(f"{path}/part-*")) == 1
    back = files.csv_reader(spark, schemas.MONTHLY_SHARE).csv(path).collect()
    assert sorted(back) == sorted(report.collect())
    with pytest.raises(Exception):
        files.write_report_csv(report, path)


def test_export_csv_header_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a/one", None), (2, "b two ", None)], schemas.LAST_COMMIT)
    path = f"{scratch_dir}/export"
    files.export_csv(df, path)
    back = files.csv_reader(spark, schemas.LAST_COMMIT, header=True).csv(path).collect()
    assert sorted(back) == sorted(df.collect())


def test_text_in_ten_parts(spark, scratch_dir):
    df = spark.range(100).selectExpr("cast(id as string) as value")
    path = f"{scratch_dir}/text"
    files.write_text(df, path, parts=10)
    assert len(glob.glob(f"{path}/part-*")) == 10
    assert sorted(r.value for r in spark.read.text(path).collect()) == sorted(r.value for r in df.collect())


def test_create_tables_makes_empty_declared_tables(spark, scratch_dir):
    paths = files.create_tables(spark, f"{scratch_dir}/db")
    assert set(paths) == {"langs", "last_commit", "fileids", "all_commits_day"}
    last = spark.read.parquet(paths["last_commit"])
    assert last.count() == 0 and [c for c, _ in last.dtypes] == ["id", "repo_name", "date"]
    with pytest.raises(Exception):
        files.create_tables(spark, f"{scratch_dir}/db")


def test_month_start_from_number_or_label(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from commitscope.functions.commits import month_start_of

    df = spark.createDataFrame([(2016, "2"), (2016, "Feb"), (2017, "12"), (2016, "Foo"), (2016, "13")], "y int, m string")
    got = [r[0] for r in df.select(month_start_of(F.col("y"), F.col("m"))).collect()]
    assert got == [dt.date(2016, 2, 1), dt.date(2016, 2, 1), dt.date(2017, 12, 1), None, None]
