"""The command line lists the jobs and runs one into a new folder."""

from __future__ import annotations

import glob

from commitscope import __main__ as cli


def test_jobs_take_spark_and_a_folder():
    names = set(cli.jobs())
    assert {"monthly_language_share", "extract_commits", "apply_row_edits", "commit_by_id"} <= names
    assert "write_langs_to_database" not in names


def test_run_one_job(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/totals"
    assert cli.main(["monthly_commit_totals", sf001, out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["year", "month", "total"] and back.count() > 0
    assert glob.glob(f"{out}/part-*")
