"""Table maintenance: ids, edits, latest rows, duplicates and the last-commit fold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

LAST = "id bigint, repo_name string, date date"
EDITS = "seq bigint, op string, id bigint, repo_name string, date date"
D = dt.date


def last_commit(spark, rows):
    return spark.createDataFrame(rows, LAST)


def edits(spark, rows):
    return spark.createDataFrame(rows, EDITS)


# Invented last_commit rows and pending edits (unknown ids, repeated deletes).
BASE = [(1, "a/one", D(2016, 1, 1)), (2, "a/one", D(2016, 2, 1)), (3, "a/one", D(2016, 2, 1)),
        (4, "a/one", None), (5, "b/two", D(2015, 5, 5)), (7, "c/three", None)]
EDIT_ROWS = [
    (1, "insert", None, "n/new", D(2017, 1, 1)),
    (2, "update", 5, "b/renamed", D(2015, 6, 6)),
    (3, "update", 5, "b/final", None),
    (4, "delete", 1, None, None),
    (5, "update", 99, "x/unknown", D(2017, 1, 1)),
    (6, "delete", 42, None, None),
    (7, "insert", None, "a/one", D(2016, 2, 1)),
    (8, "delete", 1, None, None),
]


def test_fold_daily_batches_resumes_without_double_counting(spark, sf001, scratch_dir):
    from commitscope.plans import activity

    out = f"{scratch_dir}/fold"
    first = sorted(activity.fold_daily_batches(spark, sf001, out=out).collect())
    again = sorted(activity.fold_daily_batches(spark, sf001, out=out).collect())
    assert first == again
    whole = activity.fold_daily_batches(spark, sf001)
    assert sorted(whole.collect()) == first


def test_extract_rerun_leaves_no_duplicates(spark, sf001, scratch_dir):
    from commitscope.plans import activity

    out = f"{scratch_dir}/extract"
    first = sorted(activity.extract_commits(spark, sf001, out=out).collect())
    second = sorted(activity.extract_commits(spark, sf001, out=out, pairs=True).collect())
    assert first == second and len(first) > 0
    quarantine = activity.quarantined_lines(spark, out)
    lines = spark.read.parquet(f"{sf001}/commit_lines.parquet").count()
    assert quarantine.count() + len(first) == lines
    assert quarantine.where("reason is null or value is null").count() == 0
    pairs = spark.read.text(f"{out}/epoch_pairs")
    assert sorted(r.value for r in pairs.collect()) == sorted(
        f"({r.repo_name},{int(r.seconds)})" for r in activity.stored_commits(spark, out).select("repo_name", F.unix_seconds("ts").alias("seconds")).collect()
    )


def test_extract_without_rejected_or_any_lines(spark, scratch_dir):
    from commitscope.plans import activity

    line = '{"repo_name": ["a/b"], "committer": {"date": {"seconds": "1480000000"}}}'
    for name, rows in (("sound", [("s", 1, line)]), ("none", [])):
        spark.createDataFrame(rows, "shard string, line_no long, value string").write.parquet(f"{scratch_dir}/{name}/commit_lines.parquet")
        out = f"{scratch_dir}/{name}/out"
        assert [r.repo_name for r in activity.extract_commits(spark, f"{scratch_dir}/{name}", out=out).collect()] == ["a/b"][: len(rows)]
        assert activity.quarantined_lines(spark, out).count() == 0


def test_fold_with_a_late_shard_that_sorts_earlier(spark, sf001, scratch_dir):
    from pyspark.sql import functions as F

    from commitscope.plans import activity

    lines = spark.read.parquet(f"{sf001}/commit_lines.parquet")
    names = sorted(r.shard for r in lines.select("shard").distinct().collect())
    late = f"{scratch_dir}/late"
    lines.where(F.col("shard") != names[0]).write.parquet(f"{late}/commit_lines.parquet")
    for table in ("repo_languages",):
        spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{late}/{table}.parquet")
    out = f"{scratch_dir}/fold"
    activity.fold_daily_batches(spark, late, out=out)
    full = f"{scratch_dir}/full"
    lines.write.parquet(f"{full}/commit_lines.parquet")
    spark.read.parquet(f"{sf001}/repo_languages.parquet").write.parquet(f"{full}/repo_languages.parquet")
    resumed = sorted(activity.fold_daily_batches(spark, full, out=out).collect())
    assert resumed == sorted(activity.fold_daily_batches(spark, sf001).collect())


def test_fold_takes_as_many_jobs_for_many_shards_and_keeps_every_round(spark, scratch_dir):
    from commitscope.plans import activity

    def folder(name, shards):
        line = '{"repo_name": ["a/b"], "committer": {"date": {"seconds": "%d"}}}'
        rows = [(f"s{k:03d}", 1, line % (1480000000 + k % 3 * 86400)) for k in shards]
        spark.createDataFrame(rows, "shard string, line_no long, value string").write.parquet(f"{scratch_dir}/{name}/commit_lines.parquet")
        languages = spark.createDataFrame([("a/b", [("Java", "5")])], "repo_name string, language array<struct<name: string, bytes: string>>")
        languages.write.parquet(f"{scratch_dir}/{name}/repo_languages.parquet")
        return f"{scratch_dir}/{name}"

    def jobs(name, shards, out):
        root = folder(name, shards)
        spark.sparkContext.setJobGroup(name, name)
        try:
            rows = activity.fold_daily_batches(spark, root, out=out).collect()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert sum(r.per_lang for r in rows) == len(shards) and sum(r.bytes for r in rows) == 5 * len(shards)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    out = f"{scratch_dir}/fold"
    assert jobs("many", range(1, 41), out) <= jobs("few", range(1, 4), f"{scratch_dir}/other") + 3
    jobs("more", range(1, 61), out)
    for last in (1, 2, 30, 40, 41, 60):
        counts = sorted(r.per_lang for r in activity.daily_activity_after(spark, out, f"s{last:03d}").collect())
        assert counts == sorted(n for n in (len([k for k in range(1, last + 1) if k % 3 == day]) for day in range(3)) if n)
    jobs("late", range(0, 61), out)
    jobs("gone", range(5, 50), out)
    assert sum(r.per_lang for r in activity.daily_activity_after(spark, out, "s010").collect()) == 6


def test_published_reports_equal_the_single_jobs(spark, sf001, scratch_dir):
    from commitscope.plans import activity, reports

    rows = reports.publish_trend_reports(spark, sf001, out=f"{scratch_dir}/published")
    for name in ("monthly_language_share", "monthly_first_language_share", "last_commit_language_share", "selected_language_share"):
        got = rows.where(F.col("report") == name).drop("report").collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, getattr(reports, name)(spark, sf001).collect()))
    stored = reports.reports_from_commits(
        activity.stored_commits(spark, f"{scratch_dir}/published/extract"), spark.read.parquet(f"{sf001}/repo_languages.parquet")
    )
    assert all("from_json" not in r._jdf.queryExecution().executedPlan().toString() for r in stored.values())


def test_odd_names_survive_the_export(spark, scratch_dir):
    from commitscope.plans import tables

    rows = [(1, "two\nlines", D(2016, 1, 1)), (2, "", D(2016, 1, 1)), (3, None, None)]
    last_commit(spark, rows).write.parquet(f"{scratch_dir}/last_commit.parquet")
    assert sorted(map(tuple, tables.keep_latest_rows(spark, scratch_dir).collect())) == rows
