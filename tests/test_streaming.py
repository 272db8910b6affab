"""Stream jobs stopped and restarted between arrivals give the batch result."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commitscope.operators import activity as A
from commitscope.operators import ingest as I
from commitscope.operators import languages as L
from commitscope.operators import share as S
from commitscope.streaming import jobs
from tests.helpers import canonical, lines_frame


def commit(sha, repo, seconds):
    return f'{{"commit":"{sha}","committer":{{"date":{{"seconds":"{seconds}"}}}},"repo_name":["{repo}"]}}'


# Invented shards: the second holds a late commit for January and a broken line.
SHARD_1 = [commit("c1", "a/one", 1451606400), commit("c2", "b/two", 1454284800), "{broken"]
SHARD_2 = [commit("c3", "a/one", 1456790400), commit("c4", "a/one", 1451700000), "null"]
SHARD_3 = [commit("c5", "b/two", 1451606401), commit("c3", "a/one", 1456790400)]
SHARDS = [SHARD_1, SHARD_2, SHARD_3]


def all_lines(spark):
    frames = [lines_frame(spark, s, f"commits/{i:012d}.json") for i, s in enumerate(SHARDS)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def land(spark, landing, i, suffix=""):
    lines_frame(spark, SHARDS[i], f"commits/{i:012d}.json").write.parquet(f"{landing}/shard-{i}{suffix}")


def test_extract_stream_with_restarts(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    for i in range(len(SHARDS)):
        land(spark, landing, i)
        jobs.stream_extract_commits(spark, landing, out, ckpt)
    jobs.stream_extract_commits(spark, landing, out, ckpt)
    got = jobs.read_stream_commits(spark, out).collect()
    expected = I.commits_table(all_lines(spark)).collect()
    assert canonical(got) == canonical(expected)
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted(r.reason for r in quarantine) == ["bad_json", "bad_json"]


def test_latest_and_daily_streams(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    for i in range(len(SHARDS)):
        land(spark, landing, i)
        jobs.stream_last_commit_per_repo(spark, landing, f"{scratch_dir}/latest", f"{scratch_dir}/c1")
        jobs.stream_repo_daily_commits(spark, landing, f"{scratch_dir}/daily", f"{scratch_dir}/c2")
    accepted = I.accepted_commits(all_lines(spark))
    latest = jobs.read_last_commit_table(spark, f"{scratch_dir}/latest")
    assert canonical(latest.collect()) == canonical(A.last_commit_per_repo(accepted).collect())
    assert {r.repo_name: r.ts for r in latest.collect()}["a/one"] == dt.datetime(2016, 3, 1)
    daily = jobs.read_repo_daily_table(spark, f"{scratch_dir}/daily")
    assert canonical(daily.collect()) == canonical(A.repo_daily_commits(accepted).collect())
    jobs.compact_changes(spark, f"{scratch_dir}/daily", jobs.DAILY, ("repo_name", "date"))
    expected = canonical(daily.collect())
    compacted = jobs.read_repo_daily_table(spark, f"{scratch_dir}/daily")
    assert canonical(compacted.collect()) == expected
    assert all("/base-" in path for path in compacted.inputFiles())
    land(spark, landing, 0, "again")
    jobs.stream_repo_daily_commits(spark, landing, f"{scratch_dir}/daily", f"{scratch_dir}/c2")
    jobs.compact_changes(spark, f"{scratch_dir}/daily", jobs.DAILY, ("repo_name", "date"))
    after = jobs.read_repo_daily_table(spark, f"{scratch_dir}/daily")
    assert all("/base-" in path for path in after.inputFiles())
    total = lambda rows: sum(r[-1] for r in rows)
    assert total(after.collect()) > total(expected)


def test_monthly_share_stream(spark, scratch_dir):
    records = spark.createDataFrame(
        [("a/one", [{"name": "C", "bytes": "5"}]), ("b/two", [{"name": "Python", "bytes": "7"}])],
        "repo_name string, language array<struct<name: string, bytes: string>>",
    )
    languages = L.dominant_languages(records)
    landing = f"{scratch_dir}/landing"
    for i in range(len(SHARDS)):
        land(spark, landing, i)
        jobs.stream_monthly_language_activity(spark, landing, languages, f"{scratch_dir}/t", f"{scratch_dir}/c")
    got = jobs.monthly_share_from_running_table(spark, f"{scratch_dir}/t")
    expected = S.monthly_share(A.monthly_language_activity(I.accepted_commits(all_lines(spark)), languages))
    assert canonical(got.collect()) == canonical(expected.collect())
    jan = {r.lang: r.per_lang for r in got.where(F.col("date") == dt.date(2016, 1, 1)).collect()}
    assert jan == {"C": 2, "Python": 1}
    with pytest.raises(ValueError):
        jobs.stream_monthly_language_activity(spark, landing, languages, f"{scratch_dir}/t", f"{scratch_dir}/other")
