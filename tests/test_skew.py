"""A repository holding most commits: counted correctly and split, never sent to one task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from commitscope.operators import activity as A


@pytest.fixture()
def skewed(spark):
    # Invented activity: one hot repository with 30,000 commits, 300 others with 10.
    hot = spark.range(30000).select(F.lit("hot/repo").alias("repo_name"), F.col("id").alias("line_no"))
    cold = spark.range(3000).select(
        F.concat(F.lit("cold/r"), (F.col("id") % 300).cast("string")).alias("repo_name"),
        (F.col("id") + 100000).alias("line_no"),
    )
    commits = hot.unionByName(cold).select(
        F.lit("commits/000000000000.json").alias("shard"),
        "line_no",
        "repo_name",
        F.date_add(F.lit("2016-01-01").cast("date"), (F.col("line_no") % 60).cast("int")).alias("date"),
    )
    names = [("hot/repo",)] + [(f"cold/r{i}",) for i in range(300)]
    languages = spark.createDataFrame(names, "repo_name string").select(
        "repo_name", F.lit("C").alias("lang"), F.lit(10).cast("bigint").alias("bytes")
    )
    return commits, languages


def test_hot_repository_shrinks_before_the_join(skewed):
    commits, languages = skewed
    per_repo = A.commits_per_repo(commits, F.trunc("date", "month"))
    assert per_repo.where(F.col("repo_name") == "hot/repo").count() <= 3
    activity = A.monthly_language_activity(commits, languages)
    assert activity.agg(F.sum("per_lang")).first()[0] == 33000


def test_per_commit_join_splits_the_hot_partition(spark, skewed):
    commits, languages = skewed
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = A.commits_with_language(commits, languages)
        assert joined.count() == 33000
        joined.collect()
        final = joined._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in final
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
