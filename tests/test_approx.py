"""Approximate counts stay within their stated error of the exact counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from commitscope.functions.commits import month_start
from commitscope.operators import activity as A
from commitscope.operators import ingest as I
from commitscope.operators import languages as L
from commitscope.sources import tables as src


def test_distinct_commits_within_five_percent(spark, sf001):
    accepted = I.accepted_commits(src.commit_lines(spark, sf001))
    exact = {
        r.date: (r.lines, r.commits)
        for r in accepted.groupBy(month_start(F.col("date")).alias("date"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("commit").alias("commits"))
        .collect()
    }
    got = {r.date: (r.lines, r.commits) for r in A.approx_distinct_commits(accepted).collect()}
    assert set(got) == set(exact)
    for month, (lines, commits) in exact.items():
        assert got[month][0] == lines
        assert abs(got[month][1] - commits) <= math.ceil(0.05 * commits)


def test_active_repos_within_ten_percent(spark, sf001):
    accepted = I.accepted_commits(src.commit_lines(spark, sf001))
    languages = L.dominant_languages(src.repo_languages(spark, sf001))
    joined = A.commits_with_language(accepted, languages)
    exact = {
        (r.date, r.lang): r.repos
        for r in joined.groupBy(month_start(F.col("date")).alias("date"), "lang")
        .agg(F.count_distinct("repo_name").alias("repos"))
        .collect()
    }
    got = {(r.date, r.lang): r.repos for r in A.approx_active_repos(accepted, languages).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= math.ceil(0.1 * v) for k, v in exact.items())
