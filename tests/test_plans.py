"""Plan checks: no Python UDF, no cartesian product, pruned scans, pushed filters."""

from __future__ import annotations

import pytest

from commitscope.plans import activity, reports, tables


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.monthly_language_share_frame, reports.monthly_share_all_languages, activity.commits_with_language,
     activity.repo_activity_summary, reports.last_commit_language_share_frame, tables.files_per_language,
     tables.keep_latest_rows, reports.trend_duration],
)
def test_no_python_or_cartesian(spark, sf001, job):
    plan = executed(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_commits_are_reduced_before_the_language_join(spark, sf001):
    df = reports.monthly_language_share_frame(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join Inner")
    assert "Aggregate" in optimized[join_at:], "per-repository aggregate must sit below the join"


def test_scans_read_only_needed_columns(spark, sf001):
    plan = executed(reports.monthly_language_share_frame(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan


def test_lookup_filter_reaches_the_scan(spark, sf001):
    plan = executed(tables.repos_by_language(spark, sf001, "Python"))
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,Python)]" in plan
