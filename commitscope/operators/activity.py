"""Commit activity: per-repository counts, joins to languages, daily and monthly rollups.

Activity is heavily skewed: one repository can hold a large part of all commits.
Reports that only need counts therefore aggregate commits to one row per
repository and period *before* joining languages.  That aggregate is combined
map-side, so a hot repository shrinks to one row per period before any
shuffle, and the join to languages moves a few rows per repository instead of
every commit.  Byte sums stay commit-weighted: a repository's size is added
once per commit (``commits * bytes``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitscope.functions.commits import month_start


def commits_with_language(accepted: DataFrame, languages: DataFrame) -> DataFrame:
    """Every accepted commit line with its repository's language record(s).

    ``shard, line_no, repo_name, date, lang, bytes``.  Inner join on the exact
    name: unmatched commits drop and a repository listed twice doubles its
    commits.  This is the one report that keeps a row per commit, so the join
    moves every commit; adaptive execution splits the hot repository's
    partition (skew join) instead of sending it to one task.
    """
    return accepted.select("shard", "line_no", "repo_name", "date").join(
        languages.select("repo_name", "lang", "bytes"), "repo_name"
    ).select("shard", "line_no", "repo_name", "date", "lang", "bytes")


def commits_per_repo(accepted: DataFrame, period: Column, name: str = "date") -> DataFrame:
    """``repo_name, <name>, commits``: accepted lines per repository and period."""
    return accepted.groupBy("repo_name", period.alias(name)).agg(
        F.count(F.lit(1)).alias("commits")
    )


def repo_daily_commits(accepted: DataFrame) -> DataFrame:
    """``repo_name, date, commits`` per repository and UTC day; repeats counted."""
    return commits_per_repo(accepted, F.col("date"))


def language_activity(
    counts: DataFrame, languages: DataFrame, period: str = "date", keep=None
) -> DataFrame:
    """``lang, <period>, bytes, per_lang`` from per-repository counts joined to languages.

    ``counts`` has ``repo_name, <period>, commits``.  ``keep`` optionally limits
    the languages; the filter is applied to the language side before the join.
    ``bytes`` is the commit-weighted size sum (null when every size is null).
    """
    if keep is not None:
        languages = languages.where(F.col("lang").isin(list(keep)))
    joined = counts.join(languages.select("repo_name", "lang", "bytes"), "repo_name")
    return joined.groupBy("lang", period).agg(
        F.sum(F.col("commits") * F.col("bytes")).alias("bytes"),
        F.sum("commits").alias("per_lang"),
    )


def daily_language_activity(accepted: DataFrame, languages: DataFrame, keep=None) -> DataFrame:
    """``lang, date, bytes, per_lang`` per language and UTC day."""
    counts = commits_per_repo(accepted, F.col("date"))
    return language_activity(counts, languages, "date", keep).select(
        "lang", "date", "bytes", "per_lang"
    )


def monthly_language_activity(accepted: DataFrame, languages: DataFrame, keep=None) -> DataFrame:
    """``date, lang, bytes, per_lang`` per language and UTC month (``date`` = month start)."""
    counts = commits_per_repo(accepted, month_start(F.col("date")))
    return language_activity(counts, languages, "date", keep).select(
        "date", "lang", "bytes", "per_lang"
    )


def monthly_totals(accepted: DataFrame, languages: DataFrame, keep=None) -> DataFrame:
    """``year, month, total`` commits of the kept languages per calendar month, in order."""
    activity = monthly_language_activity(accepted, languages, keep)
    return (
        activity.groupBy(
            F.year("date").alias("year"), F.month("date").alias("month")
        )
        .agg(F.sum("per_lang").alias("total"))
        .orderBy("year", "month")
    )


def last_commit_per_repo(accepted: DataFrame) -> DataFrame:
    """``repo_name, ts, date``: each repository's latest committer time and its UTC day."""
    return accepted.groupBy("repo_name").agg(F.max("ts").alias("ts"), F.max("date").alias("date"))


def repo_activity_summary(accepted: DataFrame) -> DataFrame:
    """``repo_name, first_ts, last_ts, commits, active_days`` per repository.

    Two-level aggregate: per repository and day first (combined map-side), then
    per repository, so distinct days need no separate distinct shuffle.
    """
    daily = accepted.groupBy("repo_name", "date").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n")
    )
    return daily.groupBy("repo_name").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n").alias("commits"),
        F.count(F.lit(1)).alias("active_days"),
    )


def unmatched_commit_repos(accepted: DataFrame, records: DataFrame) -> DataFrame:
    """``repo_name, commits`` for repositories with commits but no language record."""
    per_repo = accepted.groupBy("repo_name").agg(F.count(F.lit(1)).alias("commits"))
    return per_repo.join(records.select("repo_name"), "repo_name", "left_anti")


def approx_active_repos(accepted: DataFrame, languages: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``date, lang, repos``: approximate distinct repositories per month and language.

    Commits are first reduced to one row per repository and month, then joined to
    languages, and a HyperLogLog++ sketch counts repositories per group.
    """
    active = commits_per_repo(accepted, month_start(F.col("date")))
    joined = active.join(languages.select("repo_name", "lang"), "repo_name")
    return joined.groupBy("date", "lang").agg(
        F.approx_count_distinct("repo_name", rsd).alias("repos")
    )


def approx_distinct_commits(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``date, lines, commits`` per month: exact accepted lines, approximate distinct commits.

    Lines exported twice carry the same commit id; a HyperLogLog++ sketch per
    month discounts them in one pass, without a distinct shuffle.
    """
    return accepted.groupBy(month_start(F.col("date")).alias("date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("commit", rsd).alias("commits"),
    )


def language_coverage(accepted: DataFrame, records: DataFrame) -> DataFrame:
    """Per UTC month: accepted commits, commits whose repository has a language
    record, and the matched percentage.

    ``date, commits, matched, percent_matched``.  Shows how much of the
    activity the share reports can see at all; commits are reduced per
    repository and month before the (semi) join.
    """
    counts = commits_per_repo(accepted, month_start(F.col("date")))
    known = records.select("repo_name").distinct().withColumn("_known", F.lit(True))
    joined = counts.join(known, "repo_name", "left")
    monthly = joined.groupBy("date").agg(
        F.sum("commits").alias("commits"),
        F.coalesce(F.sum(F.when(F.col("_known"), F.col("commits"))), F.lit(0)).cast("bigint").alias("matched"),
    )
    return monthly.withColumn(
        "percent_matched", F.try_divide(F.col("matched").cast("double"), F.col("commits").cast("double")) * 100.0
    )


def merge_daily_aggregates(running: DataFrame | None, batch: DataFrame, order: str | None = None) -> DataFrame:
    """Fold a batch of ``lang, date, bytes, per_lang`` into a running table.

    With no running table the batch is returned.  Rows are added by language
    and day; replaying a batch would count it twice, so callers store each
    round and never fold a stored round again.

    With ``order``, the name of a column that both tables have, ``batch`` holds
    many batches, folded in the order of that column and after the running table.
    Each row then gives the totals of its language and day after its batch, so
    :func:`running_table` finds the table as it stood after any of them.
    """
    columns = [*([order] if order else []), "lang", "date", "bytes", "per_lang"]
    batch = batch.select(*columns)
    if order:
        rows = batch if running is None else running.select(*columns).unionByName(batch)
        so_far = Window.partitionBy("lang", "date").orderBy(order)
        return rows.withColumns({name: F.sum(name).over(so_far) for name in ("bytes", "per_lang")})
    if running is None:
        return batch
    return (
        running.select(*columns)
        .unionByName(batch)
        .groupBy("lang", "date")
        .agg(F.sum("bytes").alias("bytes"), F.sum("per_lang").alias("per_lang"))
    )


def running_table(rounds: DataFrame, order: str, last: str | None = None) -> DataFrame:
    """``lang, date, bytes, per_lang`` after the batch ``last``, or after all, from what :func:`merge_daily_aggregates` gave for many."""
    rounds = rounds if last is None else rounds.where(F.col(order) <= last)
    latest = rounds.groupBy("lang", "date").agg(F.max_by(F.struct("bytes", "per_lang"), order).alias("total"))
    return latest.select("lang", "date", "total.*")


def yearly_language_activity(accepted: DataFrame, languages: DataFrame, keep=None) -> DataFrame:
    """``year, lang, bytes, per_lang`` per UTC year and language (counts combined per repository first)."""
    counts = commits_per_repo(accepted, F.year("date"), "year")
    return language_activity(counts, languages, "year", keep).select("year", "lang", "bytes", "per_lang")


def top_repositories(accepted: DataFrame, languages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` repositories with most accepted commits: ``repo_name, commits, lang``.

    ``lang`` is the repository's language with most bytes over all of its records
    (the first such name on ties, null without one).  Ties in commits are broken
    by name.
    """
    per_repo = accepted.groupBy("repo_name").agg(F.count(F.lit(1)).alias("commits"))
    top = per_repo.orderBy(F.col("commits").desc(), F.col("repo_name")).limit(k)
    largest = F.min_by("lang", F.struct(-F.coalesce("bytes", F.lit(-1)), "lang")).alias("lang")
    return top.join(languages, "repo_name", "left").groupBy("repo_name", "commits").agg(largest)
