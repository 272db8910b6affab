"""Jobs that follow repositories and developers over time, or group and label repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope.functions.commits import month_start
from commitscope.operators import activity as A
from commitscope.operators import cohorts as C
from commitscope.operators import ingest as I
from commitscope.operators import languages as L
from commitscope.operators.inference import infer_languages
from commitscope.session import fresh_dir, use_utc
from commitscope.sinks.files import write_and_read
from commitscope.sources import tables as src


def _dominant(spark: SparkSession, root: str) -> DataFrame:
    return L.dominant_languages(src.repo_languages(spark, root))


def language_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """For how long repositories stay active, by dominant language and starting month."""
    use_utc(spark)
    accepted = I.accepted_commits(src.commit_lines(spark, root), keys=(), fields=("repo_name", "date"))
    counts = A.commits_per_repo(accepted, month_start(F.col("date")))
    activity = counts.join(_dominant(spark, root), "repo_name").select("repo_name", "lang", "date", "commits")
    # Stored, since the main period must be known before rows outside it can go.
    schema = "repo_name string, lang string, date date, commits bigint"
    return C.language_lifetime(write_and_read(activity, fresh_dir(spark, "monthly_activity"), schema))


def developer_language_moves(spark: SparkSession, root: str) -> DataFrame:
    """How many developers keep their main language from one year to the next, and where others move."""
    commits = I.authored_commits(src.commit_lines(spark, root))
    return C.developer_language_moves(commits, _dominant(spark, root))


def repository_families(spark: SparkSession, root: str) -> DataFrame:
    """Repositories that share commits, such as forks and mirrors, grouped into families."""
    commits = I.commit_repositories(src.commit_lines(spark, root)).select("repo_name", F.array_distinct("names").alias("names"))
    pairs = commits.distinct()
    schema = "repo_name string, names array<string>"
    return C.repository_families(write_and_read(pairs, fresh_dir(spark, "listed_repositories"), schema))


def infer_repo_languages(spark: SparkSession, root: str) -> DataFrame:
    """The known and the likely language of each repository in the file listing."""
    return infer_languages(src.file_listing(spark, root), _dominant(spark, root))
