"""File listings joined to stored languages, and the file-id table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listed_files(listing: DataFrame) -> DataFrame:
    """Listing rows with a blob id: ``fileid, repo_name, path``."""
    return listing.where(F.col("id").isNotNull()).select(
        F.col("id").alias("fileid"), "repo_name", "path"
    )


def files_with_language(listing: DataFrame, langs: DataFrame) -> DataFrame:
    """``fileid, repo_name, path, lang, bytes``: left join on the exact repository name.

    A file of an unknown repository keeps null ``lang`` and ``bytes``; a
    repository stored twice in ``langs`` lists each of its files twice.
    """
    return listed_files(listing).join(
        langs.select("repo_name", "lang", "bytes"), "repo_name", "left"
    ).select("fileid", "repo_name", "path", "lang", "bytes")


def files_per_language(listing: DataFrame, langs: DataFrame) -> DataFrame:
    """``lang, files, repos`` per stored language, null language for unknown repositories.

    Files are counted per repository before the join, so a repository with many
    files joins as one row.
    """
    per_repo = listed_files(listing).groupBy("repo_name").agg(F.count(F.lit(1)).alias("n"))
    joined = per_repo.join(langs.select("repo_name", "lang"), "repo_name", "left")
    return joined.groupBy("lang").agg(
        F.sum("n").alias("files"), F.count_distinct("repo_name").alias("repos")
    )


def file_id_rows(listing: DataFrame) -> DataFrame:
    """``repo_name, fileid`` for every listing row with an id (repeats kept)."""
    return listing.where(F.col("id").isNotNull()).select("repo_name", F.col("id").alias("fileid"))
