"""Parameterised lookups over the stored ``langs`` and ``last_commit`` tables.

Each returns all columns of the matching rows, unordered, and no rows when
nothing matches.  The equality filters reach the Parquet (or JDBC) scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.functions.pairs import decode_slug


def list_repo_languages(langs: DataFrame) -> DataFrame:
    """Every ``langs`` row (not the distinct languages)."""
    return langs


def repos_by_language(langs: DataFrame, lang: str) -> DataFrame:
    """``langs`` rows of one exact language name."""
    return langs.where(F.col("lang") == F.lit(lang))


def language_of_repo(langs: DataFrame, slug: str) -> DataFrame:
    """``langs`` rows of a repository given as a slug (first ``--`` means ``/``)."""
    return langs.where(F.col("repo_name") == F.lit(decode_slug(slug)))


def repos_by_last_commit_day(last_commit: DataFrame, day: dt.date | str) -> DataFrame:
    """``last_commit`` rows whose day equals ``day``; null days never match."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return last_commit.where(F.col("date") == F.lit(day))


def last_commit_by_name(last_commit: DataFrame, name: str) -> DataFrame:
    """``last_commit`` rows of an exact repository name (no decoding)."""
    return last_commit.where(F.col("repo_name") == F.lit(name))


def last_commit_by_slug(last_commit: DataFrame, slug: str) -> DataFrame:
    """``last_commit`` rows of a repository given as a slug."""
    return last_commit_by_name(last_commit, decode_slug(slug))


def commit_by_id(last_commit: DataFrame, row_id: int) -> DataFrame:
    """The ``last_commit`` row with surrogate id ``row_id`` (at most one)."""
    return last_commit.where(F.col("id") == F.lit(row_id).cast("bigint"))
