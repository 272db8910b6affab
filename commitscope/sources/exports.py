"""Readers for raw JSON-lines exports, with declared schemas (no inference).

Byte counts in the language export are read as text, which accepts both quoted
and bare numbers; they are turned into integers by the language functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitscope import schemas

def read_language_export(spark: SparkSession, paths) -> DataFrame:
    """``repo_name, language`` records from JSON-lines files."""
    return spark.read.schema(schemas.REPO_LANGUAGES).json(paths)


def read_file_listing_export(spark: SparkSession, paths) -> DataFrame:
    """``repo_name, ref, path, mode, id`` rows from JSON-lines files."""
    return spark.read.schema(schemas.FILE_LISTING).json(paths)


def read_pair_text(spark: SparkSession, paths) -> DataFrame:
    """Pair text files (``(repo,value)`` lines) as ``path, value``."""
    from pyspark.sql import functions as F

    return spark.read.text(paths).select(F.input_file_name().alias("path"), "value")
