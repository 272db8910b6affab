"""Readers for the input tables of a dataset folder.

A dataset folder holds one Parquet table per input, named ``<table>.parquet``:
the raw commit export as lines (``commit_lines``), the language export
(``repo_languages``), the file listing (``file_listing``), pair text written by
earlier runs (``epoch_lines``, ``day_lines``) and the stored tables ``langs``,
``last_commit`` and ``row_edits``.  Each reader selects only the columns the
jobs use, so the Parquet scan prunes everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COMMIT_LINES = ("shard", "line_no", "value")
REPO_LANGUAGES = ("repo_name", "language")
FILE_LISTING = ("repo_name", "ref", "path", "mode", "id")
PAIR_LINES = ("path", "value")
LANGS = ("id", "repo_name", "lang", "bytes")
LAST_COMMIT = ("id", "repo_name", "date")
ROW_EDITS = ("seq", "op", "id", "repo_name", "date")


# Declared schemas of the input tables: reading with them skips schema
# inference over the files' footers.
SCHEMAS = {
    "commit_lines": "shard string, line_no bigint, value string",
    "repo_languages": "repo_name string, language array<struct<name: string, bytes: string>>",
    "file_listing": "repo_name string, ref string, path string, mode bigint, id string",
    "epoch_lines": "path string, value string",
    "day_lines": "path string, value string",
    "langs": "id bigint, repo_name string, lang string, bytes bigint",
    "last_commit": "id bigint, repo_name string, date date",
    "row_edits": "seq bigint, op string, id bigint, repo_name string, date date",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


SPREAD_SETTING = "spark.commitscope.inputPartitions"


def spread(lines: DataFrame) -> DataFrame:
    """Deal raw lines to as many partitions as ``SPREAD_SETTING`` says; unset, leave them as read.

    Parsing runs where the lines are read, so an input of a few unsplittable files
    parses in a few tasks.  Setting this shuffles the whole lines first.
    """
    partitions = int(lines.sparkSession.conf.get(SPREAD_SETTING, "0"))
    return lines.repartition(partitions) if partitions else lines


def commit_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw commit lines, dealt out anew only where ``SPREAD_SETTING`` asks for it."""
    return spread(read_table(spark, root, "commit_lines", COMMIT_LINES))


def repo_languages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "repo_languages", REPO_LANGUAGES)


def file_listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_listing", FILE_LISTING)


def epoch_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "epoch_lines", PAIR_LINES)


def day_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "day_lines", PAIR_LINES)


def langs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "langs", LANGS)


def last_commit(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "last_commit", LAST_COMMIT)


def row_edits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "row_edits", ROW_EDITS)


TABLES = (
    "commit_lines", "repo_languages", "file_listing", "epoch_lines", "day_lines",
    "langs", "last_commit", "row_edits",
)


def register_views(spark: SparkSession, root: str, names=TABLES) -> None:
    """Register each input table of ``root`` as a temporary view for ``spark.sql``."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
