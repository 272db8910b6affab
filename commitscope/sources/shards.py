"""Reading sharded commit exports as one data set.

Shards are named ``commits/NNNNNNNNNNNN.json`` with a 12-digit number.  A range
of shards is one scan with a filter on the shard number, never a chain of
unions; when the lines live in a Parquet table the filter reaches the scan.
Raw JSON-lines shard files are read with one multi-path text scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_NUMBER_REGEX = r"([0-9]{12})\.json$"


def shard_number(shard: Column) -> Column:
    """The 12-digit number inside a shard name, as a long."""
    return F.regexp_extract(shard, SHARD_NUMBER_REGEX, 1).try_cast("bigint")


def shard_range(lines: DataFrame, first: int, last: int) -> DataFrame:
    """Lines of the shards numbered ``first`` to ``last`` inclusive, unchanged.

    Because shard names are zero-padded to 12 digits, the range is also a range
    of names, which Parquet row-group statistics can prune.
    """
    low = f"commits/{first:012d}.json"
    high = f"commits/{last:012d}.json"
    number = shard_number(F.col("shard"))
    return lines.where(
        (F.col("shard") >= low) & (F.col("shard") <= high) & number.between(first, last)
    )


def shard_file_name(number: int) -> str:
    return f"{number:012d}.json"


PLACE = ("shard", "block", "row")


def read_shard_files(spark: SparkSession, folder: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Lines of the raw JSON shard files in ``folder``, as ``shard, block, row, value``.

    One text scan over all files, or over those numbered ``first`` to ``last``.  A shard is
    named after its folder and file.  ``block`` is where the part of the file that a task
    read starts, and ``row`` grows along it; :func:`number_lines` makes line numbers of them.
    """
    folder = folder.rstrip("/")
    paths = folder if first is None else [f"{folder}/{shard_file_name(n)}" for n in range(first, last + 1)]
    return spark.read.text(paths).select(
        F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1).alias("shard"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    )


def number_lines(rows: DataFrame) -> DataFrame:
    """``PLACE`` replaced by ``shard, line_no``: lines counted from 1 within their file.

    ``rows`` must hold every line read, and be stored, so that places stay what they are.
    """
    blocks = rows.groupBy("shard", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("shard", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    line_no = (F.col("row") + F.col("shift")).alias("line_no")
    return rows.join(starts, ["shard", "block"]).select("shard", line_no, *(c for c in rows.columns if c not in PLACE))
