"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

INPUT_TABLES = (
    "commit_lines", "repo_languages", "file_listing", "epoch_lines", "day_lines",
    "langs", "last_commit", "row_edits",
)


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def canonical(rows):
    """Rows as sorted tuples, floats rounded to 9 places: an order-insensitive form."""
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=repr)


def duckdb_over(folder: str):
    """A DuckDB connection with one view per input table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def lines_frame(spark, values, shard="commits/000000000000.json"):
    """A commit_lines-shaped DataFrame from raw line texts."""
    rows = [(shard, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "shard string, line_no bigint, value string")
