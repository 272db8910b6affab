"""Appending a DataFrame to a database table over JDBC in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_table(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 10000,
    column_types: str | None = None,
    properties: dict | None = None,
) -> None:
    """Append every row of ``df`` to ``table``, ``batch_size`` rows per insert batch.

    Each task writes its partition over its own connection; a database error
    fails the task and therefore the job.  ``column_types`` sets the column
    types used if Spark creates the table.
    """
    writer = df.write.mode("append").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))
