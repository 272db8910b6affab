"""Reading a whole database table over JDBC in parallel ranges of a numeric key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple:
    """Smallest and largest ``key`` of ``table`` (one row, computed by the database)."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    values = {name.lower(): value for name, value in row.asDict().items()}
    return values["lo"], values["hi"]


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str = "id",
    partitions: int = 16,
    properties: dict | None = None,
) -> DataFrame:
    """The whole ``table``, read by ``partitions`` parallel range queries on ``key``.

    Spark's range partitioning puts rows below the first bound and null keys in
    the first range and rows above the last bound in the last, so no row is
    lost or read twice at range borders.
    """
    properties = dict(properties or {})
    low, high = key_bounds(spark, url, table, key, properties)
    if low is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=int(low),
        upperBound=int(high) + 1,
        numPartitions=max(1, partitions),
        properties=properties,
    )
