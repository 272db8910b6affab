"""Bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

PARTS = 2**31


def even_sample(rows: DataFrame, label: str, most: int, *key: str | Column) -> DataFrame:
    """About ``most`` rows of each ``label`` at most, chosen evenly by a hash of ``key``.

    Every task keeps its own rows, so none are gathered to be chosen from.  ``rows`` is read
    twice and should be stored.
    """
    sizes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows_of_label"))
    bound = F.lit(float(most)) / F.col("rows_of_label") * PARTS
    chosen = F.pmod(F.xxhash64(*key), F.lit(PARTS)) < bound
    return rows.join(F.broadcast(sizes), label).where(chosen).drop("rows_of_label")
