"""Connected components of a graph given as links, by alternating star steps.

Each step links every node's neighbours to the smallest node it knows.  No node's
neighbours are gathered in one place, so a node with very many links is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from commitscope.session import fresh_dir
from commitscope.sinks.files import write_and_read


def _stored(links: DataFrame) -> DataFrame:
    return write_and_read(links, fresh_dir(links.sparkSession, "links"), links.schema)


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour (or itself)."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` of orderable nodes -> ``(node, root)``, root the smallest node reachable.

    Roots themselves and unlinked nodes have no row.  Links of a node to itself and
    repeated links are allowed.
    """
    links = _stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        links = _stored(_small_star(_large_star(links)))
