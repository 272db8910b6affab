"""Shards of equal size, by sampled splitters.

Keys are sampled with a chance in proportion to their rows' sizes.  Equal steps through
the sample give splitters that cut the key range into ranges of about equal bytes,
several for each shard.  A row larger than such a range gets one of its own.  The ranges
are then measured; one that turns out overfull is cut again by a sample of its own, until
none is.  Last, the ranges are dealt to the shards, largest first, each to the emptiest
shard.

Rows are ordered by key and, where keys repeat or are null, by their place in the table,
so a key of very many rows is cut like any other range.  Everything is planned as
DataFrame operations; only splitters and range sizes, whose numbers are bounded, reach
the driver.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from commitscope.llm.storage import stored

SHARDS = 24
RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 20
OVERFULL = 2.0
#: A range of more rows is overfull too, so that numbering its rows fits one task.
RANGE_ROWS = 2_000_000
ROW_BYTES = 8


def _position(splitters: list, key: Column) -> Column:
    """Number of splitters at or below ``key``, by binary search."""
    steps = [1 << i for i in reversed(range(len(splitters).bit_length()))]
    rows = json.dumps([{"key": k, "row": r} for k, r in splitters])
    values = F.from_json(F.lit(rows), "array<struct<key: long, row: long>>")
    reaches = lambda at: (at <= len(splitters)) & (F.get(values, at - 1) <= key)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda low, step: F.when(reaches(low + step), low + step).otherwise(low))


def _splitters(rows: DataFrame, sizes: dict[int, tuple[int, int]], full: dict[int, int]) -> list[tuple]:
    """Keys that cut each range of ``full`` into about so many parts of equal bytes.

    A row is drawn with a chance in proportion to its size, ``SAMPLES_PER_RANGE`` for each part.
    """
    steps = [(k, parts, sizes[k][0] / (parts * SAMPLES_PER_RANGE)) for k, parts in full.items()]
    plan = F.broadcast(rows.sparkSession.createDataFrame(steps, "range int, parts int, step double"))
    drawn = rows.join(plan, "range").where(F.rand(7) * F.col("step") < F.col("size"))
    drawn = drawn.select("range", "parts", "at", F.greatest("size", "step").alias("weight"))
    own = Window.partitionBy("range")
    passed = F.sum("weight").over(own.orderBy("at")) * F.col("parts") / F.sum("weight").over(own)
    marks = drawn.select("range", "at", F.floor(passed).alias("mark")).groupBy("range", "mark").agg(F.min("at").alias("at"))
    return [(row["at"]["key"], row["at"]["row"]) for row in marks.where("mark > 0").collect()]


def _around_large(rows: DataFrame, ranges: int) -> set[tuple]:
    """Splitters at and right after each row larger than an even range; there are fewer such rows than ranges."""
    even = (rows.agg(F.sum("size")).first()[0] or 0) / ranges
    large = rows.where(F.col("size") > even).select("at.key", "at.row").collect()
    return {(row.key, row.row + after) for row in large for after in (0, 1)}


def _ranged(rows: DataFrame, ranges: int) -> tuple[DataFrame, dict[int, tuple[int, int]]]:
    """``rows``, all in range 0 at first, cut into ranges; and the bytes and rows of each."""
    splitters: set[tuple] = set()
    new = _around_large(rows, ranges)
    while True:
        measured = rows.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
        sizes = {row["range"]: (row["bytes"], row["n"]) for row in measured}
        most = OVERFULL * sum(size for size, _ in sizes.values()) / ranges
        full = {
            k: max(2, round(2 * size / most), 2 * n // RANGE_ROWS)
            for k, (size, n) in sizes.items() if n > 1 and (size > most or n > RANGE_ROWS)
        }
        if full:
            new |= set(_splitters(rows, sizes, full)) - splitters
        if not new:
            return rows, sizes
        splitters |= new
        new = set()
        # Null keys come first, as they do in Spark's order.
        ordered = sorted(splitters, key=lambda at: (at[0] is not None, at[0] or 0, at[1]))
        rows = stored(rows.withColumn("range", _position(ordered, F.col("at"))), "ranges")


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, size, text_crc32, shard, slot`` of every row; slots are gapless from 0 in each shard.

    The size is the text's UTF-8 bytes plus ``ROW_BYTES``; a null text has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.struct(F.col(id_col).cast("long").alias("key"), F.monotonically_increasing_id().alias("row")).alias("at"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit(0).alias("range"),
    )
    placed, sizes = _ranged(stored(rows, "shard-rows"), shards * RANGES_PER_SHARD)
    emptiest, next_slot, dealt = [(0, shard) for shard in range(shards)], [0] * shards, []
    for number, (size, n) in sorted(sizes.items(), key=lambda x: (-x[1][0], x[0])):
        filled, shard = heapq.heappop(emptiest)
        dealt.append((number, shard, next_slot[shard]))
        next_slot[shard] += n
        heapq.heappush(emptiest, (filled + size, shard))
    plan = docs.sparkSession.createDataFrame(dealt, "range int, shard int, first long")
    slot = F.col("first") + F.row_number().over(Window.partitionBy("range").orderBy("at")) - 1
    return placed.join(F.broadcast(plan), "range").select(F.col("at.key").alias("id"), "size", "text_crc32", "shard", slot.alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to 24 shards of near equal bytes."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
