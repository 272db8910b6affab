"""Exact de-duplication: only texts that may have a copy are shuffled.

The first pass sets two bits per text digest in a Bloom filter and keeps the bits
that more than one row sets.  In the second pass a row with either of its bits
unset has no copy and passes straight through; the others are grouped by digest.

Texts are equal when they are identical after each run of ASCII white space has
become one space.  A null text counts as empty.  Of equal texts the row with the
smallest id stays; a null id counts as the largest, and of rows with equal ids
one stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from commitscope.llm.storage import stored

BITS_PER_ROW = 32
#: The filter is broadcast as bitmaps, so this bounds a broadcast to 64 MiB.  A
#: fuller filter lets more rows without copies into the shuffle; results stay exact.
MAX_FILTER_BITS = 2**29


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with white space normalised, in lower-case hex."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def _probes(digest: Column, bits: int) -> list[Column]:
    """The two filter positions of a digest, counted from 1."""
    return [F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(bits)) + 1 for seed in (1, 2)]


def repeated_bits(digests: DataFrame, bits: int) -> DataFrame:
    """Filter positions set by more than one row, as bitmaps ``(bucket, bitmap)``."""
    bit = F.explode(F.array(*_probes(F.col("digest"), bits))).alias("bit")
    repeated = digests.select(bit).groupBy("bit").count().where("count > 1")
    return repeated.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")
    )


def is_set(bitmap: Column, position: Column) -> Column:
    """Whether the bit is set; a missing bitmap has none."""
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) != 0, F.lit(False))


def flag_possible_copies(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """Add ``maybe`` to ``rows``: false only where no other row has the same ``digest``."""
    bits = min(MAX_FILTER_BITS, BITS_PER_ROW * max(1024, digests.count()))
    bitmaps = F.broadcast(repeated_bits(digests, bits))
    probes = _probes(F.col("digest"), bits)
    for i, probe in enumerate(probes):
        side = bitmaps.select(F.col("bucket").alias(f"bucket{i}"), F.col("bitmap").alias(f"bitmap{i}"))
        rows = rows.join(side, F.bitmap_bucket_number(probe) == F.col(f"bucket{i}"), "left")
    hits = [is_set(F.col(f"bitmap{i}"), F.bitmap_bit_position(probe)) for i, probe in enumerate(probes)]
    return rows.withColumn("maybe", reduce(Column.__and__, hits)).drop("bucket0", "bitmap0", "bucket1", "bitmap1")


def _order(doc_id: Column) -> list[Column]:
    return [doc_id.isNull().alias("unknown"), doc_id.alias("id")]


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id, keep_id, group_size, kept, digest``; an empty table gives none."""
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            text_digest(F.col(text_col)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    flagged = flag_possible_copies(rows, rows.select("digest"))
    single = flagged.where(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest"
    )
    maybe = flagged.where("maybe")
    groups = maybe.groupBy("digest").agg(
        F.min(F.struct(*_order(F.col("id")), "row")).alias("first"), F.count("*").alias("group_size")
    )
    groups = stored(groups, "text-groups")  # the join then has its own exchanges, whose large partitions Spark splits
    copies = maybe.join(groups, "digest").select(
        "id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "digest"
    )
    return single.unionByName(copies)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text; whole rows of possible copies meet by digest.

    Each task sends at most one row for a text, so a text that fills a third of the
    table costs as many rows as there are tasks.
    """
    digest = text_digest(F.col(text_col)).alias("digest")
    rows = docs.select(F.struct("*").alias("doc"), digest)
    flagged = flag_possible_copies(rows, docs.select(digest))
    first = F.min_by("doc", F.struct(*_order(F.col(f"doc.`{id_col}`")))).alias("doc")
    kept = flagged.where("maybe").groupBy("digest").agg(first).select("doc.*")
    return flagged.where(~F.col("maybe")).select("doc.*").unionByName(kept)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat the text of another, and which of them stay."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return mark_copies(docs).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
