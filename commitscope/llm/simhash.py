"""Near copies by SimHash: documents whose 64-bit fingerprints differ in at most two bits.

A fingerprint bit is set when it is set in more than half of the hashes of the
text's word shingles, repeats included.  To find close fingerprints without
comparing all, the 64 bits are cut into five blocks: two that differ in at most two
bits agree in at least three blocks, so they meet under one of ten keys that blank
out two blocks each.  Pairs that meet are checked by their Hamming distance.

Equal fingerprints are compared once.  A key that more than ``PAIRED`` different
fingerprints share is not paired off: there, each fingerprint is listed under itself
and its 64 one-bit neighbours.  Two fingerprints share such an entry exactly when
they differ in at most two bits, so this finds the same groups with 65 rows each.

Null and empty texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from commitscope.llm.storage import stored
from commitscope.operators.components import components

SHINGLE = 3
MAX_DISTANCE = 2
PAIRED = 64
SEED = 42
BLOCKS = ((0, 13), (13, 26), (26, 39), (39, 52), (52, 64))


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _mask(blocks) -> int:
    """The bits outside ``blocks``, as a signed 64-bit value."""
    blank = sum((1 << high) - (1 << low) for low, high in blocks)
    return _signed(~blank & (2**64 - 1))


MASKS = [_mask(pair) for pair in combinations(BLOCKS, MAX_DISTANCE)]


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit SimHash; ASCII letters are lower-cased, words end at ASCII white space."""
    data = b" ".join((text or "").encode().lower().split())
    if not data:
        return 0
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(data)]
    ends = ends[shingle - 1 :] or ends[-1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), 50_000):
        part = [digest(data[s:e], SEED) for s, e in zip(starts[at:], ends[at : at + 50_000])]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(ends)).view(">i8")[0])


def add_fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = SHINGLE, name: str = "fingerprint") -> DataFrame:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    return docs.withColumn(name, of(F.col(text_col)))


def close_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct ``fingerprint`` values within two bits."""
    own = F.col("fingerprint")
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), own.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(MASKS))))
    blocks = prints.select("fingerprint", keys.alias("key"))
    sizes = blocks.groupBy("key").count().where("count > 1")
    shared = stored(blocks.join(sizes, "key").select("key", "fingerprint", "count"), "shared-blocks")
    few = shared.where(F.col("count") <= PAIRED)
    pairs = (
        few.select("key", F.col("fingerprint").alias("a"))
        .join(few.select("key", F.col("fingerprint").alias("b")), "key")
        .where("a > b and bit_count(a ^ b) <= " + str(MAX_DISTANCE))
        .select("a", "b")
    )
    near = F.explode(F.array(own, *(own.bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64))))
    many = shared.where(F.col("count") > PAIRED).select("fingerprint").distinct().select("fingerprint", near.alias("near"))
    least = many.groupBy("near").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = many.join(least, "near").select(F.col("fingerprint").alias("a"), "b")
    return pairs.union(stars)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row; the component is its smallest id.

    Null ids are passed over for the component id, which is null where a group has no other.
    """
    rows = stored(add_fingerprint(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", shingle).drop("text"), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    roots = components(close_links(prints)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    The id names a document: rows that share an id stay or go together.  Rows without
    an id stay only where no row of their group has one.
    """
    marked = near_copies(docs, id_col, text_col, shingle)
    dropped = marked.groupBy("id").agg(F.expr("bool_and(not id <=> component_id)").alias("gone"))
    dropped = dropped.where("gone").select(F.col("id").alias("gone_id"))
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(dropped, F.col(f"doc.`{id_col}`").eqNullSafe(F.col("gone_id")), "left_anti").select("doc.*")


def near_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return near_copies(docs).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
