"""Passages of evaluation sets found in training documents, and taken out of them.

The items of the evaluation set are cut into windows of ten words (an item of fewer
words is one window), which form a hash set that every task holds.  Documents are
scanned window by window; a hit is verified by comparing the words themselves, since
the set holds their text.  Words are runs of ASCII letters and digits and of all
characters beyond ASCII, with A-Z lower-cased.  Null texts have no words.

The set is broadcast in portions of at most ``PORTION_BYTES`` of item text.  A larger
evaluation set is scanned for in several passes, whose hits add up.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from commitscope.llm.storage import stored

WINDOW = 10
PORTION_BYTES = 16_000_000
#: Bytes outside words become spaces, A-Z lower case; bytes of characters beyond ASCII stay.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
HITS = "words long, spans array<struct<first: int, last: int>>, items array<string>"


def item_windows(items, window: int = WINDOW) -> dict[int, dict[bytes, list[str]]]:
    """``(item, text)`` pairs -> for each window length, the windows' words and their items."""
    windows: dict = defaultdict(lambda: defaultdict(list))
    for item, text in items:
        words = (text or "").encode().translate(WORD_BYTES).split()
        size = min(window, len(words))
        for gram in {b" ".join(words[i : i + size]) for i in range(len(words) - size + 1) if size}:
            windows[size][gram].append(str(item))
    return {size: dict(grams) for size, grams in windows.items()}


def scan(text: str | None, windows: dict[int, dict[bytes, list[str]]]) -> tuple[int, list, list[str]]:
    """Number of words, merged spans of hit words (first and last), items whose windows occur."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    line, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(end + 1 for end in ends[:-1])]
    found, items = [], set()
    for size, grams in windows.items():
        for i, (start, end) in enumerate(zip(starts, ends[size - 1 :])):
            if line[start:end] in grams:
                found.append((i, i + size - 1))
                items.update(grams[line[start:end]])
    spans: list = []
    for first, last in sorted(found):
        if spans and first <= spans[-1][1] + 1:
            spans[-1] = (spans[-1][0], max(last, spans[-1][1]))
        else:
            spans.append((first, last))
    return len(words), spans, sorted(items)


def _scanned(docs: DataFrame, text: Column, items: list, window: int) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(item_windows(items, window))

    @F.pandas_udf(HITS)
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = [scan(t, shared.value) for t in texts]
        return pd.DataFrame(rows, columns=["words", "spans", "items"])

    return of(text)


def add_hits(docs: DataFrame, benchmark: DataFrame, text: Column, name: str = "hits", window: int = WINDOW) -> DataFrame:
    """Add ``name``: words, spans of hit words and items found.  ``benchmark`` has item_id, text."""
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = 1 + size // PORTION_BYTES
    for k in range(portions):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(portions)) == k)
        hits = _scanned(docs, text, [tuple(row) for row in part.toLocalIterator()], window)
        if k:
            docs = stored(docs, "evaluation-hits")
            new, old = F.col("new_hits"), F.col(name)
            both = [F.concat(old[part], new[part]).alias(part) for part in ("spans", "items")]
            docs = docs.withColumn("new_hits", hits).withColumn(name, F.struct(new["words"].alias("words"), *both)).drop("new_hits")
        else:
            docs = docs.withColumn(name, hits)
    return docs


def hit_words(hits: Column) -> Column:
    """Number of different words inside the spans."""
    words = F.flatten(F.transform(hits["spans"], lambda s: F.sequence(s["first"], s["last"])))
    return F.size(F.array_distinct(words)).cast("long")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a window of the evaluation set."""
    rows = add_hits(docs.select(F.struct("*").alias("doc")), benchmark, F.col(f"doc.`{text_col}`"), window=window)
    return rows.where(F.size("hits.spans") == 0).select("doc.*")


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with the hit passages cut out of their texts; other columns stay as they are."""

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut(t, [(s["first"], s["last"]) for s in found]) for t, found in zip(texts, spans)], dtype=object)

    rows = add_hits(docs.select(F.struct("*").alias("doc")), benchmark, F.col(f"doc.`{text_col}`"), window=window)
    text = F.col(f"doc.`{text_col}`")
    clean = F.when(F.size("hits.spans") == 0, text).otherwise(without(text, F.col("hits.spans")))
    return rows.select(*(clean.alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns))


def cut(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` without the words of ``spans`` and what stands between them."""
    if not spans:
        return text
    data = text.encode()
    words, kept, at = [m.span() for m in WORD.finditer(data)], [], 0
    for first, last in sorted(spans):
        kept.append(data[at : max(at, words[first][0])])
        at = max(at, words[last][1])
    return b"".join([*kept, data[at:]]).decode()


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in the evaluation set, and in which items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rows = add_hits(docs, spark.read.parquet(f"{root}/benchmark.parquet"), F.col("text"))
    items = F.array_sort(F.array_distinct("hits.items"))
    return rows.select("doc_id", "hits", hit_words(F.col("hits")).alias("n_hit")).select(
        "doc_id",
        F.col("hits.words").alias("n_words"),
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
