"""Phrases whose words occur together more often than their parts would suggest.

Texts are cut into pieces at punctuation and line ends, and pieces into words.  A phrase is a
run of words within a piece.  Counting every phrase of a corpus would move more data than the
corpus holds, so shards are mined first.  Each shard reports the phrases it holds often
enough, by hash, where "often enough" is the wanted support lowered to the shard's share of
its language.  What all reports together can't bring up to the support is no candidate.
Longer phrases are mined after their parts, and only from candidates.  Then the candidates,
and only they, are counted exactly by their text over all documents.

Tasks know the candidates by a bit map of limited size.  A phrase let through by mistake is
counted and found too rare; beyond some 50 million candidates there are more of these, and
the support should grow with the corpus.

Missing texts count as empty, and a missing language is one of its own, ``und``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from commitscope.llm.storage import stored

NO_LANGUAGE = "und"
ENDS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
#: Bytes of text that are worked on at once.
BLOCK = 2**20
#: Phrases that a shard gathers before it reports.
SHARD = 4_000_000
#: Part of the support that may stay unreported over all shards.
LOWERED = 0.25
#: Rows handed to Spark at once.
BATCH = 100_000
LEAST_BITS, MOST_BITS = 20, 29
SLICE = 2**15

BASE = 0x9E3779B97F4A7C15
LETTERS = np.arange(1, 257, dtype=np.uint64)
LETTERS[65:91] += 32  # A-Z as a-z
LETTERS[list(ENDS + BLANKS)] = 0
IS_END = np.isin(np.arange(256), list(ENDS))
END = re.compile(b"[" + re.escape(ENDS) + b"]")


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in (BASE, pow(BASE, -1, 2**64)))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of a block of text, with hashes of its phrases."""

    def __init__(self, data: bytes, lang: str):
        text = np.frombuffer(data, np.uint8)
        letters = LETTERS[text]
        edges = np.flatnonzero(np.diff(letters > 0, prepend=False, append=False))
        self.data, self.starts, self.ends = data, edges[::2], edges[1::2]
        self.piece = np.cumsum(IS_END[text], dtype=np.int32)[self.starts]
        powers, inverse = _powers(2 * max(BLOCK, 1 << len(data).bit_length()))
        sums = np.add.reduceat(letters * powers[: len(text)], self.starts) if len(self.starts) else np.empty(0, np.uint64)
        seed = np.uint64(crc32(lang.encode("utf-8", "replace")) << 32)
        self.hashes = {1: _mixed(sums * inverse[self.starts] ^ seed)}

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the first words of all phrases of ``length`` words, and a hash for every place."""
        for size in range(2, length + 1):
            if size not in self.hashes:
                shorter = self.hashes[size - 1]
                self.hashes[size] = _mixed(shorter[:-1] * np.uint64(BASE) + self.hashes[1][size - 1 :][: max(0, len(shorter) - 1)])
        hashes, last = self.hashes[length], len(self.piece) - length + 1
        return np.flatnonzero(self.piece[: max(0, last)] == self.piece[length - 1 :]), hashes

    def text(self, at: int, length: int) -> str:
        words = self.data[self.starts[at] : self.ends[at + length - 1]].lower().split()
        return b" ".join(words).decode("utf-8", "replace")


def known(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are set in a bit map."""
    at = hashes >> np.uint64(64 - (len(bits) * 8).bit_length() + 1)
    return bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, int, int, bytes]]:
    """``lang, total, size`` and the joined texts of about ``BLOCK`` bytes of one language.

    A longer text is cut where a piece ends.
    """
    waiting, sizes, totals = defaultdict(list), defaultdict(int), {}

    def joined(lang):
        return lang, totals[lang], sizes.pop(lang), b"\n".join(waiting.pop(lang))

    for batch in batches:
        for lang, total, text in zip(batch["lang"], batch["total"], batch["text"]):
            data, start, totals[lang] = text.encode("utf-8", "replace"), 0, total
            while len(data) - start > BLOCK and (end := END.search(data, start + BLOCK)):
                yield lang, total, end.end() - start, data[start : end.end()]
                start = end.end()
            waiting[lang].append(data[start:])
            sizes[lang] += len(data) - start
            if sizes[lang] >= BLOCK:
                yield joined(lang)
            elif len(waiting) > 1 and sum(sizes.values()) >= 4 * BLOCK:
                yield joined(max(sizes, key=sizes.get))
    for lang in list(waiting):
        yield joined(lang)


def _mined(docs: DataFrame, lengths: tuple[int, ...], support: int, bits) -> DataFrame:
    """``hash, n``: what the shards report of phrases of these lengths whose parts are candidates."""

    def report(gathered: list[np.ndarray], share: float) -> Iterator[pd.DataFrame]:
        hashes = np.concatenate(gathered)
        gathered.clear()
        hashes, n = np.unique(hashes, return_counts=True)
        often = n > int(support * LOWERED * share)
        hashes, n = hashes[often].view(np.int64), n[often]
        for at in range(0, len(n), BATCH):
            yield pd.DataFrame({"hash": hashes[at : at + BATCH], "n": n[at : at + BATCH]})

    def mine(batches):
        shards, shares = defaultdict(list), defaultdict(float)
        for lang, total, size, data in _blocks(batches):
            words = Words(data, lang)
            for length in lengths:
                at, hashes = words.phrases(length)
                if bits is not None:
                    parts = known(bits.value, words.phrases(length - 1)[1])
                    at = at[parts[at] & parts[at + 1]]
                shards[lang].append(hashes[at])
            shares[lang] += size / max(total, 1)
            if sum(map(len, shards[lang])) >= SHARD or len(shards) > 1 and sum(len(part) for shard in shards.values() for part in shard) >= 2 * SHARD:
                yield from report(shards.pop(lang), shares.pop(lang))
        for lang in list(shards):
            yield from report(shards.pop(lang), shares.pop(lang))

    return docs.mapInPandas(mine, "hash bigint, n bigint")


def _bit_map(hashes: DataFrame, size: int) -> np.ndarray:
    """A bit map of ``2**size`` bits with the leading bits of each ``hash`` set.  Its parts are packed by tasks."""
    bit = F.shiftrightunsigned("hash", 64 - size)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        part = np.zeros(SLICE, np.uint8)
        part[rows["bit"].to_numpy() % SLICE] = 1
        return pd.DataFrame({"part": [rows["bit"].iat[0] // SLICE], "bits": [np.packbits(part, bitorder="little").tobytes()]})

    marked = hashes.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / SLICE)).applyInPandas(pack, "part bigint, bits binary")
    bits = np.zeros(2**size // 8, np.uint8)
    for row in marked.toLocalIterator():
        bits[row.part * SLICE // 8 :][: SLICE // 8] = np.frombuffer(row.bits, np.uint8)
    return bits


def count_phrases(docs: DataFrame, longest: int = 3, support: int = 10) -> DataFrame:
    """``lang, phrase, words, n``: all phrases of up to ``longest`` words that occur ``support`` times in a language.

    ``docs`` has ``lang, text``.  The row with an empty phrase counts all words of the language.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    totals = stored(docs.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("total")), "language-sizes")
    size = totals.agg(F.sum("total")).first()[0] or 0
    size = min(MOST_BITS, max(LEAST_BITS, (size // 4).bit_length()))
    docs, bits = docs.join(totals, "lang"), None
    for lengths in ((1, 2), *((length,) for length in range(3, longest + 1))):
        reported = _mined(docs, lengths, support, bits).groupBy("hash").agg(F.sum("n").alias("n"))
        found = _bit_map(reported.where(F.col("n") >= support - int(support * LOWERED)).select("hash"), size)
        bits = spark.sparkContext.broadcast(found if bits is None else found | bits.value)

    def count(batches):
        for lang, _, _, data in _blocks(batches):
            words, out, n = Words(data, lang), [], []
            for length in range(1, longest + 1):
                at, hashes = words.phrases(length)
                at = at[known(bits.value, hashes[at])]
                _, first, often = np.unique(hashes[at], return_index=True, return_counts=True)
                out += [(words.text(place, length), length) for place in at[first]]
                n.append(often)
            found = pd.DataFrame([*out, ("", 0)], columns=["phrase", "words"])
            yield found.assign(lang=lang, n=np.append(np.concatenate(n), len(words.starts)))

    counts = docs.mapInPandas(count, "phrase string, words int, lang string, n bigint")
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("words") == 0) | (F.col("n") >= support))


def _exact(n: str) -> Column:
    return F.col(n).cast("decimal(13,0)")


def collocations(counts: DataFrame, most: int = 2000, inside_percent: int = 50) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``most`` phrases that hold together best.

    ``counts`` comes from :func:`count_phrases` and should be stored.  A phrase that occurs
    ``a`` times is cut in two where the parts, occurring ``l`` and ``r`` times, explain it best;
    its score is a million times ``a * a / (l * r)``.  A phrase is left out when a longer one
    around it has at least ``inside_percent`` of its occurrences.
    """
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    joined = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")
    )
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cuts = cuts.withColumns({"top": F.lit(1000000).cast("decimal(8,0)") * (_exact("a") * _exact("a")), "under": _exact("l") * _exact("r")})
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("top div under").alias("score"), "k", "l", "r")).alias("cut"))
    sizes = F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    longer = phrases.where("words > 2").select("*", sizes).select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at"))
    around = longer.groupBy("lang", joined(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    free = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * inside_percent, F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    every = counts.where("words = 0").select("lang", "n")
    return ranked.join(every, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of ``documents`` that hold together best, by language."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("lang", "text")
    return collocations(stored(count_phrases(docs), "phrase-counts"))
