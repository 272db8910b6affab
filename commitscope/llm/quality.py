"""Documents judged by how well a language model of trusted text predicts them.

For each language an interpolated, modified Kneser-Ney model of ``ORDER`` characters is
trained on trusted documents, and one more on all trusted text.  Any character counts, and
one more symbol stands for a word that repeats the word before it.  The model is a set of
count tables that grow with the trusted text and stay distributed.

To judge documents, every task gets the probabilities of the most frequent n-grams, up to
``FREQUENT`` of them, and adds up what it finds there.  Only a text's other n-grams move:
tasks gather them in shards, whose different n-grams are joined with the count tables and
sent back with their probabilities.  So texts stay where they are, and no task holds more
of the model than the frequent n-grams and those of one shard.

A fifth of the trusted documents is held out of the counts.  Their scores set the limit of
their language: the median plus eight times the distance from there to the 90 % quantile.
What scores above it is rejected.

A document's score is its mean surprise per symbol (the logarithm of its perplexity),
taken together with ``PRIOR`` symbols of its language's typical surprise, so that a very
short text needs strong evidence.  Documents whose language is not given, or has too
little trusted text for a limit, are judged by all trusted text.  Documents without words,
or in a language without any trusted text, are kept: nothing speaks against them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import compress, decompress

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from commitscope.llm.exact_dedup import MAX_FILTER_BITS, is_set
from commitscope.llm.storage import stored

ORDER = 4
SYMBOL_BITS = 16
REPEAT_MARK = "\x01"
HELD_OUT = 5
PRIOR = 100
FENCE, LEAST_MARGIN = 8, 0.2
#: Stands for all trusted text, and for documents without a language.
ANY = ""
#: N-grams whose probabilities every task gets.
FREQUENT = 2**21
#: Other n-grams in a shard, and documents in it.
SHARD, SHARD_DOCS = 2**21, 2**16
#: Bits per trusted document in the filter that goes before their join.
FILTER_BITS = 16


def marked(text: str | None) -> str:
    """Words, each with a space before it, or a mark where a word repeats the last one."""
    words = (text or "").split()
    return "".join(REPEAT_MARK if word == last else " " + word for last, word in zip([None, *words], words))


def grams(text: str | None) -> np.ndarray:
    """The text's n-grams as 64-bit numbers, one for each symbol.

    Characters beyond the first 65,536 code points share 2,048 symbols that no text uses.
    """
    line = marked(text)
    if not line:
        return np.empty(0, np.int64)
    points = np.frombuffer((" " * (ORDER - 1) + line).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    points = np.where(points < 2**16, points, 0xD800 + points % 2048)
    out = points[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        out |= points[ORDER - 1 - back : len(points) - back] << np.uint64(SYMBOL_BITS * back)
    return out.view(np.int64)


def _ending(gram: Column, size: int) -> Column:
    """The last ``size`` symbols."""
    return gram if size == ORDER else gram.bitwiseAND(F.lit(2 ** (SYMBOL_BITS * size) - 1))


def _beginning(gram: Column) -> Column:
    """All symbols but the last."""
    return F.shiftrightunsigned(gram, SYMBOL_BITS)


class Model:
    """Per order the share that an n-gram has of its own, and the share that its context leaves to shorter ones."""

    def __init__(self, trusted: DataFrame):
        """``trusted``: ``lang, text``."""

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for lang, texts in batch.groupby("lang")["text"]:
                    found, n = np.unique(np.concatenate([grams(text) for text in texts]), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": found, "n": n})

        counts = trusted.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        self.own, self.left = {}, {}
        for order in range(ORDER, 0, -1):
            counts = stored(counts, f"counts-{order}")
            if order == ORDER:
                self.counts = counts
            off = counts.groupBy("lang").agg(*(F.greatest(F.lit(1), F.count_if(F.col("n") == k)).alias(f"n{k}") for k in range(1, 5)))
            y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
            amount = lambda k: F.greatest(F.lit(0.0), F.least(F.lit(float(k)), k - (k + 1) * y * F.col(f"n{k + 1}") / F.col(f"n{k}")))
            off = off.select("lang", *(amount(k).alias(f"off{k}") for k in (1, 2, 3)))
            discounted = counts.join(F.broadcast(off), "lang").withColumn(
                "off", F.when(F.col("n") == 1, F.col("off1")).when(F.col("n") == 2, F.col("off2")).otherwise(F.col("off3"))
            )
            context = _beginning(F.col("gram")).alias("context")
            sums = discounted.groupBy("lang", context).agg(F.sum("n").alias("total"), F.sum("off").alias("off"))
            self.left[order] = stored(sums.select("lang", "context", "total", (F.col("off") / F.col("total")).alias("left")), f"contexts-{order}")
            own = discounted.withColumn("context", context).join(self.left[order].select("lang", "context", "total"), ["lang", "context"])
            self.own[order] = stored(own.select("lang", "gram", ((F.col("n") - F.col("off")) / F.col("total")).alias("own")), f"shares-{order}")
            self.symbols = counts.groupBy("lang").agg((F.count("*") + 1).alias("symbols"))
            # Shorter n-grams count in how many different contexts they appear.
            counts = counts.groupBy("lang", _ending(F.col("gram"), order - 1).alias("gram")).agg(F.count("*").alias("n")) if order > 1 else counts

    def probability(self, wanted: DataFrame, order: int = ORDER) -> DataFrame:
        """``wanted(lang, gram, ...)`` with ``p``, the probability of the last symbol after the others.

        The different shorter endings are few, so they are worked out first.
        """
        if order == 0:
            return wanted.join(F.broadcast(self.symbols), "lang").withColumn("p", 1 / F.col("symbols")).drop("symbols")
        ending = _ending(F.col("gram"), order - 1) if order > 1 else F.lit(0).cast("long")
        shorter = self.probability(wanted.select("lang", ending.alias("gram")).distinct(), order - 1)
        shorter = stored(shorter.select("lang", F.col("gram").alias("ending"), F.col("p").alias("shorter")), f"endings-{order - 1}")
        rows = wanted.join(self.own[order], ["lang", "gram"], "left").withColumns({"ending": ending, "context": _beginning(F.col("gram"))})
        rows = rows.join(self.left[order].drop("total"), ["lang", "context"], "left").join(shorter, ["lang", "ending"])
        p = F.coalesce("own", F.lit(0.0)) + F.coalesce("left", F.lit(1.0)) * F.col("shorter")
        return rows.withColumn("p", p).drop("own", "left", "ending", "context", "shorter")

    def frequent(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Per language n-grams in order and the surprise of each: those counted most often, ``FREQUENT`` at most."""
        digits = F.length(F.bin("n"))
        total, least = 0, 65
        for size, n in sorted(self.counts.groupBy(digits).count().collect(), reverse=True):
            total += n
            if total > FREQUENT:
                break
            least = size
        found = self.probability(self.counts.where(digits >= least).select("lang", "gram")).select("lang", "gram", _surprise())
        return {
            lang: (rows["gram"].to_numpy(), rows["surprise"].to_numpy())
            for lang, rows in found.toArrow().to_pandas().sort_values("gram").groupby("lang")
        }


def _surprise() -> Column:
    return (-F.log("p")).cast("float").alias("surprise")


def _look_up(wanted: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted n-gram among the known ones, which are in order, and whether it is there."""
    if not len(known):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def _sums(rows: DataFrame, model: Model) -> DataFrame:
    """``id, lang, held_out, surprise, symbols`` for every row of ``id, lang, held_out, text``."""
    frequent = rows.sparkSession.sparkContext.broadcast(model.frequent())

    def shards(batches):
        """A language's documents with what their frequent n-grams add up to, and their other n-grams."""
        waiting, sizes, number = defaultdict(list), defaultdict(int), TaskContext.get().partitionId() << 32
        nothing = np.empty(0, np.int64), np.empty(0, np.float32)

        def shard(number, lang):
            ids, held_out, surprise, symbols, others = zip(*waiting.pop(lang))
            del sizes[lang]
            return pd.DataFrame({
                "shard": [number], "lang": [lang], "ids": [ids], "held_out": [held_out], "surprise": [surprise], "symbols": [symbols],
                "ends": [np.cumsum([len(found) for found in others])], "others": [compress(np.concatenate(others).tobytes(), 1)],
            })

        for batch in batches:
            for row in batch.itertuples(index=False):
                found = grams(row.text)
                known, surprise = frequent.value.get(row.lang, nothing)
                at, there = _look_up(found, known)
                others = found[~there]
                waiting[row.lang].append((row.id, row.held_out, float(surprise[at[there]].sum(dtype=np.float64)), len(found), others))
                sizes[row.lang] += len(others) + SHARD // SHARD_DOCS
                if sizes[row.lang] >= SHARD or sum(sizes.values()) >= 2 * SHARD:
                    yield shard(number, max(sizes, key=sizes.get))
                    number += 1
        for lang in list(waiting):
            yield shard(number, lang)
            number += 1

    def different(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield pd.DataFrame({"lang": row.lang, "gram": np.unique(np.frombuffer(decompress(row.others), np.int64)), "shard": row.shard})

    def add(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                order = np.argsort(row.grams)
                others = np.frombuffer(decompress(row.others), np.int64)
                at, _ = _look_up(others, row.grams[order])
                more = row.surprises[order][at].astype(np.float64) if len(others) else np.empty(0)
                sums = [known + float(more[start:end].sum()) for known, start, end in zip(row.surprise, [0, *row.ends], row.ends)]
                yield pd.DataFrame({"id": pd.Series(list(row.ids), dtype=object), "lang": row.lang, "held_out": row.held_out, "surprise": sums, "symbols": row.symbols})

    id_type = rows.schema["id"].dataType.simpleString()
    packed = f"shard long, lang string, ids array<{id_type}>, held_out array<boolean>, surprise array<double>, symbols array<long>, ends array<long>, others binary"
    docs = stored(rows.mapInPandas(shards, packed), "document-shards")
    wanted = docs.select("shard", "lang", "others").mapInPandas(different, "lang string, gram long, shard long")
    wanted = stored(wanted.groupBy("lang", "gram").agg(F.collect_list("shard").alias("shards")), "wanted-grams")
    judged = model.probability(wanted).select("gram", _surprise(), F.explode("shards").alias("shard"))
    tables = judged.groupBy("shard").agg(F.collect_list(F.struct("gram", "surprise")).alias("t")).select("shard", F.col("t.gram").alias("grams"), F.col("t.surprise").alias("surprises"))
    nothing = lambda kind: F.array().cast(f"array<{kind}>")
    both = docs.join(tables, "shard", "left").withColumns({"grams": F.coalesce("grams", nothing("long")), "surprises": F.coalesce("surprises", nothing("float"))})
    return both.mapInPandas(add, f"id {id_type}, lang string, held_out boolean, surprise double, symbols long")


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``id, perplexity, limit, kept`` for every row of ``docs(id, lang, text)``; a null limit means not judged.

    ``trusted`` holds ``lang, text`` of documents known to be good.
    """
    given = F.coalesce("lang", F.lit(ANY)).alias("lang")
    text = F.coalesce("text", F.lit("")).alias("text")
    held_out = (F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0).alias("held_out")
    trusted = stored(trusted.select(given, text), "trusted-text")
    trusted = trusted.select(F.explode(F.array_distinct(F.array("lang", F.lit(ANY)))).alias("lang"), "text").select("lang", "text", held_out)
    model = Model(trusted.where("not held_out").select("lang", "text"))
    # A language's own model needs both counts and held-out documents.
    langs = trusted.where("text != ''").groupBy("lang").agg(F.count_distinct("held_out").alias("parts"))
    langs = stored(langs.select("lang", F.when((F.col("parts") == 2) | (F.col("lang") == ANY), F.col("lang")).otherwise(ANY).alias("model")), "trusted-languages")
    rows = docs.select("id", given, text).join(F.broadcast(langs), "lang", "left")
    known = rows.where("model is not null").select("id", F.col("model").alias("lang"), F.lit(False).alias("held_out"), "text")
    tests = trusted.where("held_out").join(F.broadcast(langs.where("lang = model").select("lang")), "lang")
    tests = tests.select(F.lit(None).cast(docs.schema["id"].dataType).alias("id"), "lang", "held_out", "text")
    sums = stored(_sums(known.unionByName(tests), model), "document-surprise")

    tests = sums.where("held_out and symbols > 0")
    typical = tests.groupBy("lang").agg(F.median(F.col("surprise") / F.col("symbols")).alias("typical"))
    score = F.when(F.col("symbols") > 0, (F.col("surprise") + PRIOR * F.col("typical")) / (F.col("symbols") + PRIOR))
    spread = tests.join(F.broadcast(typical), "lang").groupBy("lang", "typical").agg(F.percentile(score, F.array(F.lit(0.5), F.lit(0.9))).alias("q"))
    margin = F.greatest(F.lit(LEAST_MARGIN), FENCE * (F.col("q")[1] - F.col("q")[0]))
    limits = spread.select("lang", "typical", F.exp(F.col("q")[0] + margin).alias("limit"))
    judged = sums.where("not held_out").join(F.broadcast(limits), "lang", "left").select("id", F.exp(score).alias("perplexity"), "limit")
    unjudged = rows.where("model is null").select("id", F.lit(None).cast("double").alias("perplexity"), F.lit(None).cast("double").alias("limit"))
    return judged.unionByName(unjudged).withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)))


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``lang, text`` of the documents that ``labels(doc_id, quality)`` call good."""
    good = stored(labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct(), "trusted-ids")
    # A filter of the ids' hashes goes first, so that a join too large for a broadcast moves few other texts.
    bits = min(MAX_FILTER_BITS, FILTER_BITS * max(1024, good.count()))
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(bits)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = good.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    docs = docs.select("doc_id", "lang", "text")
    likely = docs.join(F.broadcast(bitmaps), bucket == F.col("bucket")).where(is_set(F.col("bitmap"), bit)).select(docs.columns)
    # The ids are distinct, so an inner join keeps each row once; Spark would move a semi join before the filter.
    return likely.join(good, "doc_id").select("lang", "text")


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`judge` for ``docs(doc_id, lang, text)``, trusting those that ``labels`` call good."""
    return judge(docs.select(F.col("doc_id").alias("id"), "lang", "text"), trusted_documents(docs, labels))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose perplexity is above the limit of their language.

    The id names a document: rows that share an id go only when all of them are poor.
    """
    poor = judge_documents(docs, labels).groupBy("id").agg(F.bool_or("kept").alias("kept")).where("not kept").select(F.col("id").alias("poor_id"))
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(poor, F.col("doc.doc_id").eqNullSafe(F.col("poor_id")), "left_anti").select("doc.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's perplexity under its language's model, the limit, and whether it is kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", "text")
    return judge_documents(docs, spark.read.parquet(f"{root}/labels.parquet")).withColumnRenamed("id", "doc_id")
