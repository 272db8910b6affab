"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps of ``docs`` with the
same columns; the last one returns the token ids.  ``folder`` holds the tables the stages
consult: ``labels`` for trusted documents and ``benchmark`` for evaluation sets.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from commitscope.llm import bpe, decontamination, exact_dedup, quality, simhash
from commitscope.llm.storage import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a language model of trusted text finds likely enough."""
    return quality.drop_poor(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the evaluation sets."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's ``token_ids`` and ``n_tokens``, in place of the text and of any columns of these names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)
    coded = bpe.encode(docs.select(F.struct("*").alias("doc")), ranks, F.col("doc.text"), "token_ids")
    beside = [F.col(f"doc.`{c}`") for c in docs.columns if c not in ("text", "token_ids", "n_tokens")]
    return coded.select(*beside, "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before it stored."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
