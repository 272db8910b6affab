"""Language records: one language per listing, flattening, checks and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.functions import languages as L


def dominant_languages(records: DataFrame) -> DataFrame:
    """``repo_name, lang, bytes``: each record's largest language (earliest on ties)."""
    chosen = records.select("repo_name", L.dominant_language(F.col("language")).alias("d"))
    return chosen.select("repo_name", F.col("d.lang").alias("lang"), F.col("d.bytes").alias("bytes"))


def first_languages(records: DataFrame) -> DataFrame:
    """``repo_name, lang, bytes``: each record's first-listed language."""
    chosen = records.select("repo_name", L.first_language(F.col("language")).alias("d"))
    return chosen.select("repo_name", F.col("d.lang").alias("lang"), F.col("d.bytes").alias("bytes"))


def short_language_names(records: DataFrame) -> DataFrame:
    """First-listed language cut to its first word (``Jupyter Notebook`` -> ``Jupyter``)."""
    first = first_languages(records)
    return first.select("repo_name", L.short_name(F.col("lang")).alias("lang"), "bytes")


def flatten_languages(records: DataFrame) -> DataFrame:
    """``repo_name, position, name, bytes``: one row per listed entry, 1-based position."""
    entries = records.select("repo_name", F.posexplode("language").alias("pos", "entry"))
    return entries.select(
        "repo_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("entry.name").alias("name"),
        L.size_in_bytes(F.col("entry.bytes")).alias("bytes"),
    )


def duplicate_language_records(records: DataFrame) -> DataFrame:
    """Repositories with more than one record: ``repo_name, records, identical``.

    ``identical`` compares whole language lists (order and nulls included) by
    counting distinct lists per repository; the count is a two-level aggregate,
    so a repository with many records is still combined map-side.
    """
    per_list = records.groupBy("repo_name", F.to_json(F.col("language")).alias("list")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_list.groupBy("repo_name")
        .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("lists"))
        .where(F.col("records") > 1)
        .select("repo_name", "records", (F.col("lists") == 1).alias("identical"))
    )


def repos_per_language(langs: DataFrame) -> DataFrame:
    """``lang, count`` per exact language value (null is one group), ordered ignoring case."""
    return (
        langs.groupBy("lang")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.lower(F.col("lang")), F.col("lang"))
    )


def top_languages(langs: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` languages with most rows: ``lang, amount``, ties broken by name."""
    return (
        langs.where(F.col("lang").isNotNull())
        .groupBy("lang")
        .agg(F.count(F.lit(1)).alias("amount"))
        .orderBy(F.col("amount").desc(), F.col("lang"))
        .limit(k)
    )
