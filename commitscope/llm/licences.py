"""Known licence texts and notices in documents, by canonical digest.

A text is brought to a canonical form in which editions of the same licence agree:
copyright lines go, case and punctuation don't count, and equivalent spellings are made
one.  The SHA-256 of the whole canonical text is then looked up among the digests of the
known licences, by a hash join.  Each licence is known in several editions: with and
without its title, list numbers and the advice that follows its terms.  Documents are looked up as a whole, and each of their
lines for itself, since notices usually stand on a line of their own.

Null texts, and texts of copyright lines and punctuation alone, match nothing.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Spellings that mean the same in a licence; the first becomes the second.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "authorised": "authorized", "centre": "center",
    "cancelled": "canceled", "favour": "favor", "favourite": "favorite", "fulfil": "fulfill", "https": "http",
    "initialise": "initialize", "judgement": "judgment", "labour": "labor", "licence": "license", "licences": "licenses",
    "licenced": "licensed", "noncommercial": "non commercial", "organisation": "organization", "programme": "program",
    "copyright owner": "copyright holder", "recognised": "recognized", "sub license": "sublicense", "whilst": "while", "wilful": "willful",
}
#: Places where a licence names its holder, in the canonical form of a whole text.
HOLDERS = {
    r" neither the names? of .{1,200}? (?:nor|or) the names? of (?:its|their|any|the) contributors ": " neither the holder nor contributors ",
    r" provided by .{1,200}? as is and any express ": " provided as is and any express ",
    r" in no event shall .{1,200}? be liable for any direct ": " in no event shall be liable for any direct ",
}
#: Words that follow "copyright" in a licence's own wording, where a statement has a sign, a year or a holder.
WORDING = "and|are|disclaimer|doctrines|holders?|if|interest|laws?|licen[cs]es?|notices?|on|or|owners?|ownership|permission|statements?|treaty"
_MARK = r"(?:\(c\)|©|\d{4}|[<\[{])"
#: A copyright statement, which ends with its line.
COPYRIGHT_LINE = (
    rf"(?im)^\W*(?:copyright\b[\s:,]*(?:{_MARK}|(?!(?:{WORDING})\b)(?-i:\p{{Lu}}))"
    rf"|\(c\)\s*(?:copyright\b|{_MARK})|©|all rights reserved\b).*$"
)


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line, as an array."""

    def line(raw: Column) -> Column:
        bare = F.regexp_replace(raw, COPYRIGHT_LINE, " ")
        # Two spaces between words, so that each has its own on both sides.
        words = F.concat(F.lit(" "), F.regexp_replace(F.lower(bare), r"[^\p{L}\p{N}]+", "  "), F.lit(" "))
        for old, new in SPELLINGS.items():
            words = F.replace(words, F.lit(f" {old.replace(' ', '  ')} "), F.lit(f" {new.replace(' ', '  ')} "))
        return F.btrim(F.regexp_replace(words, " +", " "))

    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\R"), line)


def joined(lines: Column) -> Column:
    """The canonical form of a text, from those of its lines; also spellings that a line end cuts."""
    words = F.concat(F.lit(" "), F.array_join(F.filter(lines, lambda line: line != ""), " "), F.lit(" "))
    for old, new in SPELLINGS.items():
        if " " in old:
            words = F.replace(words, F.lit(f" {old} "), F.lit(f" {new} "))
    for old, new in HOLDERS.items():
        words = F.regexp_replace(words, old, new)
    return F.btrim(words)


def digests(texts: DataFrame) -> DataFrame:
    """``licence, text`` -> ``licence, digest``, one row for each digest."""
    rows = texts.select("licence", joined(canonical_lines(F.col("text"))).alias("text")).where("text != ''")
    return rows.groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("licence").alias("licence"))


def editions(text: str, titles: list[str]) -> set[str]:
    """The text with each title or none, with and without list numbers and what follows the end of its terms."""
    end = "END OF TERMS AND CONDITIONS"
    terms = text.split(end)[0]
    bodies = {form for whole in (text, terms, terms + end) for form in (whole, re.sub(r"(?m)^[ \t]*\d+\.[ \t]+", "", whole))}
    return {f"{title}\n\n{body}" for title in ("", *titles) for body in bodies}


def known_licences(spark: SparkSession) -> DataFrame:
    """The licence texts, in all editions, and notices that come with the library: ``licence, text``."""
    folder = files("commitscope.llm") / "licence_texts"
    listed = {name: [line.split("\t") for line in (folder / name).read_text().splitlines()] for name in ("titles.txt", "notices.txt")}
    texts = [
        (name, edition) for f in folder.iterdir() if f.name not in listed for name in [f.name.removesuffix(".txt")]
        for edition in sorted(editions(f.read_text(), [title for of, title in listed["titles.txt"] if of == name]))
    ]
    return spark.createDataFrame(texts + [tuple(notice) for notice in listed["notices.txt"]], "licence string, text string")


def find_licences(docs: DataFrame, licences: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, licence, whole`` for each licence that a document is (``whole``) or has as a line.

    ``licences(licence, text)`` may have any size; Spark broadcasts its digests if they are few.
    """
    lines = docs.select(F.col(id_col).alias("id"), canonical_lines(F.col(text_col)).alias("lines"))
    parts = F.concat(F.array(joined(F.col("lines"))), F.when(F.size("lines") > 1, F.col("lines")).otherwise(F.array()))
    rows = lines.select("id", F.posexplode(parts).alias("part", "text")).where("text != ''")
    rows = rows.select("id", (F.col("part") == 0).alias("whole"), F.sha2("text", 256).alias("digest"))
    found = rows.join(digests(licences), "digest")
    return found.groupBy("id", "licence").agg(F.max("whole").alias("whole"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The known licences that documents are or name on a line."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return find_licences(docs, known_licences(spark)).select(F.col("id").alias("doc_id"), "licence", "whole")
