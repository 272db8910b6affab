"""Column expressions that give a repository listing one language.

A language export record holds ``language: array<struct<name, bytes>>`` in export
order, with ``bytes`` as text.  Two rules pick one language per record:

* dominant: the entry with the most bytes (numeric comparison, non-numeric sizes
  are missing, the earliest entry wins a tie);
* first: the first-listed entry whatever its size.

A record without a usable entry gets the placeholder language ``no_lang`` with
0 bytes.  Everything stays inside one row: no explode, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_LANGUAGE = "no_lang"

# Languages of the commit-share reports, compared exactly and case-sensitively.
REPORT_LANGUAGES = ("C", "C++", "C#", "PHP", "Python", "Java", "JavaScript", "R", "Rust", "Perl")

# Languages kept by the selected last-commit share report.
SELECTED_LANGUAGES = ("C", "C++", "C#", "Java", "JavaScript", "Python", "Perl", "PHP", "Go")


def size_in_bytes(text: Column) -> Column:
    """A byte count given as text, as a 64-bit integer; null when not an integer."""
    return text.try_cast("bigint")


def dominant_language(language: Column) -> Column:
    """``struct(lang, bytes)`` of the entry with the most bytes, earliest on ties."""
    sizes = F.transform(language, lambda entry: size_in_bytes(entry["bytes"]))
    largest = F.array_max(sizes)
    position = F.array_position(sizes, largest).cast("int")
    name = F.get(language, position - 1)["name"]
    return F.struct(
        F.when(largest.isNull(), F.lit(NO_LANGUAGE)).otherwise(name).alias("lang"),
        F.when(largest.isNull(), F.lit(0).cast("bigint")).otherwise(largest).alias("bytes"),
    )


def first_language(language: Column) -> Column:
    """``struct(lang, bytes)`` of the first-listed entry; bytes null when not numeric."""
    empty = F.coalesce(F.size(language), F.lit(0)) <= 0
    first = F.get(language, 0)
    return F.struct(
        F.when(empty, F.lit(NO_LANGUAGE)).otherwise(first["name"]).alias("lang"),
        F.when(empty, F.lit(0).cast("bigint"))
        .otherwise(size_in_bytes(first["bytes"]))
        .alias("bytes"),
    )


def short_name(lang: Column) -> Column:
    """A language name cut before its first space, as an older loader stored it."""
    return F.substring_index(lang, " ", 1)
