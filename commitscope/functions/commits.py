"""Column expressions that turn one raw commit line into repository and time.

A commit export line is a JSON object.  Only three fields matter: the commit id,
the first entry of ``repo_name`` and ``committer.date``.  The date is usually
``{"seconds": "<epoch>", "nanos": "0"}``, sometimes bare seconds inside the
object, sometimes the text ``yyyy-MM-dd HH:mm:ss UTC``; anything else has no
usable time.

The line is parsed once, between two marks in a list: text around the object, or a
second object on the line, then breaks the parse or gives a further element.
The repository names and the date come back as variants, which keep apart a list
or an object and a text that looks like one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the years 1-9999.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

SECONDS_PER_DAY = 86400

# Reasons given to rejected lines.
BAD_JSON = "bad_json"
NO_REPO = "no_repo"
NO_TIME = "no_time"

# Text form of a committer time, always in UTC.
TEXT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"
TEXT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss z"

LINE_FIELDS = "commit: string, committer: struct<date: variant>, repo_name: variant"
WITH_AUTHOR = f"{LINE_FIELDS}, author: struct<email: variant>"
WITH_COMMITTER = LINE_FIELDS.replace("date: variant", "date: variant, email: variant")
WITH_MESSAGE = f"{LINE_FIELDS}, message: variant"

# Spark's reader also takes single quotes, NaN and Infinity unless told otherwise.
JSON_ONLY = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_line(value: Column, fields: str = LINE_FIELDS) -> Column:
    """The objects on the line between two marks (one pass over the text); null for broken JSON.

    A field of an unexpected type is null and leaves the others as they are.  ``fields``
    names those to read.  The mark is a hash of the line, which the line itself can't
    hold: text that closes the list early loses one.
    """
    mark = F.concat(F.lit('{"mark":'), F.xxhash64(value).cast("string"), F.lit("}"))
    wrapped = F.concat(F.lit('{"line":['), mark, F.lit(","), value, F.lit(","), mark, F.lit("]}"))
    return F.from_json(wrapped, f"line array<struct<mark: bigint, {fields}>>", JSON_ONLY)["line"]


def only_object(objects: Column, value: Column) -> Column:
    """The parsed line when ``value`` is one JSON object, else null."""
    marked = lambda place: F.get(objects, F.lit(place))["mark"] == F.xxhash64(value)
    return F.when((F.size(objects) == 3) & marked(0) & marked(2), F.get(objects, F.lit(1)))


def first_repo_name(names: Column) -> Column:
    """First element of the ``repo_name`` array when it is a non-empty string."""
    first = F.when(F.to_json(names).startswith('["'), F.try_variant_get(names, "$[0]", "string"))
    return F.when(F.length(first) > 0, first)


def text_of(value: Column) -> Column:
    """A variant's text when it is a non-empty string, else null."""
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return F.when(F.length(text) > 0, text)


def all_repo_names(names: Column) -> Column:
    """The non-empty strings of the ``repo_name`` array, repeats included."""
    return F.filter(F.transform(F.try_variant_get(names, "$", "array<variant>"), text_of), F.isnotnull)


def bounded_seconds(seconds: Column) -> Column:
    """Integer seconds kept only inside the years 1-9999, else null."""
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)


def text_to_seconds(text: Column) -> Column:
    """Seconds of a ``yyyy-MM-dd HH:mm:ss UTC`` text; null for other text or impossible dates."""
    parsed = F.try_to_timestamp(text, F.lit(TEXT_TIME_PATTERN))
    return F.when(text.rlike(TEXT_TIME_REGEX), F.unix_seconds(parsed))


def date_seconds(date: Column) -> Column:
    """Committer time in epoch seconds from the ``date`` field, or null.

    Accepts an object with integer seconds (quoted or bare; nanos and other
    fields ignored) or UTC text, within the years 1-9999.
    """
    from_object = F.try_variant_get(date, "$.seconds", "string").try_cast("bigint")
    from_text = text_to_seconds(F.try_variant_get(date, "$", "string"))
    return bounded_seconds(F.coalesce(from_object, from_text))


def utc_day(seconds: Column) -> Column:
    """Calendar day (UTC) of epoch seconds, independent of the session time zone."""
    days = (seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def month_start_of(year: Column, month: Column) -> Column:
    """First day of a month given a year and a month as a number (1-12) or a
    three-letter English label (``Jan`` ... ``Dec``); null when invalid."""
    label = F.try_to_date(F.concat_ws("-", year.cast("string"), month.cast("string"), F.lit("01")), "yyyy-MMM-dd")
    month_number = month.try_cast("int")
    number = F.when(
        month_number.between(1, 12), F.make_date(year.cast("int"), month_number, F.lit(1))
    )
    return F.when(month.cast("string").rlike("^[0-9]+$"), number).otherwise(label)
