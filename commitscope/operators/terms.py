"""Terms in commit messages, and those that spread fastest over repositories."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commitscope.functions.commits import month_start
from commitscope.operators.share import main_period, month_index

TERM = r"([\p{L}\p{M}\p{Nd}+#]+)"
MONTHS_BEFORE = 12


def terms_of(message: Column) -> Column:
    """The different terms of a message: runs of letters, digits, ``+`` and ``#`` with a letter in them."""
    lower = F.translate(F.coalesce(message, F.lit("")), ascii_uppercase, ascii_lowercase)
    runs = F.array_distinct(F.regexp_extract_all(lower, F.lit(TERM), F.lit(1)))
    return F.filter(runs, lambda term: term.rlike(r"\p{L}"))


def terms_per_repository(messages: DataFrame) -> DataFrame:
    """``date, repo_name, term, lines`` per month, from ``repo_name, date, message``.

    The rows with a null ``term`` count all lines of a repository's month.
    """
    every = F.explode(F.concat(F.array(F.lit(None).cast("string")), terms_of(F.col("message")))).alias("term")
    rows = messages.select(month_start(F.col("date")).alias("date"), "repo_name", every)
    return rows.groupBy("date", "repo_name", "term").agg(F.count(F.lit(1)).alias("lines"))


def trending_terms(used: DataFrame, k: int = 20) -> DataFrame:
    """``date, term, repos, percents, before_percents, growth``: each month's ``k`` fastest-growing terms.

    ``used`` comes from :func:`terms_per_repository`.  Growth compares the share of
    repositories that use a term with that of up to ``MONTHS_BEFORE`` months before, within
    the main period.  It is null for a term not used before, which ranks first.
    """
    back = lambda window: window.orderBy("month").rangeBetween(-MONTHS_BEFORE, -1)
    months = used.where("term is null").groupBy("date").agg(F.sum("lines").alias("per_lang"), F.count(F.lit(1)).alias("active"))
    months = main_period(months).select("date", "active", month_index(F.col("date")).alias("month"))
    months = months.withColumn("active_before", F.sum("active").over(back(Window.partitionBy())))
    terms = used.where("term is not null").groupBy("date", "term").agg(F.count(F.lit(1)).alias("repos")).join(months, "date")
    terms = terms.withColumn("before", F.coalesce(F.sum("repos").over(back(Window.partitionBy("term"))), F.lit(0)))
    grown = (F.col("repos") * F.col("active_before") > F.col("before") * F.col("active")) & (F.col("repos") * 1000 >= F.col("active"))
    # Within a month growth is in proportion to this ratio.  Doubles tell two such ratios apart up to 2^26 repositories.
    ratio = F.when(F.col("before") > 0, F.col("repos") / F.col("before"))
    fastest = Window.partitionBy("date").orderBy(F.desc_nulls_first("ratio"), F.desc("repos"), "term")
    ranked = terms.where(grown).withColumn("ratio", ratio).withColumn("place", F.row_number().over(fastest)).where(F.col("place") <= k)
    percents, before = F.col("repos") / F.col("active") * 100, F.col("before") / F.col("active_before") * 100
    return ranked.select(
        "date", "term", "repos", percents.alias("percents"), before.alias("before_percents"),
        F.when(F.col("before") > 0, percents / before).alias("growth"),
    )
