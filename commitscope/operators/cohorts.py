"""Repositories and developers followed over time, and repositories that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.functions.languages import NO_LANGUAGE
from commitscope.operators.components import components
from commitscope.operators.share import main_period, month_index


def language_lifetime(activity: DataFrame) -> DataFrame:
    """``start_date, lang, age, started, alive, percents``: how long repositories stay active.

    ``activity(repo_name, lang, date, commits)`` has one row per repository, language and
    month.  A repository starts in its first month of the main period and is alive at an
    age when it has commits so many months later, or after that.
    """
    months = main_period(activity.groupBy("date").agg(F.sum("commits").alias("per_lang"))).select("date")
    lives = activity.join(months, "date").groupBy("repo_name", "lang").agg(
        F.min("date").alias("start_date"), F.max("date").alias("last_date")
    )
    # From here on there is one row per language and pair of months.
    groups = lives.groupBy("start_date", "lang", "last_date").agg(F.count(F.lit(1)).alias("repos"))
    span = lambda date: month_index(date) - month_index(F.col("start_date"))
    end = F.max("last_date").over(Window.partitionBy())
    ages = groups.withColumn("end", end).select("*", F.explode(F.sequence(F.lit(0), span(F.col("end")))).alias("age"))
    alive = F.when(span(F.col("last_date")) >= F.col("age"), F.col("repos")).otherwise(0)
    table = ages.groupBy("start_date", "lang", "age").agg(F.sum("repos").alias("started"), F.sum(alive).alias("alive"))
    return table.withColumn("percents", F.col("alive") / F.col("started") * 100)


def developer_language_moves(commits: DataFrame, languages: DataFrame) -> DataFrame:
    """``year, from_lang, to_lang, developers, percents``: main languages from one year to the next.

    ``commits`` has ``repo_name, date, author``.  A developer's main language of a year is
    the one with most commits, the first by name on ties.
    """
    counts = commits.groupBy("repo_name", "author", F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    known = languages.where(F.col("lang") != NO_LANGUAGE).select("repo_name", "lang")
    yearly = counts.join(known, "repo_name").groupBy("author", "year", "lang").agg(F.sum("n").alias("n"))
    main = yearly.groupBy("author", "year").agg(F.min(F.struct(-F.col("n"), "lang")).alias("main"))
    main = main.select("author", "year", F.col("main.lang").alias("lang"))
    before = Window.partitionBy("author").orderBy("year")
    steps = main.select(
        "year", F.col("lang").alias("to_lang"), F.lag("lang").over(before).alias("from_lang"), F.lag("year").over(before).alias("last")
    )
    moves = steps.where("last = year - 1").groupBy("year", "from_lang", "to_lang").agg(F.count(F.lit(1)).alias("developers"))
    everyone = F.sum("developers").over(Window.partitionBy("year", "from_lang"))
    return moves.withColumn("percents", F.col("developers") / everyone * 100)


def repository_families(commits: DataFrame) -> DataFrame:
    """``repo_name, family, repos``: repositories linked by commits that list several of them.

    ``commits`` has ``repo_name`` and all listed ``names``.  A family is named after its
    smallest member; a repository without relatives is one of its own.
    """
    links = commits.select(F.col("repo_name").alias("a"), F.explode("names").alias("b")).distinct()
    repos = links.select(F.col("b").alias("repo_name")).distinct()
    roots = components(links.where("a != b")).withColumnRenamed("node", "repo_name")
    members = repos.join(roots, "repo_name", "left").select("repo_name", F.coalesce("root", "repo_name").alias("family"))
    sizes = members.groupBy("family").agg(F.count(F.lit(1)).alias("repos"))
    return members.join(sizes, "family").select("repo_name", "family", "repos")
