"""Languages that occur together in repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listed_languages(records: DataFrame) -> DataFrame:
    """``repo_name, lang``: the different non-empty language names of each repository's records."""
    names = records.select("repo_name", F.explode("language.name").alias("lang"))
    return names.where(F.length("lang") > 0).distinct()


def used_together(listed: DataFrame, least_percent: int = 1) -> DataFrame:
    """``lang_1, lang_2, lang_3, repos, percents, lift``: sets of two or three common languages.

    A set counts when at least ``least_percent`` of the repositories have all of it.  Its
    ``lift`` says how many times more repositories that is than by chance.  ``listed`` is
    read several times, so it should be stored.

    Sets grow from common ones only, since a set is never more common than a part of it.
    Repositories with the same common languages are counted together before any set is formed.
    """
    everyone = listed.select("repo_name").distinct().count()
    common = lambda counts: counts.where(F.col("repos") * 100 >= everyone * least_percent)
    single = common(listed.groupBy("lang").agg(F.count(F.lit(1)).alias("repos")))
    owned = listed.join(single.select("lang"), "lang").groupBy("repo_name").agg(F.array_sort(F.collect_set("lang")).alias("langs"))
    owned = owned.groupBy("langs").agg(F.count(F.lit(1)).alias("repos"))

    def with_next(sets: DataFrame, name: str) -> DataFrame:
        """Each set with one more language, and the languages after that one."""
        grown = sets.select("*", F.posexplode("langs").alias("at", name))
        return grown.withColumn("langs", F.slice("langs", F.col("at") + 2, F.size("langs"))).drop("at")

    def counted(sets: DataFrame, *names: str) -> DataFrame:
        return common(sets.groupBy(*names).agg(F.sum("repos").alias("repos")))

    pairs = with_next(with_next(owned, "lang_1"), "lang_2")
    two = counted(pairs, "lang_1", "lang_2")
    three = counted(with_next(pairs.join(two.drop("repos"), ["lang_1", "lang_2"]), "lang_3"), "lang_1", "lang_2", "lang_3")
    result = two.withColumn("lang_3", F.lit(None).cast("string")).unionByName(three)
    result = result.withColumn("lift", F.col("repos") / everyone)
    for name in ("lang_1", "lang_2", "lang_3"):
        share = single.select(F.col("lang").alias(name), (F.col("repos") / everyone).alias("share"))
        result = result.join(share, name, "left").withColumn("lift", F.col("lift") / F.coalesce("share", F.lit(1.0))).drop("share")
    return result.select("lang_1", "lang_2", "lang_3", "repos", (F.col("repos") / everyone * 100).alias("percents"), "lift")
