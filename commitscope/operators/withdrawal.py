"""Taking commits back out of stored counts, by signed changes instead of a recount.

The changes are few beside the stored tables, so the tables are joined to them and never
grouped anew.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def less(table: DataFrame, changes: DataFrame, keys: tuple[str, ...], count: str, sums: tuple[str, ...] = ()) -> DataFrame:
    """``table`` with the ``count`` and ``sums`` of ``changes`` taken off; rows whose count falls to 0 go.

    Null keys are equal to one another.
    """
    t, c = table.alias("t"), changes.alias("c")
    same = reduce(and_, (F.col(f"t.{key}").eqNullSafe(F.col(f"c.{key}")) for key in keys))
    left = lambda name: F.col(f"t.{name}") - F.coalesce(F.col(f"c.{name}"), F.lit(0))
    columns = [left(name).alias(name) if name in (count, *sums) else F.col(f"t.{name}") for name in table.columns]
    return t.join(c, same, "left").select(*columns).where(F.col(count) > 0)


def last_commit_without(last: DataFrame, withdrawn: DataFrame, left: DataFrame) -> DataFrame:
    """``repo_name, date`` after commits were withdrawn.

    ``withdrawn`` and ``left`` hold ``repo_name, date`` of the withdrawn and of the remaining
    commits.  Only repositories that lost commits on their latest day are looked up anew.
    """
    lost = withdrawn.groupBy("repo_name").agg(F.max("date").alias("date"))
    hit = last.join(lost, ["repo_name", "date"]).select("repo_name")
    again = left.join(hit, "repo_name").groupBy("repo_name").agg(F.max("date").alias("date"))
    return last.join(hit, "repo_name", "left_anti").select("repo_name", "date").unionByName(again)
