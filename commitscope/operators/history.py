"""Every version of a stored table's rows, so that the table can be read as it once stood."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commitscope.operators.tables import assign_ids, edits_of, max_id


def row_versions(table: DataFrame, edits: DataFrame) -> DataFrame:
    """``id, repo_name, date, valid_from, valid_to``: one row per version of each row.

    ``edits`` apply one by one in order of ``seq``.  Updates and deletes refer to rows of
    ``table`` that are not deleted yet; others do nothing.  An update always makes a new
    version, also an equal one.  ``valid_from`` is null for rows given at the start and
    ``valid_to`` is null for versions that still hold.

    Only the edits are sorted by row; the table itself is joined to each row's first edit.
    """
    changes = edits.where(F.col("op").isin("update", "delete")).join(table.select("id"), "id")
    in_order = Window.partitionBy("id").orderBy("seq")
    gone = F.max(F.col("op") == "delete").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    steps = changes.select("*", gone.alias("gone"), F.lead("seq").over(in_order).alias("valid_to"))
    updates = steps.where("op = 'update' and not coalesce(gone, false)")
    first = changes.groupBy("id").agg(F.min("seq").alias("valid_to"))
    start = table.join(first, "id", "left").withColumn("valid_from", F.lit(None).cast("bigint"))
    inserts = assign_ids(edits_of(edits, "insert").select("repo_name", "date", "seq"), max_id(table))
    columns = ("id", "repo_name", "date", "valid_from", "valid_to")
    made = updates.withColumn("valid_from", F.col("seq")).select(*columns)
    added = inserts.withColumn("valid_from", F.col("seq")).withColumn("valid_to", F.lit(None).cast("bigint"))
    return start.select(*columns).unionByName(made).unionByName(added.select(*columns))


def as_of(history: DataFrame, edit: int) -> DataFrame:
    """``id, repo_name, date`` of the table as it stood after the edit numbered ``edit``."""
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= edit)
    holds = F.col("valid_to").isNull() | (F.col("valid_to") > edit)
    return history.where(started & holds).select("id", "repo_name", "date")
