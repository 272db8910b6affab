"""Jobs over the stored tables: snapshots of edits, loaders, checks, lookups and file joins.

Every maintenance job writes its result as a new snapshot in a folder of its
own (``out``, or a new folder under the shared work folder) and returns the
snapshot read back; the table it reads is never overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope import schemas
from commitscope.operators import activity as A
from commitscope.operators import files as Fi
from commitscope.operators import history as H
from commitscope.operators import ingest as I
from commitscope.operators import languages as L
from commitscope.operators import lookups as Lk
from commitscope.operators import tables as T
from commitscope.session import fresh_dir, use_utc
from commitscope.sinks.files import create_empty_table, export_csv, replace_table, write_snapshot
from commitscope.sources import tables as src

BASE_TABLE_ROWS = (
    "table_name string, id bigint, repo_name string, lang string, bytes bigint, date date, commits bigint, fileid string"
)


def _snapshot(spark: SparkSession, df: DataFrame, job: str, out, schema: str) -> DataFrame:
    path = out or fresh_dir(spark, job)
    write_snapshot(df, path)
    return spark.read.schema(schema).parquet(path)


def append_with_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the pending insert edits to ``last_commit`` with fresh, larger ids."""
    snapshot = T.append_inserts(src.last_commit(spark, root), src.row_edits(spark, root))
    return _snapshot(spark, snapshot, "append_with_ids", out, schemas.LAST_COMMIT)


def update_by_id(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the pending update edits (latest per id) to ``last_commit``."""
    snapshot = T.update_by_id(src.last_commit(spark, root), src.row_edits(spark, root))
    return _snapshot(spark, snapshot, "update_by_id", out, schemas.LAST_COMMIT)


def delete_by_id(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove the ``last_commit`` rows named by pending delete edits."""
    snapshot = T.delete_by_id(src.last_commit(spark, root), src.row_edits(spark, root))
    return _snapshot(spark, snapshot, "delete_by_id", out, schemas.LAST_COMMIT)


def apply_row_edits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply all pending deletes, updates and inserts to ``last_commit`` in one snapshot."""
    snapshot = T.apply_row_edits(src.last_commit(spark, root), src.row_edits(spark, root))
    return _snapshot(spark, snapshot, "apply_row_edits", out, schemas.LAST_COMMIT)


def last_commit_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every version of each ``last_commit`` row, with the edits that made and ended it.

    ``operators.history.as_of`` reads the table as it stood after any edit.
    """
    versions = H.row_versions(src.last_commit(spark, root), src.row_edits(spark, root))
    return _snapshot(spark, versions, "last_commit_history", out, schemas.LAST_COMMIT_HISTORY)


def select_records_by_ids(spark: SparkSession, root: str) -> DataFrame:
    """``last_commit`` rows whose id appears among the pending edits (inner join)."""
    return T.select_records_by_ids(src.last_commit(spark, root), src.row_edits(spark, root))


def input_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per input table its rows and those with no missing value, to see what an import lost.

    ``table_name, records, complete``.  The text of commit lines is not read.
    """
    counts = []
    for name in src.TABLES:
        table = src.read_table(spark, root, name)
        table = table.drop("value") if name == "commit_lines" else table
        whole = T.count_records(T.drop_incomplete(table, table.columns)).withColumnRenamed("records", "complete")
        every = T.count_records(table).withColumn("complete", F.lit(0).cast("bigint"))
        both = T.union_batches([every, whole.select(F.lit(0).cast("bigint").alias("records"), "complete")])
        counts.append(both.withColumn("table_name", F.lit(name)))
    return T.union_batches(counts).groupBy("table_name").agg(F.sum("records").alias("records"), F.sum("complete").alias("complete"))


def duplicate_repos(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 repositories with more than one ``last_commit`` row."""
    return T.duplicate_repos(src.last_commit(spark, root))


def keep_latest_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``last_commit`` without rows superseded by a later row of the same repository.

    Exported as CSV with a header, written in parallel (the table grows with
    the data).  Returns the rows from a snapshot, since CSV can't tell empty from
    missing text.
    """
    kept = _snapshot(spark, T.keep_latest_rows(src.last_commit(spark, root)), "keep_latest_rows", None, schemas.LAST_COMMIT)
    export_csv(kept, out or fresh_dir(spark, "keep_latest_rows"))
    return kept


def last_commit_with_language(spark: SparkSession, root: str) -> DataFrame:
    """Stored languages joined to stored latest commits on the exact name."""
    langs = src.langs(spark, root)
    last = src.last_commit(spark, root)
    return langs.select("repo_name", "lang", "bytes").join(
        last.select("repo_name", "date"), "repo_name"
    ).select("repo_name", "lang", "bytes", "date")


def daily_commit_totals(spark: SparkSession, root: str) -> DataFrame:
    """Pairs and byte sums per day over stored languages joined to latest commits."""
    pairs = last_commit_with_language(spark, root).where(F.col("date").isNotNull())
    return pairs.groupBy("date").agg(
        F.count(F.lit(1)).alias("count"), F.sum("bytes").alias("bytes")
    )


def load_languages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append each record's first-listed language to ``langs`` with new ids.

    Records whose first size is not numeric are dropped; full names are kept.
    """
    first = L.first_languages(src.repo_languages(spark, root)).where(F.col("bytes").isNotNull())
    snapshot = T.append_with_ids(src.langs(spark, root), first, ("repo_name", "lang", "bytes"))
    return _snapshot(spark, snapshot, "load_languages", out, schemas.LANGS)


def load_file_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Create an empty ``fileids`` table, then fill it with one row per listed file."""
    base = out or fresh_dir(spark, "load_file_ids")
    create_empty_table(spark, schemas.FILE_IDS, f"{base}/fileids")
    rows = T.assign_ids(Fi.file_id_rows(src.file_listing(spark, root)), 0)
    write_snapshot(rows.select("id", "repo_name", "fileid"), f"{base}/fileids", mode="append")
    return spark.read.schema(schemas.FILE_IDS).parquet(f"{base}/fileids")


def rebuild_base_tables(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Build the four base tables anew from the raw exports and put them in place of those in ``folder``.

    ``last_commit``, ``all_commits_day``, ``langs`` and ``fileids`` are replaced or created.
    Returns the rows of all four as stored, with ``table_name`` and null where a table lacks a column.
    """
    use_utc(spark)
    accepted = I.accepted_commits(src.commit_lines(spark, root), keys=(), fields=("repo_name", "date"))
    days = _snapshot(spark, A.repo_daily_commits(accepted), "repo_days", None, "repo_name string, date date, commits bigint")
    tables = {
        "last_commit": (days.groupBy("repo_name").agg(F.max("date").alias("date")), schemas.LAST_COMMIT),
        "all_commits_day": (days, schemas.REPO_DAILY_COMMITS),
        "langs": (L.first_languages(src.repo_languages(spark, root)).where("bytes is not null"), schemas.LANGS),
        "fileids": (Fi.file_id_rows(src.file_listing(spark, root)), schemas.FILE_IDS),
    }
    rows = spark.createDataFrame([], BASE_TABLE_ROWS)
    for name, (new, schema) in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        columns = [column.split()[0] for column in schema.split(", ")]
        replace_table(T.assign_ids(new, 0).select(*columns), path)
        stored = spark.read.schema(schema).parquet(path).withColumn("table_name", F.lit(name))
        rows = rows.unionByName(stored, allowMissingColumns=True)
    return rows


def files_with_language(spark: SparkSession, root: str) -> DataFrame:
    """Each listed file with its repository's stored language (null when unknown)."""
    return Fi.files_with_language(src.file_listing(spark, root), src.langs(spark, root))


def files_per_language(spark: SparkSession, root: str) -> DataFrame:
    """Files and repositories per stored language."""
    return Fi.files_per_language(src.file_listing(spark, root), src.langs(spark, root))


def dominant_language(spark: SparkSession, root: str) -> DataFrame:
    """Each language record's largest language."""
    return L.dominant_languages(src.repo_languages(spark, root))


def first_language(spark: SparkSession, root: str) -> DataFrame:
    """Each language record's first-listed language."""
    return L.first_languages(src.repo_languages(spark, root))


def language_short_names(spark: SparkSession, root: str) -> DataFrame:
    """First-listed language cut to its first word."""
    return L.short_language_names(src.repo_languages(spark, root))


def ingest_languages(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed language entry with numeric sizes."""
    return L.flatten_languages(src.repo_languages(spark, root))


def duplicate_language_records(spark: SparkSession, root: str) -> DataFrame:
    """Repositories listed more than once in the language export."""
    return L.duplicate_language_records(src.repo_languages(spark, root))


def repos_per_language(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows per language, alphabetical ignoring case."""
    return L.repos_per_language(src.langs(spark, root))


def top_languages(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` most common stored languages."""
    return L.top_languages(src.langs(spark, root), k)


def list_repo_languages(spark: SparkSession, root: str) -> DataFrame:
    return Lk.list_repo_languages(src.langs(spark, root))


def repos_by_language(spark: SparkSession, root: str, lang: str = "Python") -> DataFrame:
    return Lk.repos_by_language(src.langs(spark, root), lang)


def language_of_repo(spark: SparkSession, root: str, slug: str = "stonebridge-sys--kernel-tree") -> DataFrame:
    return Lk.language_of_repo(src.langs(spark, root), slug)


def repos_by_last_commit_day(
    spark: SparkSession, root: str, day: dt.date | str = "2017-12-11"
) -> DataFrame:
    use_utc(spark)
    return Lk.repos_by_last_commit_day(src.last_commit(spark, root), day)


def last_commit_by_name(
    spark: SparkSession, root: str, name: str = "amberquiet-4x/theme-83"
) -> DataFrame:
    return Lk.last_commit_by_name(src.last_commit(spark, root), name)


def last_commit_by_slug(
    spark: SparkSession, root: str, slug: str = "amberquiet-4x--theme-83"
) -> DataFrame:
    return Lk.last_commit_by_slug(src.last_commit(spark, root), slug)


def commit_by_id(spark: SparkSession, root: str, row_id: int = 3) -> DataFrame:
    return Lk.commit_by_id(src.last_commit(spark, root), row_id)


def write_langs_to_database(
    spark: SparkSession, root: str, url: str, table: str = "langs", properties: dict | None = None
) -> DataFrame:
    """Append the ``langs`` table to a database table in batches and read it back."""
    from commitscope.sinks.jdbc import append_table
    from commitscope.sources.jdbc import read_table as read_jdbc

    append_table(src.langs(spark, root), url, table, properties=properties)
    return read_jdbc(spark, url, table, properties=properties)


def read_last_commit_from_database(
    spark: SparkSession, root: str, url: str, table: str = "last_commit", properties: dict | None = None
) -> DataFrame:
    """Store ``last_commit`` in a database table, then read it whole in parallel ranges of id."""
    from commitscope.sinks.jdbc import append_table
    from commitscope.sources.jdbc import read_table as read_jdbc

    append_table(src.last_commit(spark, root), url, table, properties=properties)
    return read_jdbc(spark, url, table, key="id", properties=properties)
