"""Writers: reports, exports, pair text and table snapshots.

Snapshots are written to a new folder and never over the table being read.
Small bounded reports (one row per month and language) go to a single CSV
file; tables that grow with the data are written in parallel, one file per
task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader

# CSV text keeps leading and trailing blanks of values ('go ' is not 'go').
CSV_KEEP_BLANKS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same partitions twice (id
    assignment).  A reliable checkpoint survives a lost executor, unlike a
    local one.
    """
    from commitscope.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_report_csv(report: DataFrame, path: str, sort_by=None) -> None:
    """Write a bounded report as one CSV file without header; fail if ``path`` exists."""
    single = report.repartition(1)
    if sort_by:
        single = single.sortWithinPartitions(*sort_by)
    single.write.mode("errorifexists").options(**CSV_KEEP_BLANKS).csv(path)


def export_csv(df: DataFrame, path: str, single_file: bool = False, sort_by=()) -> None:
    """Export a table as CSV with a header line per file; fail if ``path`` exists."""
    out = df.repartition(1) if single_file else df
    out = out.sortWithinPartitions(*sort_by) if sort_by else out
    out.write.mode("errorifexists").options(**CSV_KEEP_BLANKS).option("header", True).csv(path)


def csv_reader(spark, schema: str, header: bool = False) -> DataFrameReader:
    """A CSV reader for files written here: declared schema, blanks kept."""
    return spark.read.schema(schema).options(**CSV_KEEP_BLANKS).option("header", header)


def write_text(lines: DataFrame, path: str, parts: int | None = None) -> None:
    """Write a one-column ``value`` DataFrame as text files, optionally in ``parts`` files."""
    out = lines.repartition(parts) if parts else lines
    out.write.mode("errorifexists").text(path)


def write_snapshot(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table snapshot as Parquet to ``path``, which must not exist unless ``mode`` is ``append``."""
    df.write.mode(mode).parquet(path)


def write_and_read(df: DataFrame, path: str, schema: str) -> DataFrame:
    """Write a new snapshot and return its rows from the files."""
    write_snapshot(df, path)
    return df.sparkSession.read.schema(schema).parquet(path)


def write_once(df: DataFrame, path: str, partition_by=()) -> None:
    """Write ``df`` to ``path`` unless a finished write is there already.

    The files appear under ``path`` only when all are written, so a rerun after
    a stop neither repeats nor misses rows, and nothing is ever replaced.  What a
    stopped run leaves has a hidden name that readers pass over.
    """
    spark = df.sparkSession
    if is_complete(spark, path):
        return
    started = beside(path)
    df.write.partitionBy(*partition_by).parquet(started)
    if not move(spark, started, path):
        raise FileExistsError(f"{path} exists and is not a finished table")


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the table at ``path``, in place of the one that may be there.

    The old table is moved aside once the new one is complete, under a hidden name
    beside it.  It is never deleted, so ``df`` may even read from it.
    """
    spark, started, aside = df.sparkSession, beside(path), beside(path)
    df.write.parquet(started)
    moved = move(spark, path, aside)
    if not move(spark, started, path):
        if moved:
            move(spark, aside, path)  # does nothing where another job's table is in place
        raise FileExistsError(f"the new table could not take the place of {path}")


def beside(path: str) -> str:
    """A new hidden name in the same folder."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    return f"{folder}/_{name}-{uuid.uuid4().hex}"


def move(spark, source: str, target: str) -> bool:
    """Rename a folder; false where there is none or the target exists."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    old, new = hadoop.Path(source), hadoop.Path(target)
    files = new.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(old) and not files.exists(new) and files.rename(old, new)


def subfolders(spark, path: str) -> list[str]:
    """Names of the folders in ``path`` that readers see, in order; none where it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath().getName() for status in files.listStatus(folder) if status.isDirectory()] if files.exists(folder) else []
    return sorted(name for name in found if not name.startswith(("_", ".")))


def create_empty_table(spark, schema, path: str) -> None:
    """Create an empty Parquet table with ``schema`` at a new ``path``."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def is_complete(spark, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def create_tables(spark, folder: str) -> dict:
    """Create the empty base tables ``langs``, ``last_commit``, ``fileids`` and
    ``all_commits_day`` under ``folder`` with their declared schemas.

    Fails if any of them exists already; nothing is dropped.  Returns the
    table paths by name.
    """
    from commitscope import schemas

    tables = {
        "langs": schemas.LANGS,
        "last_commit": schemas.LAST_COMMIT,
        "fileids": schemas.FILE_IDS,
        "all_commits_day": schemas.REPO_DAILY_COMMITS,
    }
    paths = {}
    for name, schema in tables.items():
        paths[name] = f"{folder.rstrip('/')}/{name}"
        create_empty_table(spark, schema, paths[name])
    return paths
