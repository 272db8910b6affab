"""Structured Streaming versions of the ingest and activity jobs.

Commit shards arrive as files in a landing folder (Parquet with ``shard,
line_no, value``, one folder per shard).  Every job reads them with the file
stream source, keeps its progress in a checkpoint folder, and can be stopped
and restarted at any time:

* output written by a micro-batch is keyed by the batch id and written
  once: a replayed batch finds its output finished and adds nothing;
* keyed tables that grow with the data (latest commit per repository, counts
  per repository and day) are change logs: each micro-batch writes only the
  keys it changed, under ``batch=<id>``, and readers take each key's row from
  its newest batch (merge on read); :func:`compact_changes` folds the log into
  a base snapshot;
* the small running monthly aggregate is kept as versioned snapshots
  ``v=<batch id>``; batch ``n`` builds version ``n`` from the newest version
  below ``n``, and a replay keeps the version that is there.

No watermark is used: late commits (old times in new shards) are never
dropped, they update their own day and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope import schemas
from commitscope.functions.commits import utc_day
from commitscope.functions.languages import REPORT_LANGUAGES
from commitscope.operators import activity as A
from commitscope.operators import ingest as I
from commitscope.operators import share as S
from commitscope.session import use_utc
from commitscope.sinks.files import write_once
from commitscope.sources.tables import spread

LINE_SCHEMA = "shard string, line_no bigint, value string"
VERSION_PREFIX = "v="


def commit_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of commit lines from shard files arriving under ``landing``.

    ``files_per_batch`` bounds the shard files per micro-batch (rate control);
    by default a micro-batch takes every file that has arrived.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(query_builder, checkpoint: str, name: str) -> None:
    """Start a query that processes everything available, wait for it, stop it."""
    query = query_builder.option("checkpointLocation", checkpoint).queryName(name).trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {name} failed: {error}")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _numbered(spark: SparkSession, table: str, prefix: str) -> list[int]:
    """Numbers of the finished folders of ``table`` that are named ``<prefix><number>``, ascending."""
    root, fs = _fs_path(spark, table)
    found = [status.getPath() for status in (fs.listStatus(root) if fs.exists(root) else [])]
    return sorted(
        int(path.getName()[len(prefix):])
        for path in found
        if path.getName().startswith(prefix) and fs.exists(path.suffix("/_SUCCESS"))
    )


def versions(spark: SparkSession, table: str) -> list[int]:
    """Batch ids of the complete snapshot versions of a versioned table, ascending."""
    return _numbered(spark, table, VERSION_PREFIX)


def version_path(table: str, batch_id: int) -> str:
    return f"{table}/{VERSION_PREFIX}{batch_id:012d}"


def previous_version(spark: SparkSession, table: str, schema: str, batch_id: int) -> DataFrame:
    """The newest complete version strictly below ``batch_id`` (empty when none)."""
    older = [v for v in versions(spark, table) if v < batch_id]
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table, older[-1]))


def current_version(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The newest complete version of a versioned table (empty when none)."""
    return previous_version(spark, table, schema, 1 << 62)


# Extract --------------------------------------------------------------------


def stream_extract_commits(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Ingest arriving shards into ``<out>/commits``, rejected lines into ``<out>/quarantine``.

    Each micro-batch appends one partition ``batch=<id>`` to both tables,
    written once, so a replayed batch never duplicates rows.
    """
    use_utc(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = I.fence(I.parse_commits(spread(batch), carry=("value",))).persist()
        try:
            accepted = parsed.where(F.col("reason").isNull()).select(
                "shard", "line_no", "repo_name", "ts",
                utc_day(F.col("seconds")).alias("date"),
            )
            batch_folder = f"batch={batch_id:012d}"
            # Rebalance: files of the advisory size whatever the batch size.
            write_once(accepted.hint("rebalance"), f"{out}/commits/{batch_folder}")
            rejected = parsed.where(F.col("reason").isNotNull()).select(
                "shard", "line_no", "reason", "value"
            )
            write_once(rejected.hint("rebalance"), f"{out}/quarantine/{batch_folder}")
        finally:
            parsed.unpersist()

    stream = commit_line_stream(spark, landing)
    _run(stream.writeStream.foreachBatch(write_batch), checkpoint, "extract_commits")


def read_stream_commits(spark: SparkSession, out: str) -> DataFrame:
    """The commits table written by :func:`stream_extract_commits`."""
    table = spark.read.schema(schemas.COMMITS).parquet(f"{out}/commits")
    return table.select("shard", "line_no", "repo_name", "ts", "date")


# Change logs ----------------------------------------------------------------

BATCH_COLUMN = "batch"
BASE_PREFIX = "base-"


def write_changes(changed: DataFrame, table: str, batch_id: int) -> None:
    """Write the rows a micro-batch changed as its own part of a change log."""
    write_once(changed, f"{table}/{BATCH_COLUMN}={batch_id:012d}")


def read_changes(spark: SparkSession, table: str, schema: str, keys) -> DataFrame:
    """Current rows of a change log: for each key, the row of its newest batch.

    Batches that the newest base covers are not read.  Resolving the newest row is
    an aggregation by key (``max_by``), combined map-side, with no window.
    """
    columns = [c.split()[0] for c in schema.split(", ")]
    covered = _numbered(spark, table, BASE_PREFIX)[-1:]
    parts = [
        spark.read.schema(schema).parquet(f"{table}/{BASE_PREFIX}{last:012d}").withColumn(BATCH_COLUMN, F.lit(last).cast("bigint"))
        for last in covered
    ]
    newer = [b for b in _numbered(spark, table, f"{BATCH_COLUMN}=") if b > max(covered, default=-1)]
    if newer:
        paths = [f"{table}/{BATCH_COLUMN}={b:012d}" for b in newer]
        log = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").option("basePath", table).parquet(*paths)
        parts.append(log.select(*columns, BATCH_COLUMN))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    values = [c for c in columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_changes(spark: SparkSession, table: str, schema: str, keys) -> None:
    """Write the current rows of a change log as a new base, named for the last batch it covers."""
    batches = _numbered(spark, table, f"{BATCH_COLUMN}=")
    if batches:
        write_once(read_changes(spark, table, schema, keys), f"{table}/{BASE_PREFIX}{batches[-1]:012d}")


# Latest commit per repository ------------------------------------------------

LATEST = "repo_name string, ts timestamp, date date"


def stream_last_commit_per_repo(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Maintain ``repo_name, ts, date`` (latest commit per repository) as shards arrive.

    A streaming max per repository keeps the running latest time in the state
    store; each micro-batch receives only the repositories it changed and
    upserts them into the table's change log.  A maximum never moves
    backwards, so late lines cannot lower a repository's latest time.
    """
    use_utc(spark)
    accepted = I.accepted_commits(
        commit_line_stream(spark, landing), keys=(), fields=("repo_name", "ts", "date")
    )
    latest = accepted.groupBy("repo_name").agg(F.max(F.struct("ts", "date")).alias("l")).select(
        "repo_name", F.col("l.ts").alias("ts"), F.col("l.date").alias("date")
    )
    writer = latest.writeStream.outputMode("update").foreachBatch(
        lambda changed, batch_id: write_changes(changed, table, batch_id)
    )
    _run(writer, checkpoint, "last_commit_per_repo")


def read_last_commit_table(spark: SparkSession, table: str) -> DataFrame:
    """The latest-commit table maintained by :func:`stream_last_commit_per_repo`."""
    return read_changes(spark, table, LATEST, ("repo_name",))


# Daily counts per repository --------------------------------------------------

DAILY = "repo_name string, date date, commits bigint"


def stream_repo_daily_commits(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Maintain ``repo_name, date, commits`` as shards arrive, late commits included.

    The running count per repository and day lives in the state store; each
    micro-batch merges the changed counts into the table by ``repo_name`` and
    ``date`` through the change log.
    """
    use_utc(spark)
    accepted = I.accepted_commits(commit_line_stream(spark, landing), keys=(), fields=("repo_name", "date"))
    counts = A.repo_daily_commits(accepted)
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda changed, batch_id: write_changes(changed, table, batch_id)
    )
    _run(writer, checkpoint, "repo_daily_commits")


def read_repo_daily_table(spark: SparkSession, table: str) -> DataFrame:
    """The daily-count table maintained by :func:`stream_repo_daily_commits`."""
    return read_changes(spark, table, DAILY, ("repo_name", "date"))


# Monthly language share --------------------------------------------------------

MONTHLY_ACTIVITY = "date date, lang string, bytes bigint, per_lang bigint"


def stream_monthly_language_activity(
    spark: SparkSession, landing: str, languages: DataFrame, table: str, checkpoint: str, keep=REPORT_LANGUAGES
) -> None:
    """Keep the running per-month, per-language commit counts up to date as shards arrive.

    Each micro-batch is reduced to commits per repository and month, joined to
    the (static) repository languages, summed per language and month, and
    added to the previous version of the running table.  The running counts live
    in the checkpoint; ``table`` receives a copy of each version for readers.  A
    table made with another checkpoint is refused.
    """
    use_utc(spark)
    running = f"{checkpoint}/running"
    if bool(versions(spark, table)) and not versions(spark, running):
        raise ValueError(f"{table} was made with another checkpoint than {checkpoint}")
    stream = commit_line_stream(spark, landing)

    def fold(batch: DataFrame, batch_id: int) -> None:
        accepted = I.accepted_commits(spread(batch), keys=(), fields=("repo_name", "date"))
        activity = A.monthly_language_activity(accepted, languages, keep)
        previous = previous_version(spark, running, MONTHLY_ACTIVITY, batch_id)
        merged = previous.unionByName(activity.select("date", "lang", "bytes", "per_lang")).groupBy(
            "date", "lang"
        ).agg(F.sum("bytes").alias("bytes"), F.sum("per_lang").alias("per_lang"))
        write_once(merged, version_path(running, batch_id))
        write_once(current_version(spark, running, MONTHLY_ACTIVITY), version_path(table, batch_id))

    _run(stream.writeStream.foreachBatch(fold), checkpoint, "monthly_language_activity")


def monthly_share_from_running_table(spark: SparkSession, table: str) -> DataFrame:
    """The monthly share report computed from the newest running aggregate."""
    return S.monthly_share(current_version(spark, table, MONTHLY_ACTIVITY))
