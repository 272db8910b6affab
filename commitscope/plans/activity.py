"""Ingest and activity jobs over a dataset folder: parse, extract, count and fold commits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from commitscope import schemas
from commitscope.functions.commits import utc_day
from commitscope.functions.languages import REPORT_LANGUAGES
from commitscope.operators import activity as A
from commitscope.operators import ingest as I
from commitscope.operators import languages as L
from commitscope.operators import tables as T
from commitscope.session import fresh_dir, use_utc
from commitscope.sinks.files import subfolders, write_and_read, write_once, write_snapshot, write_text
from commitscope.sources import shards
from commitscope.sources import tables as src


def _lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return src.commit_lines(spark, root)


def _accepted(spark: SparkSession, root: str, fields=("repo_name", "ts", "date")) -> DataFrame:
    return I.accepted_commits(_lines(spark, root), keys=(), fields=fields)


def ingest_commits(spark: SparkSession, root: str) -> DataFrame:
    """Every commit line parsed into repository and committer time, rejects with a reason."""
    return I.ingest_commits(_lines(spark, root))


def shard_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines read, accepted and rejected per shard, for validating an ingest run."""
    return I.shard_line_counts(_lines(spark, root))


def read_shard_range(spark: SparkSession, root: str, first: int = 0, last: int = 10**12 - 1) -> DataFrame:
    """The lines of the shards numbered ``first`` to ``last`` (inclusive), unchanged."""
    return shards.shard_range(_lines(spark, root), first, last)


def _parsed(lines: DataFrame, keys: str) -> DataFrame:
    """Each line's ``keys`` and parse; the text is kept for rejected lines only."""
    names = [key.split()[0] for key in keys.split(", ")]
    text = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return I.fence(I.parse_commits(lines, carry=("value",), keys=names)).select(*names, "repo_name", "seconds", "reason", text)


def extract_commits(
    spark: SparkSession, root: str, out: str | None = None, pairs: bool = False
) -> DataFrame:
    """Reduce the raw export to the narrow commits table, rejected lines kept apart.

    Writes ``<out>/lines`` (Parquet), where ``table=commits`` holds accepted lines,
    partitioned by month for pruning, and ``table=quarantine`` the others; with ``pairs``
    also ``<out>/epoch_pairs`` text.  Lines are parsed, shuffled and written once, and
    both tables appear together.  A rerun after a stop writes what is missing.  Returns
    the stored commits table.
    """
    base = out or fresh_dir(spark, "extract_commits")
    return _write_extract(_parsed(_lines(spark, root), "shard string, line_no bigint"), base, pairs)


def extract_shard_files(spark: SparkSession, folder: str, out: str | None = None, pairs: bool = False) -> DataFrame:
    """:func:`extract_commits` over a folder of raw JSON shard files, lines numbered within their file.

    Numbering needs every line's place first, so the parse is stored in between.
    """
    use_utc(spark)
    base, keys = out or fresh_dir(spark, "extract_shard_files"), "shard string, block bigint, row bigint"
    parsed = _parsed(shards.read_shard_files(spark, folder), keys)
    schema = f"{keys}, repo_name string, seconds bigint, reason string, value string"
    return _write_extract(shards.number_lines(write_and_read(parsed, fresh_dir(spark, "parsed_commits"), schema)), base, pairs)


def _write_extract(parsed: DataFrame, base: str, pairs: bool) -> DataFrame:
    """Write the commits and quarantine tables and, if asked for, pair text under ``base``."""
    date = utc_day(F.col("seconds"))
    lines = parsed.select(
        "shard", "line_no", "repo_name", F.timestamp_seconds("seconds").alias("ts"), date.alias("date"), "reason", "value",
        F.when(F.col("reason").isNull(), "commits").otherwise("quarantine").alias("table"),
        F.when(F.col("reason").isNull(), F.trunc(date, "month")).alias("month"),
    )
    # Rebalance by month: adaptive execution cuts each month into pieces of
    # the advisory size (and merges small ones), so a month becomes a few
    # well-sized files however large it is, not one file per task.
    write_once(lines.hint("rebalance", "table", "month"), f"{base}/lines", partition_by=("table", "month"))
    commits = stored_commits(parsed.sparkSession, base)
    if pairs:
        write_text(I.epoch_pair_lines(commits.withColumn("seconds", F.unix_seconds("ts"))), f"{base}/epoch_pairs")
    return commits


def _stored_lines(spark: SparkSession, base: str, table: str) -> DataFrame:
    schema = f"{schemas.COMMITS}, reason string, value string, table string, month date"
    return spark.read.schema(schema).parquet(f"{base}/lines").where(F.col("table") == table)


def stored_commits(spark: SparkSession, base: str) -> DataFrame:
    """The commits table that :func:`extract_commits` wrote under ``base``."""
    return _stored_lines(spark, base, "commits").select("shard", "line_no", "repo_name", "ts", "date")


def quarantined_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines that :func:`extract_commits` rejected, each with its ``reason`` and text."""
    return _stored_lines(spark, base, "quarantine").select("shard", "line_no", "reason", "value")


def commits_with_language(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted commit with its repository's dominant language and size."""
    languages = L.dominant_languages(src.repo_languages(spark, root))
    accepted = I.accepted_commits(_lines(spark, root), fields=("repo_name", "date"))
    return A.commits_with_language(accepted, languages)


def repo_daily_commits(spark: SparkSession, root: str) -> DataFrame:
    """Commits per repository and UTC day."""
    return A.repo_daily_commits(_accepted(spark, root, ("repo_name", "date")))


def last_commit_per_repo(spark: SparkSession, root: str) -> DataFrame:
    """Latest committer time of every repository."""
    return A.last_commit_per_repo(_accepted(spark, root))


def repo_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """First and latest commit, commits and active days per repository."""
    return A.repo_activity_summary(_accepted(spark, root))


def unmatched_commit_repos(spark: SparkSession, root: str) -> DataFrame:
    """Repositories with commits but no language record (dropped by the share reports)."""
    accepted = _accepted(spark, root, ("repo_name",))
    return A.unmatched_commit_repos(accepted, src.repo_languages(spark, root))


def read_epoch_pairs(spark: SparkSession, root: str, observation: Observation | None = None) -> DataFrame:
    """``(repo,seconds)`` lines read back as ``repo_name, ts``.

    Rejected lines are counted while the lines are read: pass an
    ``Observation`` to receive ``lines`` and ``rejected`` after the first
    action on the result (a new one named ``epoch_pairs`` is used otherwise).
    """
    use_utc(spark)
    observation = observation or Observation("epoch_pairs")
    return I.epoch_pairs(src.epoch_lines(spark, root), observation).select("repo_name", "ts")


def read_dated_pairs(spark: SparkSession, root: str) -> DataFrame:
    """``(repo,M-d-yyyy)`` lines read back as ``repo_name, date``."""
    return I.dated_pairs(src.day_lines(spark, root))


def write_epoch_pairs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write accepted commits as ``(repo,seconds)`` text in ten files; return the lines read back."""
    path = out or fresh_dir(spark, "write_epoch_pairs")
    write_text(I.epoch_pair_lines(_accepted(spark, root, ("repo_name", "seconds"))), path, parts=10)
    return spark.read.text(path)


def write_dated_pairs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write accepted commits as ``(repo,MM-dd-yyyy)`` text; return the lines read back."""
    path = out or fresh_dir(spark, "write_dated_pairs")
    write_text(I.dated_pair_lines(_accepted(spark, root, ("repo_name", "date"))), path)
    return spark.read.text(path)


def load_repo_daily_commits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the ``all_commits_day`` table from ``(repo,seconds)`` lines; unparsable lines rejected."""
    use_utc(spark)
    path = out or fresh_dir(spark, "load_repo_daily_commits")
    daily = A.repo_daily_commits(I.epoch_pairs(src.epoch_lines(spark, root)))
    table = T.assign_ids(daily, 0).select("id", "repo_name", "date", "commits")
    write_snapshot(table, path)
    return spark.read.schema(schemas.REPO_DAILY_COMMITS).parquet(path)


def build_last_commit_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fold the accepted commits into the stored last-commit table as a new snapshot."""
    path = out or fresh_dir(spark, "build_last_commit_table")
    days = _accepted(spark, root, ("repo_name", "date")).groupBy("repo_name").agg(F.max("date").alias("date"))
    days = write_and_read(days, fresh_dir(spark, "last_days"), "repo_name string, date date")  # read twice below
    snapshot = T.fold_last_commit(src.last_commit(spark, root), days)
    write_snapshot(snapshot.select("id", "repo_name", "date"), path)
    return spark.read.schema(schemas.LAST_COMMIT).parquet(path)


SHARD_ACTIVITY = "shard string, lang string, date date, bytes bigint, per_lang bigint"


def _shard_names(rows: DataFrame) -> list[str]:
    return [r["shard"] for r in rows.select("shard").distinct().orderBy("shard").collect()]


def _stored_shards(spark: SparkSession, folder: str) -> DataFrame | None:
    """What all complete runs stored in ``folder``, or None."""
    runs = [f"{folder}/{run}" for run in subfolders(spark, folder)]
    return spark.read.schema(SHARD_ACTIVITY).parquet(*runs) if runs else None


def _store_shards(rows: DataFrame, names: list[str], folder: str) -> None:
    """Add ``rows`` to ``folder`` and, for each of ``names``, a row without a language that marks the shard as done."""
    marks = rows.sparkSession.createDataFrame([(name,) for name in names], "shard string")
    rows = rows.unionByName(marks, allowMissingColumns=True).select("shard", "lang", "date", "bytes", "per_lang")
    write_once(rows, f"{folder}/run={uuid.uuid4().hex}")


def _stored_rounds(spark: SparkSession, base: str) -> DataFrame | None:
    chains = subfolders(spark, f"{base}/rounds")
    return _stored_shards(spark, f"{base}/rounds/{chains[-1]}") if chains else None


def daily_activity_after(spark: SparkSession, base: str, shard: str | None = None) -> DataFrame:
    """The running table that :func:`fold_daily_batches` stored under ``base``, as it stood after ``shard`` or after the last one."""
    return A.running_table(_stored_rounds(spark, base).where("lang is not null"), "shard", shard)


def fold_daily_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fold per-shard daily language aggregates into a running table, shard by shard.

    Each batch is one shard.  The aggregate of every shard not yet stored
    (rows per report language and UTC day, for that shard alone) is computed
    in one parallel pass grouped by shard and stored under ``<out>/batches``.
    Round ``k`` then adds shard ``k``'s aggregate to the running table of round
    ``k-1`` by language and day.  A round changes few days, so only these are
    stored, with their new totals, and all new rounds are worked out and stored
    together under ``<out>/rounds``: neither the jobs nor the rows written for a
    round grow with the rounds before it.  :func:`daily_activity_after` reads the
    table as it stood after a round.

    A restart with the same ``out`` reuses the stored aggregates and goes on after
    the last stored round, so no batch is counted twice.  When a shard arrives late
    but sorts earlier, or is gone, a new chain of rounds is made from the stored
    aggregates.  The final table equals the same aggregate over all shards at once.
    """
    base = out or fresh_dir(spark, "fold_daily_batches")
    lines = _lines(spark, root)
    languages_path = f"{base}/languages"
    dominant = L.dominant_languages(src.repo_languages(spark, root))
    write_once(dominant.where(F.col("lang").isin(list(REPORT_LANGUAGES))), languages_path)
    languages = spark.read.schema("repo_name string, lang string, bytes bigint").parquet(languages_path)

    names = _shard_names(lines)
    if not names:
        return spark.createDataFrame([], schemas.DAILY_ACTIVITY)
    stored = _stored_shards(spark, f"{base}/batches")
    covered = set() if stored is None else set(_shard_names(stored))
    missing = [n for n in names if n not in covered]
    if missing:
        new = lines.where(F.col("shard").isin(missing)) if covered else lines
        accepted = I.accepted_commits(new, keys=("shard",), fields=("repo_name", "date"))
        counts = accepted.groupBy("shard", "repo_name", "date").agg(F.count(F.lit(1)).alias("commits"))
        per_shard = counts.join(languages, "repo_name").groupBy("shard", "lang", "date").agg(
            F.sum(F.col("commits") * F.col("bytes")).alias("bytes"), F.sum("commits").alias("per_lang")
        )
        _store_shards(per_shard, missing, f"{base}/batches")

    rounds, chains = _stored_rounds(spark, base), len(subfolders(spark, f"{base}/rounds"))
    done = [] if rounds is None else _shard_names(rounds)
    if done != names:
        batches = _stored_shards(spark, f"{base}/batches").where("lang is not null")
        if not covered <= set(names):
            batches = batches.join(spark.createDataFrame([(name,) for name in names], "shard string"), "shard", "left_semi")
        if done and done == names[: len(done)]:
            running = daily_activity_after(spark, base).withColumn("shard", F.lit(done[-1]))
            folded = A.merge_daily_aggregates(running, batches.where(F.col("shard") > done[-1]), "shard").where(F.col("shard") > done[-1])
            _store_shards(folded, names[len(done) :], f"{base}/rounds/chain={chains - 1:06d}")
        else:
            _store_shards(A.merge_daily_aggregates(None, batches, "shard"), names, f"{base}/rounds/chain={chains:06d}")
    return daily_activity_after(spark, base)


def reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Rejected commit lines per shard and reason, for checking an export."""
    return I.reject_reasons(_lines(spark, root))


def duplicate_commits(spark: SparkSession, root: str) -> DataFrame:
    """Commit ids exported more than once, with their line, shard and repository counts."""
    accepted = I.accepted_commits(_lines(spark, root), keys=("shard",), fields=("commit", "repo_name"))
    return I.duplicate_commits(accepted.where(F.col("commit").isNotNull()))


def language_coverage_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's accepted commits whose repository has a language record."""
    accepted = _accepted(spark, root, ("repo_name", "date"))
    return A.language_coverage(accepted, src.repo_languages(spark, root))
