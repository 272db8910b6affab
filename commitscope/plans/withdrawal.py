"""Activity tables kept in a store, from which withdrawn shards can be taken out again.

A store is a folder of numbered versions.  Each holds the tables ``repo_daily_commits``,
``last_commit_per_repo`` and ``daily_language_activity``, and the shards withdrawn so far.
A version appears whole, by one rename, so a stopped run leaves nothing half done and its
rerun starts from the version before.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope import schemas
from commitscope.functions.languages import REPORT_LANGUAGES
from commitscope.operators import activity as A
from commitscope.operators import ingest as I
from commitscope.operators import languages as L
from commitscope.operators import share as S
from commitscope.operators import withdrawal as W
from commitscope.session import use_utc
from commitscope.sinks.files import beside, move, subfolders, write_and_read, write_report_csv
from commitscope.sources import tables as src

TABLES = {
    "repo_daily_commits": "repo_name string, date date, commits bigint",
    "last_commit_per_repo": "repo_name string, date date",
    "daily_language_activity": schemas.DAILY_ACTIVITY,
}
WITHDRAWN = "shard string"


def current_version(spark: SparkSession, store: str) -> str:
    """The folder of the store's newest version."""
    return f"{store}/{subfolders(spark, store)[-1]}"


def read_store(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The newest version's tables by name, with ``withdrawn_shards``."""
    version = current_version(spark, store)
    return {name: spark.read.schema(schema).parquet(f"{version}/{name}") for name, schema in (TABLES | {"withdrawn_shards": WITHDRAWN}).items()}


def _languages(spark: SparkSession, root: str) -> DataFrame:
    return L.dominant_languages(src.repo_languages(spark, root))


def _daily(lines: DataFrame) -> DataFrame:
    return A.repo_daily_commits(I.accepted_commits(lines, keys=(), fields=("repo_name", "date")))


def _publish(spark: SparkSession, started: str, store: str) -> None:
    target = f"{store}/version-{len(subfolders(spark, store)):06d}"
    if not move(spark, started, target):
        raise FileExistsError(f"{target} was written by another run")


def build_store(spark: SparkSession, root: str, store: str) -> None:
    """Write the first version of ``store`` from all commit lines of the dataset folder ``root``."""
    use_utc(spark)
    started = beside(f"{store}/version")
    daily = write_and_read(_daily(src.commit_lines(spark, root)), f"{started}/repo_daily_commits", TABLES["repo_daily_commits"])
    daily.groupBy("repo_name").agg(F.max("date").alias("date")).write.parquet(f"{started}/last_commit_per_repo")
    activity = A.language_activity(daily, _languages(spark, root)).select("lang", "date", "bytes", "per_lang")
    activity.write.parquet(f"{started}/daily_language_activity")
    spark.createDataFrame([], WITHDRAWN).write.parquet(f"{started}/withdrawn_shards")
    _publish(spark, started, store)


def withdraw_shards(spark: SparkSession, root: str, store: str, shards: Iterable[str]) -> dict[str, DataFrame]:
    """Take ``shards`` out of the store's tables and publish the shares of the months concerned.

    Afterwards the tables are what they would be had the shards never arrived.  Only the
    lines of these shards are read.  Shards withdrawn before are passed over; without any
    others nothing is written.  ``repo_languages`` must be the table that the store was
    built with.

    The new version also holds ``monthly_language_share``, a CSV report of the months that
    lost commits, and ``changed_months``: a month there without a row in the report has
    none left.  Returns the tables as :func:`read_store` does.
    """
    use_utc(spark)
    stored = read_store(spark, store)
    names = spark.createDataFrame([(name,) for name in set(shards)], WITHDRAWN)
    new = [row.shard for row in names.join(stored["withdrawn_shards"], "shard", "left_anti").collect()]
    if not new:
        return stored
    started = beside(f"{store}/version")
    lines = src.read_table(spark, root, "commit_lines", src.COMMIT_LINES).where(F.col("shard").isin(new))
    gone = write_and_read(_daily(src.spread(lines)), f"{started}/_withdrawn_commits", TABLES["repo_daily_commits"])

    daily = W.less(stored["repo_daily_commits"], gone, ("repo_name", "date"), "commits")
    daily = write_and_read(daily, f"{started}/repo_daily_commits", TABLES["repo_daily_commits"])
    W.last_commit_without(stored["last_commit_per_repo"], gone, daily).write.parquet(f"{started}/last_commit_per_repo")
    lost = A.language_activity(gone, _languages(spark, root))
    activity = W.less(stored["daily_language_activity"], lost, ("lang", "date"), "per_lang", ("bytes",))
    activity = write_and_read(activity, f"{started}/daily_language_activity", TABLES["daily_language_activity"])

    month = F.trunc("date", "month")
    months = write_and_read(gone.select(month.alias("date")).distinct(), f"{started}/changed_months", "date date")
    monthly = activity.where(F.col("lang").isin(list(REPORT_LANGUAGES))).withColumn("date", month).join(months, "date")
    report = S.monthly_share(monthly.groupBy("date", "lang").agg(F.sum("bytes").alias("bytes"), F.sum("per_lang").alias("per_lang")))
    write_report_csv(report, f"{started}/monthly_language_share", sort_by=("date", "lang"))
    stored["withdrawn_shards"].unionByName(spark.createDataFrame([(name,) for name in new], WITHDRAWN)).write.parquet(f"{started}/withdrawn_shards")
    _publish(spark, started, store)
    return read_store(spark, store)


def all_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of a store's three tables in one: ``table_name`` and their columns, null where a table lacks one."""
    columns = ("table_name", "repo_name", "lang", "date", "commits", "bytes", "per_lang")
    rows = [tables[name].select(F.lit(name).alias("table_name"), "*") for name in TABLES]
    return rows[0].unionByName(rows[1], allowMissingColumns=True).unionByName(rows[2], allowMissingColumns=True).select(*columns)
