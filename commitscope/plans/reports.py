"""Language-share reports over a dataset folder.

Each job takes the session and the folder holding the input tables and returns
the report as a DataFrame.  Jobs whose report is delivered as a file also
write it (to ``out`` or to a new folder under the shared work folder) and
return what was written.

Commit-share reports follow one plan: parse and accept commit lines, reduce
them to commits per repository and month (combined map-side, which tames the
hot repository), join the per-repository language, sum per language and month,
and divide by the month's total with a window over that small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitscope import schemas
from commitscope.functions.commits import month_start
from commitscope.functions.languages import REPORT_LANGUAGES, SELECTED_LANGUAGES
from commitscope.operators import activity as A
from commitscope.operators import ingest as I
from commitscope.operators import languages as L
from commitscope.operators import share as S
from commitscope.plans.activity import extract_commits
from commitscope.session import fresh_dir, use_utc
from commitscope.sinks.files import csv_reader, export_csv, write_and_read, write_report_csv
from commitscope.sources import tables as src

REPORT_ORDER = ("date", "lang")


def _accepted(spark: SparkSession, root: str, fields=("repo_name", "date")) -> DataFrame:
    use_utc(spark)
    return I.accepted_commits(src.commit_lines(spark, root), keys=(), fields=fields)


def _dominant(spark: SparkSession, root: str) -> DataFrame:
    return L.dominant_languages(src.repo_languages(spark, root))


def _first(spark: SparkSession, root: str) -> DataFrame:
    return L.first_languages(src.repo_languages(spark, root))


def commit_share(accepted: DataFrame, languages: DataFrame, keep=REPORT_LANGUAGES) -> DataFrame:
    """Monthly commit share per language among ``keep`` (``None`` keeps all languages)."""
    return S.monthly_share(A.monthly_language_activity(accepted, languages, keep))


def _deliver_csv(spark: SparkSession, report: DataFrame, job: str, out, schema: str) -> DataFrame:
    """Write a bounded report as one header-less CSV file and return what was written."""
    path = out or fresh_dir(spark, job)
    write_report_csv(report, path, sort_by=REPORT_ORDER)
    return csv_reader(spark, schema).csv(path)


def _deliver_export(spark: SparkSession, report: DataFrame, job: str, out, schema: str) -> DataFrame:
    """Store a bounded report, export it as one CSV file with a header, and return the stored rows."""
    stored = write_and_read(report, f"{fresh_dir(spark, job)}/rows", schema)
    export_csv(stored, out or fresh_dir(spark, job), single_file=True, sort_by=REPORT_ORDER)
    return stored


def monthly_language_share(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flagship: each month's share of commits among the ten report languages.

    Uses each repository's dominant (largest) language; writes the report as one
    CSV file without header to a path that must not exist yet.
    """
    report = commit_share(_accepted(spark, root), _dominant(spark, root))
    return _deliver_csv(spark, report, "monthly_language_share", out, schemas.MONTHLY_SHARE)


def monthly_language_share_frame(spark: SparkSession, root: str) -> DataFrame:
    """The flagship report as a DataFrame, without writing it."""
    return commit_share(_accepted(spark, root), _dominant(spark, root))


def monthly_first_language_share(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The flagship share with each repository's first-listed language."""
    report = commit_share(_accepted(spark, root), _first(spark, root))
    return _deliver_csv(spark, report, "monthly_first_language_share", out, schemas.MONTHLY_SHARE)


def monthly_share_from_epoch_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The flagship share from ``(repo,seconds)`` lines of an earlier extraction run."""
    use_utc(spark)
    commits = I.epoch_pairs(src.epoch_lines(spark, root))
    report = commit_share(commits, _dominant(spark, root))
    return _deliver_csv(spark, report, "monthly_share_from_epoch_lines", out, schemas.MONTHLY_SHARE)


def monthly_share_all_languages(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of every dominant language, no language filter."""
    return commit_share(_accepted(spark, root), _dominant(spark, root), keep=None)


def preview_monthly_share(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    """The first ``rows`` rows of the flagship report ordered by date, then language."""
    report = monthly_language_share_frame(spark, root)
    return report.orderBy(*REPORT_ORDER).limit(rows)


def daily_language_activity(spark: SparkSession, root: str) -> DataFrame:
    """Commits and commit-weighted bytes per dominant language and UTC day."""
    return A.daily_language_activity(_accepted(spark, root), _dominant(spark, root))


def monthly_commit_totals(spark: SparkSession, root: str) -> DataFrame:
    """Commits in the ten report languages per calendar month, in calendar order."""
    return A.monthly_totals(_accepted(spark, root), _dominant(spark, root), REPORT_LANGUAGES)


def monthly_language_rank(spark: SparkSession, root: str) -> DataFrame:
    """Languages ranked within each month by commits (ties share a rank)."""
    return S.rank_in_month(monthly_share_all_languages(spark, root))


def share_change_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Change of each language's share against the previous calendar month."""
    return S.share_change(monthly_language_share_frame(spark, root))


def language_share_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of each language's monthly share."""
    return S.share_trend(monthly_language_share_frame(spark, root))


def share_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Months where a language's share peaks."""
    return S.share_peaks(S.main_period(monthly_language_share_frame(spark, root)))


def trend_duration(spark: SparkSession, root: str) -> DataFrame:
    """How long each language's rise or fall in monthly share lasts."""
    return S.trend_runs(S.main_period(monthly_language_share_frame(spark, root)))


def language_share_forecast(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Linear forecast of each language's monthly share for the next months."""
    return S.share_forecast(S.main_period(monthly_language_share_frame(spark, root)), horizon)


def approx_active_repos_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active repositories per month and dominant language."""
    return A.approx_active_repos(_accepted(spark, root), _dominant(spark, root))


def approx_distinct_commits_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines and approximate distinct commits per month."""
    return A.approx_distinct_commits(_accepted(spark, root, ("commit", "date")))


def last_commit_share(latest: DataFrame, languages: DataFrame) -> DataFrame:
    """Share of each language among repositories whose latest commit falls in a month.

    ``latest`` has one row per repository with its latest ``date``.
    """
    months = latest.select("repo_name", month_start(F.col("date")).alias("date"))
    joined = months.join(languages.select("repo_name", "lang", "bytes"), "repo_name")
    per_lang = joined.groupBy("date", "lang").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("per_lang")
    )
    return S.monthly_share(per_lang)


def publish_trend_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Extract the commits once and publish every monthly language report from the stored commits.

    Writes ``<out>/extract`` (accepted and rejected lines) and one CSV folder for
    each report, none of which may exist yet.  Returns all reports' rows:
    ``report, date, lang, bytes, per_lang, total, percents``.
    """
    base = out or fresh_dir(spark, "publish_trend_reports")
    reports = reports_from_commits(extract_commits(spark, root, f"{base}/extract"), src.repo_languages(spark, root))
    rows = None
    for name, report in reports.items():
        named = report.select(F.lit(name).alias("report"), "date", "lang", "bytes", "per_lang", "total", "percents")
        rows = named if rows is None else rows.unionByName(named)
    stored = write_and_read(rows, f"{base}/rows", f"report string, {schemas.MONTHLY_SHARE}")
    for name in reports:
        export_csv(stored.where(F.col("report") == name).drop("report"), f"{base}/{name}", single_file=True, sort_by=REPORT_ORDER)
    return stored


def reports_from_commits(commits: DataFrame, records: DataFrame) -> dict[str, DataFrame]:
    """The monthly language reports by name, from stored commits and the language export."""
    first = L.first_languages(records)
    last = last_commit_share(A.last_commit_per_repo(commits), first)
    return {
        "monthly_language_share": commit_share(commits, L.dominant_languages(records)),
        "monthly_first_language_share": commit_share(commits, first),
        "last_commit_language_share": last,
        "selected_language_share": S.rebase_share(last, SELECTED_LANGUAGES).withColumnRenamed("percent", "percents"),
        "report_languages": last.where(F.col("lang").isin(list(SELECTED_LANGUAGES))),
    }


def last_commit_language_share_frame(spark: SparkSession, root: str) -> DataFrame:
    latest = A.last_commit_per_repo(_accepted(spark, root, ("repo_name", "ts", "date")))
    return last_commit_share(latest, _first(spark, root))


def last_commit_language_share(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Last-commit share per first-listed language, all languages; exported as CSV with header."""
    report = last_commit_language_share_frame(spark, root)
    return _deliver_export(spark, report, "last_commit_language_share", out, schemas.MONTHLY_SHARE)


def selected_language_share(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The last-commit share cut to nine languages, shares recomputed over the kept rows."""
    report = S.rebase_share(last_commit_language_share_frame(spark, root), SELECTED_LANGUAGES)
    return _deliver_export(spark, report, "selected_language_share", out, schemas.SELECTED_SHARE)


def yearly_language_share(spark: SparkSession, root: str) -> DataFrame:
    """Each UTC year's share of commits among the ten report languages (dominant language)."""
    activity = A.yearly_language_activity(_accepted(spark, root), _dominant(spark, root), REPORT_LANGUAGES)
    return S.share_of_month(activity, period="year").select(
        "year", "lang", "bytes", "per_lang", "total", "percents"
    )


def top_repositories(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most active repositories by accepted commits, with their dominant language."""
    return A.top_repositories(_accepted(spark, root, ("repo_name",)), _dominant(spark, root), k)
