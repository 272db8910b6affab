"""Ingest of raw commit lines and pair text: parse, accept or reject with a reason.

Every line is kept and classified in one narrow projection; nothing is
deduplicated, so a commit exported twice counts twice downstream.  All parsing
is built-in column expressions inside whole-stage code generation.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitscope.functions import commits as C
from commitscope.functions import pairs as P

LINE_KEYS = ("shard", "line_no")
ACCEPTED_FIELDS = ("commit", "repo_name", "seconds", "ts", "date")


def parse_commits(lines: DataFrame, carry: tuple[str, ...] = (), keys=LINE_KEYS) -> DataFrame:
    """``shard, line_no, commit, repo_name, seconds, ts, reason`` for every commit line.

    ``reason`` is ``bad_json`` for a line that is not a JSON object, ``no_repo``
    when the first repository name is missing or empty, ``no_time`` when the
    committer time is unusable, and null for an accepted line.  The ``keys``
    columns and those named in ``carry`` (such as the raw ``value``) are passed
    through; jobs that do not need line keys pass ``keys=()`` so the scan reads
    the line text alone.

    Each parse is its own projection step, so every parse runs once per line;
    the optimizer keeps such non-cheap columns apart instead of inlining them
    into every use (see :func:`fence` for filters).
    """
    keys = (*keys, *carry)
    line = lines.select(*keys, "value", C.parse_line(F.col("value")).alias("objects"))
    nested = line.select(*keys, C.only_object(F.col("objects"), F.col("value")).alias("j"))
    values = nested.select(
        *keys,
        F.col("j").isNotNull().alias("is_object"),
        F.col("j.commit").alias("commit"),
        C.first_repo_name(F.col("j.repo_name")).alias("repo"),
        C.date_seconds(F.col("j.committer.date")).alias("secs"),
    )
    return values.select(
        *keys,
        F.when(F.col("is_object"), F.col("commit")).alias("commit"),
        F.when(F.col("is_object"), F.col("repo")).alias("repo_name"),
        F.when(F.col("is_object"), F.col("secs")).alias("seconds"),
        F.when(F.col("is_object"), F.timestamp_seconds(F.col("secs"))).alias("ts"),
        F.when(~F.col("is_object"), F.lit(C.BAD_JSON))
        .when(F.col("repo").isNull(), F.lit(C.NO_REPO))
        .when(F.col("secs").isNull(), F.lit(C.NO_TIME))
        .alias("reason"),
    )


def fence(parsed: DataFrame) -> DataFrame:
    """Pass rows through a one-element generator so later filters stay above the parse.

    A filter on parsed columns would otherwise be pushed below the projections
    with every JSON parse copied into its condition, parsing lines again.
    """
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def accepted_commits(lines: DataFrame, keys=LINE_KEYS, fields=ACCEPTED_FIELDS) -> DataFrame:
    """``<keys>, <fields>`` of the accepted lines; fields from ``commit, repo_name,
    seconds, ts, date``.

    Only the requested columns pass the filter, so unneeded ones are pruned all
    the way down to the scan.
    """
    parsed = parse_commits(lines, keys=keys)
    raw = [c for c in ("commit", "repo_name") if c in fields]
    fenced = fence(parsed.select(*keys, *raw, "seconds", "reason"))
    derived = {
        "commit": F.col("commit"),
        "repo_name": F.col("repo_name"),
        "seconds": F.col("seconds"),
        "ts": F.timestamp_seconds(F.col("seconds")),
        "date": C.utc_day(F.col("seconds")),
    }
    return fenced.where(F.col("reason").isNull()).select(
        *keys, *[derived[f].alias(f) for f in fields]
    )


def _accepted_with(lines: DataFrame, fields: str, more: dict[str, Column]) -> DataFrame:
    """``repo_name, seconds`` of the accepted lines, and ``more``: expressions over the parsed line ``j``."""
    line = lines.select("value", C.parse_line(F.col("value"), fields).alias("objects"))
    line = line.select(C.only_object(F.col("objects"), F.col("value")).alias("j"))
    parsed = line.select(
        C.first_repo_name(F.col("j.repo_name")).alias("repo_name"),
        C.date_seconds(F.col("j.committer.date")).alias("seconds"),
        *(column.alias(name) for name, column in more.items()),
    )
    return fence(parsed).where("repo_name is not null and seconds is not null")


def _address(email: Column) -> Column:
    """An e-mail address that names a developer; the case of A-Z does not count."""
    return F.translate(C.text_of(email), ascii_uppercase, ascii_lowercase)


def commit_repositories(lines: DataFrame) -> DataFrame:
    """``repo_name, names``: of each accepted line the first repository and all that it lists."""
    names = C.all_repo_names(F.col("j.repo_name"))
    return _accepted_with(lines, C.LINE_FIELDS, {"names": names}).select("repo_name", "names")


def authored_commits(lines: DataFrame) -> DataFrame:
    """``repo_name, date, author`` of the accepted lines whose author has an e-mail address."""
    known = _accepted_with(lines, C.WITH_AUTHOR, {"author": _address(F.col("j.author.email"))})
    return known.where("author is not null").select("repo_name", C.utc_day(F.col("seconds")).alias("date"), "author")


def committed_moments(lines: DataFrame) -> DataFrame:
    """``repo_name, seconds, developer`` of the accepted lines whose committer has an e-mail address."""
    known = _accepted_with(lines, C.WITH_COMMITTER, {"developer": _address(F.col("j.committer.email"))})
    return known.where("developer is not null").select("repo_name", "seconds", "developer")


def commit_messages(lines: DataFrame) -> DataFrame:
    """``repo_name, date, message`` of the accepted lines; ``message`` is null where there is no text."""
    known = _accepted_with(lines, C.WITH_MESSAGE, {"message": C.text_of(F.col("j.message"))})
    return known.select("repo_name", C.utc_day(F.col("seconds")).alias("date"), "message")


def ingest_commits(lines: DataFrame) -> DataFrame:
    """``shard, line_no, repo_name, ts, reason``: one row per line, rejects explained."""
    return parse_commits(lines).select("shard", "line_no", "repo_name", "ts", "reason")


def rejected_commits(lines: DataFrame) -> DataFrame:
    """Quarantine rows: ``shard, line_no, reason, value`` of every rejected line."""
    parsed = fence(parse_commits(lines, carry=("value",))).where(F.col("reason").isNotNull())
    return parsed.select("shard", "line_no", "reason", "value")


def commits_table(lines: DataFrame) -> DataFrame:
    """The narrow stored commits table: ``shard, line_no, repo_name, ts, date``."""
    return accepted_commits(lines).select("shard", "line_no", "repo_name", "ts", "date")


def shard_line_counts(lines: DataFrame) -> DataFrame:
    """Per shard: lines read, accepted and rejected."""
    parsed = parse_commits(lines)
    return parsed.groupBy("shard").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def parse_epoch_pairs(lines: DataFrame) -> DataFrame:
    """``repo_name, seconds, ts, accepted`` for every ``(repo,seconds)`` text line."""
    fields = lines.select(P.pair_fields(F.col("value")).alias("f"))
    parsed = fields.select(
        P.pair_repo(F.col("f")).alias("repo_name"), P.pair_seconds(F.col("f")).alias("seconds")
    )
    return parsed.select(
        "repo_name",
        "seconds",
        F.timestamp_seconds(F.col("seconds")).alias("ts"),
        (F.col("repo_name").isNotNull() & F.col("seconds").isNotNull()).alias("accepted"),
    )


def epoch_pairs(lines: DataFrame, observation=None) -> DataFrame:
    """Accepted ``(repo,seconds)`` lines as ``repo_name, ts, date``; repeats kept.

    With an ``Observation``, the lines read and rejected are counted in the
    same pass (``lines``, ``rejected``), available once an action has run.
    """
    parsed = parse_epoch_pairs(lines)
    if observation is not None:
        parsed = parsed.observe(
            observation,
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~F.col("accepted")).alias("rejected"),
        )
    accepted = parsed.where(F.col("accepted"))
    return accepted.select("repo_name", "ts", C.utc_day(F.col("seconds")).alias("date"))


def dated_pairs(lines: DataFrame) -> DataFrame:
    """Accepted ``(repo,M-d-yyyy)`` lines as ``repo_name, date``; repeats kept."""
    fields = lines.select(P.pair_fields(F.col("value")).alias("f"))
    parsed = fields.select(
        P.pair_repo(F.col("f")).alias("repo_name"), P.pair_day(F.col("f")).alias("date")
    )
    return parsed.where(F.col("repo_name").isNotNull() & F.col("date").isNotNull())


def epoch_pair_lines(accepted: DataFrame) -> DataFrame:
    """``value`` = ``(repo,seconds)`` for accepted commits."""
    return accepted.select(P.epoch_pair(F.col("repo_name"), F.col("seconds")).alias("value"))


def dated_pair_lines(accepted: DataFrame) -> DataFrame:
    """``value`` = ``(repo,MM-dd-yyyy)`` for accepted commits."""
    return accepted.select(P.dated_pair(F.col("repo_name"), F.col("date")).alias("value"))


def reject_reasons(lines: DataFrame) -> DataFrame:
    """``shard, reason, lines``: rejected lines per shard and reason."""
    parsed = fence(parse_commits(lines, keys=("shard",)).select("shard", "reason"))
    return parsed.where(F.col("reason").isNotNull()).groupBy("shard", "reason").agg(
        F.count(F.lit(1)).alias("lines")
    )


def duplicate_commits(accepted: DataFrame) -> DataFrame:
    """Commits exported more than once: ``commit, lines, shards, repos``.

    ``lines`` counts accepted lines carrying the commit id, ``shards`` the
    distinct shards they sit in and ``repos`` the distinct first repository
    names.  Distinct values are counted in steps that combine map-side, so a commit
    id shared by very many lines never gathers them in one place.
    """
    counts = accepted.groupBy("commit").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("shard").alias("shards"),
        F.count_distinct("repo_name").alias("repos"),
    )
    return counts.where(F.col("lines") > 1)
