"""Schemas of the stored tables and reports, declared once (nothing is inferred)."""

from __future__ import annotations

from pyspark.sql import types as T

COMMITS = "shard string, line_no bigint, repo_name string, ts timestamp, date date"
QUARANTINE = "shard string, line_no bigint, reason string, value string"
LANGS = "id bigint, repo_name string, lang string, bytes bigint"
LAST_COMMIT = "id bigint, repo_name string, date date"
LAST_COMMIT_HISTORY = f"{LAST_COMMIT}, valid_from bigint, valid_to bigint"
FILE_IDS = "id bigint, repo_name string, fileid string"
REPO_DAILY_COMMITS = "id bigint, repo_name string, date date, commits bigint"
DAILY_ACTIVITY = "lang string, date date, bytes bigint, per_lang bigint"
MONTHLY_SHARE = (
    "date date, lang string, bytes bigint, per_lang bigint, total bigint, percents double"
)
SELECTED_SHARE = (
    "date date, lang string, bytes bigint, per_lang bigint, total bigint, percent double"
)

LANGUAGE_ENTRY = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("bytes", T.StringType())]
)
REPO_LANGUAGES = T.StructType(
    [
        T.StructField("repo_name", T.StringType()),
        T.StructField("language", T.ArrayType(LANGUAGE_ENTRY)),
    ]
)
FILE_LISTING = "repo_name string, ref string, path string, mode bigint, id string"
