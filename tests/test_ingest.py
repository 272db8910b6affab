"""Commit-line and pair-text parsing on hand-built lines, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from commitscope.operators import ingest as I
from commitscope.sources import shards
from tests.helpers import lines_frame

UTC0 = 1451606400
YEAR_ONE = -62135596800

GOOD = '{"commit":"c0","committer":{"date":{"seconds":"1451606400"}},"repo_name":["a/one"]}'

# Invented commit lines covering each accepted and rejected form.
LINES = [
    '{"commit":"c1","committer":{"date":{"seconds":"1451606400","nanos":"7"}},"repo_name":["a/one"]}',
    '{"commit":"c2","committer":{"date":{"seconds":1451606400}},"repo_name":["a/one","z/fork"]}',
    '{"commit":"c3","committer":{"date":"2016-01-01 00:00:00 UTC"},"repo_name":["a/two"]}',
    '{"commit":"c4","committer":{"date":{}},"repo_name":["a/one"]}',
    '{"commit":"c5","repo_name":["a/one"]}',
    '{"commit":"c6","committer":{"date":{"seconds":"99999999999999999"}},"repo_name":["a/one"]}',
    '{"commit":"c7","committer":{"date":{"seconds":"NO DATE"}},"repo_name":["a/one"]}',
    '{"commit":"c8","committer":{"date":{"seconds":"1451606400"}},"repo_name":[]}',
    '{"commit":"c9","committer":{"date":{"seconds":"1451606400"}}}',
    '{"commit":"c10","committer":{"date":{"seconds":"1451606400"}},"repo_name":[""]}',
    '{"commit":"c11","committer":{"date":{"seconds":"14516',
    "null",
    "",
    "[1, 2]",
    "{}",
    '{"commit":"c12","committer":{"date":"2015-02-30 00:00:00 UTC"},"repo_name":["a/one"]}',
    '{"commit":"c13","committer":{"date":1451606400},"repo_name":["a/one"]}',
    '{"commit":"c14","committer":{"date":{"seconds":"-62135596800"}},"repo_name":["A/One"]}',
    '{"commit":"c15","committer":{"date":{"seconds":"1.5"}},"repo_name":["a/one"]}',
    '{"commit":"c16","author":{"date":{"seconds":"1439898395"}},"committer":{"name":"X","tz_offset"',
    '{"commit":"c17","committer":"x","repo_name":"a/one"}',
    GOOD + " trailing",
    GOOD + GOOD,
    GOOD + "," + GOOD,
    GOOD + ',"y":{}',
    GOOD.replace('"', "'"),
    '{"committer":{"date":"{\\"seconds\\":\\"1451606400\\"}"},"repo_name":["a/one"]}',
    '{"committer":{"date":{"seconds":"1451606400"}},"repo_name":"[\\"a/one\\"]"}',
    '{"committer":{"date":{"seconds":"1451606400"}},"repo_name":[1,"a/one"]}',
    '{"committer":{"date":{"seconds":1451606400.5}},"repo_name":["a/one"]}',
    '{"committer":"x","repo_name":["a/one"],"message":"cut o',
    "  " + GOOD + " ",
]

EXPECTED = [
    ("a/one", UTC0, None),
    ("a/one", UTC0, None),
    ("a/two", UTC0, None),
    ("a/one", None, "no_time"),
    ("a/one", None, "no_time"),
    ("a/one", None, "no_time"),
    ("a/one", None, "no_time"),
    (None, UTC0, "no_repo"),
    (None, UTC0, "no_repo"),
    (None, UTC0, "no_repo"),
    (None, None, "bad_json"),
    (None, None, "bad_json"),
    (None, None, "bad_json"),
    (None, None, "bad_json"),
    (None, None, "no_repo"),
    ("a/one", None, "no_time"),
    ("a/one", None, "no_time"),
    ("A/One", YEAR_ONE, None),
    ("a/one", None, "no_time"),
    (None, None, "bad_json"),
    (None, None, "no_repo"),
    *[(None, None, "bad_json")] * 5,
    ("a/one", None, "no_time"),
    (None, UTC0, "no_repo"),
    (None, UTC0, "no_repo"),
    ("a/one", None, "no_time"),
    (None, None, "bad_json"),
    ("a/one", UTC0, None),
]


def test_ingest_reasons(spark):
    parsed = I.ingest_commits(lines_frame(spark, LINES)).orderBy("line_no")
    # Epoch seconds, since year-1 instants cannot become Python datetimes.
    rows = parsed.select("repo_name", F.unix_seconds("ts").alias("ts"), "reason").collect()
    assert len(rows) == len(LINES)
    got = [(r.repo_name, r.ts, r.reason) for r in rows]
    # A line without a repository still carries its time in the parse; the
    # reason decides. Compare the reason and the repository exactly.
    assert [(g[0], g[2]) for g in got] == [(e[0], e[2]) for e in EXPECTED]
    assert [g[1] for g in got if g[2] is None] == [e[1] for e in EXPECTED if e[2] is None]


def test_accepted_days_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = I.accepted_commits(lines_frame(spark, LINES[:3])).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r.date for r in rows} == {dt.date(2016, 1, 1)}


def test_rejected_lines_keep_text(spark):
    rejected = I.rejected_commits(lines_frame(spark, LINES)).collect()
    assert len(rejected) == sum(1 for e in EXPECTED if e[2] is not None)
    assert {r.value for r in rejected if r.reason == "bad_json"} == {
        line for line, e in zip(LINES, EXPECTED) if e[2] == "bad_json"
    }


def test_shard_counts_add_up(spark):
    lines = lines_frame(spark, LINES[:10], "commits/000000000001.json").unionByName(
        lines_frame(spark, LINES[10:], "commits/000000000002.json")
    )
    counts = {r.shard: r for r in I.shard_line_counts(lines).collect()}
    assert sum(r.lines for r in counts.values()) == len(LINES)
    assert sum(r.accepted for r in counts.values()) == sum(e[2] is None for e in EXPECTED)
    assert all(r.lines == r.accepted + r.rejected for r in counts.values())


def test_shard_range(spark):
    lines = lines_frame(spark, ["a"], "commits/000000000001.json").unionByName(
        lines_frame(spark, ["b", "c"], "commits/000000000002.json")
    ).unionByName(lines_frame(spark, ["d"], "commits/000000000010.json"))
    assert shards.shard_range(lines, 2, 9).count() == 2
    assert shards.shard_range(lines, 1, 10).count() == 4
    assert shards.shard_range(lines, 11, 20).count() == 0


def test_epoch_pairs(spark):
    # Invented pair lines, including the malformed forms older runs wrote.
    values = ["(a/one,1451606400)", "(a/one,{})", "(a/one,NO DATE)", "(a/one)", "", "(,1451606400)",
              "(a/one,0)", "(a/one,99999999999999)", "(a/one,1451606400)", "(b/two,1451606400,extra)"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = I.epoch_pairs(df).select("repo_name", F.unix_seconds("ts").alias("ts")).collect()
    assert sorted((r.repo_name, r.ts) for r in rows) == sorted(
        [("a/one", UTC0), ("a/one", 0), ("a/one", UTC0), ("b/two", UTC0)]
    )


def test_dated_pairs(spark):
    values = ["(a/one,02-29-2016)", "(a/one,1-5-2016)", "(a/one,13-45-2016)", "(a/one,02-30-2017)",
              "(a/one,NO DATE)", "(a/one)", "(,01-01-2016)"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = sorted((r.repo_name, r.date) for r in I.dated_pairs(df).collect())
    assert got == [("a/one", dt.date(2016, 1, 5)), ("a/one", dt.date(2016, 2, 29))]


def test_pair_round_trip(spark):
    accepted = I.accepted_commits(lines_frame(spark, LINES))
    lines = I.epoch_pair_lines(accepted)
    back = I.epoch_pairs(lines).select("repo_name", F.unix_seconds("ts"))
    assert sorted(back.collect()) == sorted(accepted.select("repo_name", F.unix_seconds("ts")).collect())
    dated = I.dated_pair_lines(accepted).collect()
    assert sorted(r.value for r in dated) == sorted(
        ["(a/one,01-01-2016)"] * 3 + ["(a/two,01-01-2016)", "(A/One,01-01-0001)"]
    )


def test_parse_runs_once_per_line(spark):
    plan = I.accepted_commits(lines_frame(spark, LINES))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_epoch_pairs_count_rejects_in_the_same_pass(spark):
    from pyspark.sql import Observation

    values = ["(a/one,1451606400)", "(a/one,{})", "(a/one)", "", "(b/two,1451606400)"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    seen = Observation("pairs")
    rows = I.epoch_pairs(df, seen).collect()
    assert len(rows) == 2
    assert seen.get == {"lines": 5, "rejected": 3}


def test_escaped_names_and_seconds_are_decoded(spark):
    # Invented odd shapes: escapes, other key orders, fields beside the seconds.
    lines = {
        '{"committer":{"date":{"nanos":"0","seconds":"1451606400"}},"repo_name":["a\\"q/b"]}': 'a"q/b',
        '{"committer":{"date":{"seconds":"14516\\u00306400"}},"repo_name":["a\\u002fb"]}': "a/b",
        '{"committer":{"date":{"seconds":1451606400,"nanos":5}},"repo_name":["ünï/cødé"]}': "ünï/cødé",
    }
    rows = I.accepted_commits(lines_frame(spark, list(lines))).orderBy("line_no").collect()
    assert [(r.repo_name, r.seconds) for r in rows] == [(name, UTC0) for name in lines.values()]


def test_duplicate_commits_counts_names_and_shards(spark):
    rows = [("c", "s1", "a"), ("c", "s1", "a"), ("c", "s1", "b"), ("c", "s2", "a"), ("d", "s1", "a")]
    got = I.duplicate_commits(spark.createDataFrame(rows, "commit string, shard string, repo_name string")).collect()
    assert [tuple(r) for r in got] == [("c", 4, 2, 2)]
