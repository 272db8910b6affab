"""Readers: JSON exports, raw shard files, shard ranges and SQL views."""

from __future__ import annotations

import json
import os

from commitscope.operators import ingest as I
from commitscope.operators import languages as L
from commitscope.sources import exports, shards, tables


def write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")


def test_language_export_quoted_and_bare_sizes(spark, scratch_dir):
    # Invented export records: quoted, bare and non-numeric sizes.
    records = [
        {"repo_name": "a/one", "language": [{"name": "C", "bytes": "9"}, {"name": "Go", "bytes": 10}]},
        {"repo_name": "b/two", "language": [{"name": "Rust", "bytes": "12KB"}]},
        {"repo_name": "c/three"},
    ]
    path = f"{scratch_dir}/langs/part-0.json"
    write_lines(path, [json.dumps(r) for r in records])
    got = [tuple(r) for r in L.dominant_languages(exports.read_language_export(spark, path)).collect()]
    assert got == [("a/one", "Go", 10), ("b/two", "no_lang", 0), ("c/three", "no_lang", 0)]


def test_file_listing_export(spark, scratch_dir):
    rows = [{"repo_name": "a/one", "ref": "refs/heads/master", "path": "src/ä b.c", "mode": 33188, "id": "f1"},
            {"repo_name": "x/unknown", "ref": "refs/heads/main", "path": "LICENSE", "mode": 33188, "id": None}]
    path = f"{scratch_dir}/files/part-0.json"
    write_lines(path, [json.dumps(r, ensure_ascii=False) for r in rows])
    got = exports.read_file_listing_export(spark, path).collect()
    assert [(r.repo_name, r.path, r.mode, r.id) for r in got] == [
        ("a/one", "src/ä b.c", 33188, "f1"), ("x/unknown", "LICENSE", 33188, None)
    ]


def test_raw_shard_files_read_as_one_scan(spark, scratch_dir):
    folder = f"{scratch_dir}/commits"
    line = '{"commit":"c%d","committer":{"date":{"seconds":"1451606400"}},"repo_name":["a/one"]}'
    for n in range(3):
        write_lines(f"{folder}/{shards.shard_file_name(n)}", [line % n, "{broken"])
    lines = shards.read_shard_files(spark, folder, 1, 2)
    assert sorted({r.shard for r in lines.collect()}) == ["commits/000000000001.json", "commits/000000000002.json"]
    parsed = I.parse_commits(lines, keys=shards.PLACE)
    assert sorted(r.reason or "ok" for r in parsed.collect()) == ["bad_json", "bad_json", "ok", "ok"]


def test_register_views(spark, sf001):
    tables.register_views(spark, sf001)
    count = spark.sql("SELECT count(*) AS n FROM commit_lines").first()["n"]
    assert count == spark.read.parquet(f"{sf001}/commit_lines.parquet").count()
