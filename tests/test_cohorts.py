"""Language inference, rebuilt tables and raw shard files, on small tables made up for the tests."""

from __future__ import annotations

import os
import re
from commitscope.plans import activity, tables
from commitscope.sources import shards
from commitscope.sources import tables as src

LINE = '{"commit":"c%d","committer":{"date":{"seconds":"1451606400"}},"repo_name":["a/one"]}'


def listing_and_languages(spark, known):
    files = [(f"r/{i}", f"src/f{k}.{'py' if i % 2 else 'c'}") for i in range(10) for k in range(2)]
    files += [("r/new", "setup.py"), ("r/bare", "README")]
    return (
        spark.createDataFrame(files, "repo_name string, path string"),
        spark.createDataFrame(known, "repo_name string, lang string, bytes long"),
    )


def test_line_numbers_do_not_depend_on_splits(spark, scratch_dir):
    folder = f"{scratch_dir}/commits"
    os.makedirs(folder)
    texts = [LINE % n if n % 3 else "" for n in range(200)]
    with open(f"{folder}/{shards.shard_file_name(0)}", "w", newline="") as file:
        content = "".join(text + ("\n", "\r\n", "\r")[n % 7 % 3] for n, text in enumerate(texts))
        file.write(content)
    with open(f"{folder}/{shards.shard_file_name(1)}", "w", newline="") as file:
        file.write("{broken\n" + LINE % 1)
    lines = re.split(r"\r\n|\r|\n", content)
    expected = {("commits/000000000000.json", n + 1) for n, text in enumerate(lines) if text} | {("commits/000000000001.json", 2)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("700b", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            out = f"{scratch_dir}/out-{size}"
            rows = activity.extract_shard_files(spark, folder, out).select("shard", "line_no").collect()
            assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
            assert activity.quarantined_lines(spark, out).where("line_no = 1").count() == 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_rebuilt_tables_replace_the_old_ones(spark, odd, scratch_dir):
    folder = f"{scratch_dir}/base"
    spark.createDataFrame([(1, "old/row", "C", 1)], "id long, repo_name string, lang string, bytes long").write.parquet(f"{folder}/langs")
    runs = [tables.rebuild_base_tables(spark, odd, folder).collect() for _ in range(2)]
    without_ids = [sorted(repr([v for k, v in r.asDict().items() if k != "id"]) for r in rows) for rows in runs]
    assert without_ids[0] == without_ids[1]
    assert {r.table_name for r in runs[0]} == {"last_commit", "all_commits_day", "langs", "fileids"}
    assert not any(r.repo_name == "old/row" for r in runs[0])
    for name in ("langs", "fileids"):
        ids = [r.id for r in runs[1] if r.table_name == name]
        assert min(ids) == 1 and len(set(ids)) == len(ids)
    files = src.file_listing(spark, odd).where("id is not null").count()
    assert sum(r.table_name == "fileids" for r in runs[0]) == files
