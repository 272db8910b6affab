"""Histories, summaries, copies, changes of course and withdrawn shards, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest

from commitscope.operators import breaks, copies, history, terms
from commitscope.plans import activity, expected_sql, reports, tables, withdrawal
from commitscope.sources import tables as src
from tests.conftest import data_root
from tests.helpers import canonical, duckdb_over


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_history_matches_sql_and_the_edited_table(spark, dataset):
    folder = f"{data_root()}/{dataset}"
    versions = tables.last_commit_history(spark, folder)
    want = duckdb_over(folder).execute(expected_sql.LAST_COMMIT_HISTORY_ROWS_SQL).fetchall()
    assert canonical(versions.drop("id").collect()) == canonical(want)
    last = src.row_edits(spark, folder).agg({"seq": "max"}).first()[0]
    after = tables.apply_row_edits(spark, folder).drop("id").collect()
    assert canonical(history.as_of(versions, last).drop("id").collect()) == canonical(after)
    assert canonical(history.as_of(versions, -1).collect()) == canonical(src.last_commit(spark, folder).collect())


def test_edits_replayed_one_by_one_give_every_version(spark):
    """Random edits, made up for the test, with one row that gets most of them."""
    rng, day = random.Random(5), dt.date(2017, 1, 1)
    rows = {i: (f"r{i}", day) for i in range(1, 6)}
    edits = []
    for seq in range(1, 60):
        op = rng.choice(["insert", "update", "update", "update", "delete"] if seq > 30 else ["insert", "update"])
        edits.append((seq, op, None if op == "insert" else rng.choice([1, 1, 1, 2, 3, 99, None]), rng.choice(["x", None]), rng.choice([day, None])))
    table = spark.createDataFrame([(i, *row) for i, row in rows.items()], "id long, repo_name string, date date")
    versions = history.row_versions(table, spark.createDataFrame(edits, "seq long, op string, id long, repo_name string, date date")).cache()
    added = []
    for seq, op, target, name, date in edits:
        if op == "insert":
            added.append((name, date))
        elif target in rows and op == "update":
            rows[target] = (name, date)
        elif target in rows:
            del rows[target]
        if seq % 7 == 0:
            assert canonical(history.as_of(versions, seq).drop("id").collect()) == canonical([*rows.values(), *added])
    inserted = [r.id for r in versions.where("id > 5").collect()]
    assert len(set(inserted)) == len(inserted) == len(added)


def alike(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def test_copies_of_one_original_and_among_equals(spark):
    """Made-up repositories: 300 changed copies that are only like their original, and 200 plain copies."""
    rng = random.Random(1)
    original = {f"o{i}" for i in range(60)}
    files = {"original": original, "small": {"x"}, "alone": {f"a{i}" for i in range(9)}}
    files |= {f"changed{k}": set(rng.sample(sorted(original), 52)) | {f"{k}-{i}" for i in range(3)} for k in range(300)}
    files |= {f"plain{k}": {f"p{i}" for i in range(7)} for k in range(200)}
    rows = spark.createDataFrame([(name, i) for name, ids in files.items() for i in sorted(ids)], "repo_name string, id string")
    check_copies(copies.copied_repositories(rows).collect(), files, missing=0.05)


def check_copies(got, files, missing):
    files = {name: ids for name, ids in files.items() if len(ids) >= 5}
    want = {name for pair in combinations(files, 2) if alike(files[pair[0]], files[pair[1]]) >= 0.8 for name in pair}
    for r in got:
        assert r.copy_of != r.repo_name and r.files == len(files[r.repo_name])
        assert r.similarity == alike(files[r.repo_name], files[r.copy_of]) >= 0.8
    found = {r.repo_name for r in got}
    assert len(found) == len(got) and found <= want and len(want - found) <= math.ceil(missing * len(want))


def splits(n):
    """Every way to cut n months into segments of at least three."""
    yield [(0, n)]
    for first in range(3, n - 2):
        for rest in splits(first):
            yield [*rest, (first, n)]


def test_split_is_the_cheapest_of_all():
    rng = np.random.default_rng(2)
    for n in (1, 2, 3, 5, 6, 9, 14):
        for noise in (0, 0.1, 2):
            y = np.where(np.arange(n) < n // 2, np.arange(n) * 1.0, 12.0 - np.arange(n)) + noise * rng.normal(size=n)
            bends = [(y[i - 1] - 2 * y[i] + y[i + 1]) ** 2 / 6 for i in range(1, n - 1)]
            price = 3 * math.log(n) * float(np.mean(bends)) if bends else 0

            def cost(split):
                fits = [np.polyfit(range(a, b), y[a:b], min(1, b - a - 1)) for a, b in split]
                return sum(((np.polyval(fit, range(a, b)) - y[a:b]) ** 2).sum() for fit, (a, b) in zip(fits, split)) + price * len(split)

            ranked = [(cost(split), len(split)) for split in splits(n)]
            least = min(c for c, _ in ranked)
            got = breaks.best_split(y)
            assert cost(got) - least < 1e-6 and len(got) == min(k for c, k in ranked if c - least < 1e-6)


def test_terms_are_runs_with_a_letter(spark):
    rows = spark.createDataFrame([("Fix C++ and c# in K8s, 2017 +#  ÉCOLE éa ét_x C++",), (None,)], "message string")
    got = [r[0] for r in rows.select(terms.terms_of(rows.message)).collect()]
    assert got == [["fix", "c++", "and", "c#", "in", "k8s", "École", "éa", "ét", "x"], []]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_withdrawn_shards_leave_no_trace(spark, dataset, scratch_dir):
    folder, store = f"{data_root()}/{dataset}", f"{scratch_dir}/store"
    withdrawal.build_store(spark, folder, store)
    lines = src.commit_lines(spark, folder)
    names = [r.shard for r in lines.select("shard").distinct().collect() if r.shard.endswith("0.json")]
    assert names
    for part in (["unknown"], names, names):
        left = withdrawal.withdraw_shards(spark, folder, store, part)
    assert sorted(r.shard for r in left["withdrawn_shards"].collect()) == sorted([*names, "unknown"])
    assert withdrawal.current_version(spark, store).endswith("000002")  # the repeated call wrote nothing
    rest = f"{scratch_dir}/rest"
    lines.where(~lines.shard.isin(names)).write.parquet(f"{rest}/commit_lines.parquet")
    src.repo_languages(spark, folder).write.parquet(f"{rest}/repo_languages.parquet")
    for name, job in (("repo_daily_commits", activity.repo_daily_commits), ("daily_language_activity", reports.daily_language_activity)):
        assert canonical(left[name].collect()) == canonical(job(spark, rest).collect())
    assert canonical(left["last_commit_per_repo"].collect()) == canonical(activity.last_commit_per_repo(spark, rest).drop("ts").collect())
    version = f"{store}/version-000002"
    months = {r.date for r in spark.read.parquet(f"{version}/changed_months").collect()}
    share = reports.monthly_language_share_frame(spark, rest).where("date is not null").collect()
    published = spark.read.schema(reports.schemas.MONTHLY_SHARE).csv(f"{version}/monthly_language_share").collect()
    assert months and canonical(published) == canonical([r for r in share if r.date in months])
