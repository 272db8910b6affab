"""Trained judges of credentials and addresses, on held-out rows.  All credentials here are made up for the test."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

from commitscope.llm import secrets, urls

WORDS = "river house small friend paper window garden music winter letter bridge yellow".split()


def made_findings(rng, names, rows):
    """Sentences with a credential (label 1) or with something that only looks like one."""
    run = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    mixed, hexa = string.ascii_letters + string.digits, "0123456789abcdef"
    word, out = lambda: rng.choice(WORDS), []
    for i in range(rows):
        name = rng.choice(names) + rng.choice(["=", ": ", ' = "'])
        secret = rng.choice([name + run(mixed, 20), name + word().title() + run("0123456789", 3) + "!", name + run(hexa, 40), "AKIA" + run(string.ascii_uppercase + string.digits, 16), "ghp_" + run(mixed, 36)])
        other = rng.choice([run(hexa, 40), run("0123456789", 16), f"{word()}_{word()}_2017", f"{run(hexa, 8)}-{run(hexa, 4)}-{run(hexa, 12)}", "2017-10-12T10:30"])
        out.append((i, f"the {word()} {secret if i % 2 else other} and {word()}", "notes/a.txt"))
    return out


def test_credentials_are_told_from_what_looks_like_them(spark):
    found = lambda rows: secrets.candidates(spark.createDataFrame(rows, "doc_id long, text string, path string"))
    dictionary = spark.createDataFrame([(w,) for w in WORDS], "word string")
    labelled = found(made_findings(random.Random(1), ["password", "token", "api_key"], 1500)).withColumn("secret", F.col("id") % 2)
    forest = secrets.train_forest(labelled, dictionary)
    judged = secrets.find_secrets(found(made_findings(random.Random(2), ["passwd", "db_password", "auth_token", "secret"], 400)), forest).collect()
    planted = {r.id for r in judged if r.id % 2 and r.secret}
    assert len(planted) >= 0.9 * 200
    assert sum(r.secret for r in judged if r.id % 2 == 0) <= 0.05 * 200


def test_no_findings_remove_nothing(spark):
    docs = spark.createDataFrame([(1, "nothing here", None), (2, None, "a"), (None, "", "b")], "doc_id long, text string, path string")
    words = spark.createDataFrame([], "word string")
    for rows in (docs, docs.limit(0)):
        found = secrets.candidates(rows)
        assert secrets.train_forest(found.withColumn("secret", F.lit(1)), words) is None
        assert secrets.find_secrets(found, None).count() == 0


RULES = [urls.Rule("allow", "org", "/"), urls.Rule("block", "com", "/win/"), urls.Rule("block", "lucky.org", "/")]


def addresses(rng, hosts, n):
    return [(f"http://{rng.choice(WORDS)}.{rng.choice(hosts)}/{rng.choice(['win', 'luck'] if 'lucky' in hosts[0] else ['text', 'page'])}/{rng.randint(1, 999)}",) for _ in range(n)]


def test_classifier_learns_from_what_rules_decide(spark):
    rng = random.Random(5)
    known = addresses(rng, ["lucky.org", "lucky.org"], 300) + addresses(rng, ["quiet.org", "plain.org"], 300)
    pages = spark.createDataFrame(known, "url string")
    model = urls.train_classifier(urls.decided_addresses(pages, RULES))
    unseen = [(u, "block") for (u,) in addresses(rng, ["lucky.net"], 100)] + [(u, "allow") for (u,) in addresses(rng, ["quiet.net", "plain.net"], 100)]
    unseen += [("http://lucky.org/a", "block"), ("http://x.com/win/b", "block"), ("http://lucky-win.other.org/win/", "allow")]
    rows = urls.judged(spark.createDataFrame(unseen, "url string, rule string"), RULES, model).collect()
    assert len(rows) == len(unseen)
    assert all(r.verdict == r.page.rule for r in rows if r.rule)
    assert sum(r.verdict == r.page.rule for r in rows) >= 0.95 * len(rows)


@pytest.mark.parametrize("known", [[], [(None,)], [("http://a.org/",)]])
def test_without_labels_rules_decide_alone(spark, known):
    pages = spark.createDataFrame(known, "url string")
    model = urls.train_classifier(urls.decided_addresses(pages, RULES))
    assert model is None
    assert [r.verdict for r in urls.judged(pages, RULES, model).collect()] == ["allow"] * len(known)
