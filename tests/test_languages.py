"""Choosing one language per record, flattening, duplicates and rankings."""

from __future__ import annotations

from commitscope.operators import languages as L

SCHEMA = "repo_name string, language array<struct<name: string, bytes: string>>"


def records(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def entries(*pairs):
    return [{"name": n, "bytes": b} for n, b in pairs]


# Invented language records: ties, numeric-vs-text sizes, empty and null lists.
ROWS = [
    ("a/one", entries(("C", "100"), ("Python", "900"))),
    ("a/two", entries(("Java", "500"), ("Rust", "500"))),
    ("b/num", entries(("Go", "9"), ("C", "10"))),
    ("b/nb", entries(("Jupyter Notebook", "3000000000"))),
    ("c/empty", []),
    ("c/null", None),
    ("d/bad", entries(("Perl", "n/a"), ("Shell", "12KB"))),
    ("d/mixed", entries(("Perl", "n/a"), ("Ruby", "-1"))),
    ("a/one", entries(("C", "100"), ("Python", "900"))),
]


def test_dominant(spark):
    got = [tuple(r) for r in L.dominant_languages(records(spark, ROWS)).collect()]
    assert got == [
        ("a/one", "Python", 900), ("a/two", "Java", 500), ("b/num", "C", 10),
        ("b/nb", "Jupyter Notebook", 3000000000), ("c/empty", "no_lang", 0), ("c/null", "no_lang", 0),
        ("d/bad", "no_lang", 0), ("d/mixed", "Ruby", -1), ("a/one", "Python", 900),
    ]


def test_first_and_short(spark):
    got = [tuple(r) for r in L.first_languages(records(spark, ROWS)).collect()]
    assert got[:4] == [("a/one", "C", 100), ("a/two", "Java", 500), ("b/num", "Go", 9),
                       ("b/nb", "Jupyter Notebook", 3000000000)]
    assert got[4:8] == [("c/empty", "no_lang", 0), ("c/null", "no_lang", 0), ("d/bad", "Perl", None),
                        ("d/mixed", "Perl", None)]
    short = [r.lang for r in L.short_language_names(records(spark, ROWS)).collect()]
    assert short[3] == "Jupyter" and short[4] == "no_lang"


def test_flatten(spark):
    rows = L.flatten_languages(records(spark, ROWS)).collect()
    assert len(rows) == 2 + 2 + 2 + 1 + 2 + 2 + 2
    assert [(r.position, r.name, r.bytes) for r in rows if r.repo_name == "d/mixed"] == [
        (1, "Perl", None), (2, "Ruby", -1)
    ]


def test_duplicate_records(spark):
    rows = ROWS + [("b/num", entries(("Go", "9"), ("C", "11")))]
    got = {r.repo_name: (r.records, r.identical) for r in L.duplicate_language_records(records(spark, rows)).collect()}
    assert got == {"a/one": (2, True), "b/num": (2, False)}


def test_rankings(spark):
    langs = spark.createDataFrame(
        [(1, "a", "b", 1), (2, "b", "B", 1), (3, "c", "a", 1), (4, "d", None, 1), (5, "e", "b", 1),
         (6, "f", "no_lang", 0)],
        "id bigint, repo_name string, lang string, bytes bigint",
    )
    ordered = [(r.lang, r["count"]) for r in L.repos_per_language(langs).collect()]
    assert ordered[0] == (None, 1) and ordered[1] == ("a", 1)
    assert set(ordered[2:4]) == {("b", 2), ("B", 1)} and ordered[4] == ("no_lang", 1)
    top = [(r.lang, r.amount) for r in L.top_languages(langs, 2).collect()]
    assert top == [("b", 2), ("B", 1)]
