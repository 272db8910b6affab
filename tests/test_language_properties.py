"""Dominant and first language agree with a brute-force Python version on generated records."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from commitscope.operators import languages as L

SCHEMA = "repo_name string, language array<struct<name: string, bytes: string>>"
LONG = (-(2**63), 2**63 - 1)


def as_int(text):
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return None
    value = int(text)
    return value if LONG[0] <= value <= LONG[1] else None


def dominant(entries):
    best = None
    for position, entry in enumerate(entries or []):
        size = as_int(entry["bytes"])
        if size is not None and (best is None or size > best[0]):
            best = (size, position)
    if best is None:
        return ("no_lang", 0)
    return (entries[best[1]]["name"], best[0])


def first(entries):
    if not entries:
        return ("no_lang", 0)
    return (entries[0]["name"], as_int(entries[0]["bytes"]))


# Generated language records, made up for the test.
sizes = st.one_of(
    st.integers(-5, 40).map(str),
    st.integers(2**31, 2**62).map(str),
    st.sampled_from(["n/a", "", "12KB", "-1", "99999999999999999999", " 7"]),
    st.none(),
)
entry = st.fixed_dictionaries({"name": st.sampled_from(["C", "Go", "go ", "Jupyter Notebook", "R", None]),
                               "bytes": sizes})
records = st.lists(st.tuples(st.text(min_size=1, max_size=5), st.one_of(st.none(), st.lists(entry, max_size=6))),
                   min_size=200, max_size=200)


@settings(max_examples=3, deadline=None, phases=[Phase.generate], suppress_health_check=list(HealthCheck))
@given(records)
def test_language_choice_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got_dominant = [(r.lang, r.bytes) for r in L.dominant_languages(df).collect()]
    got_first = [(r.lang, r.bytes) for r in L.first_languages(df).collect()]
    assert got_dominant == [dominant(e) for _, e in rows]
    assert got_first == [first(e) for _, e in rows]
