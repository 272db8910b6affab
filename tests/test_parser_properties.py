"""The commit-line parser agrees with a brute-force Python classifier on generated lines."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from commitscope.operators import ingest as I
from tests.helpers import lines_frame

LOW, HIGH = -62135596800, 253402300799
TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC")


def not_json(name: str):
    raise ValueError(name)


def expected(line: str):
    """(repo_name, seconds, reason) computed with the standard library only."""
    try:
        obj = json.loads(line, parse_constant=not_json)
    except ValueError:
        return (None, None, "bad_json")
    if not isinstance(obj, dict):
        return (None, None, "bad_json")
    names = obj.get("repo_name")
    repo = names[0] if isinstance(names, list) and names and isinstance(names[0], str) and names[0] else None
    seconds = None
    committer = obj.get("committer")
    date = committer.get("date") if isinstance(committer, dict) else None
    if isinstance(date, dict):
        raw = date.get("seconds")
        if isinstance(raw, bool):
            raw = None
        if isinstance(raw, int):
            seconds = raw
        elif isinstance(raw, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", raw):
            seconds = int(raw)
    elif isinstance(date, str) and TEXT.fullmatch(date):
        try:
            parsed = dt.datetime.strptime(date, "%Y-%m-%d %H:%M:%S UTC")
            seconds = calendar.timegm(parsed.timetuple())
        except ValueError:
            seconds = None
    if seconds is not None and not LOW <= seconds <= HIGH:
        seconds = None
    if repo is None:
        return (None, seconds, "no_repo")
    if seconds is None:
        return (repo, None, "no_time")
    return (repo, seconds, None)


# Generated commit objects: made up for the test, covering each dirty form.
names = st.one_of(
    st.lists(st.text(min_size=1, max_size=12), min_size=1, max_size=3),
    st.none(),
    st.just([]),
    st.lists(st.one_of(st.text(min_size=0, max_size=12), st.integers(0, 9), st.none()), min_size=1, max_size=3),
    st.text(max_size=8),
)
seconds = st.one_of(
    st.integers(-70000000000, 300000000000),
    st.integers(-70000000000, 300000000000).map(str),
    st.sampled_from(["NO DATE", "", "1.5", "12KB", "99999999999999999999", " 42"]),
    st.none(),
    st.booleans(),
)
dates = st.one_of(
    st.fixed_dictionaries({"seconds": seconds}, optional={"nanos": st.sampled_from(["0", "7", 5])}),
    st.builds(lambda d: d.strftime("%Y-%m-%d %H:%M:%S UTC"),
              st.datetimes(dt.datetime(1, 1, 1), dt.datetime(9999, 12, 31))),
    st.sampled_from(["2015-02-30 00:00:00 UTC", "2016-01-01 00:00:00 PST", "{}", ""]),
    st.just({}),
    st.integers(0, 2000000000),
)
commits = st.fixed_dictionaries(
    {"commit": st.text(min_size=1, max_size=6)},
    optional={"repo_name": names, "committer": st.one_of(st.fixed_dictionaries({}, optional={"date": dates}),
                                                         st.text(max_size=4), st.none())},
)


def render(obj, cut):
    text = json.dumps(obj, ensure_ascii=cut % 2 == 0)
    return text[: len(text) - cut] if cut >= 10 else text


@settings(max_examples=4, deadline=None, phases=[Phase.generate], suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(commits, st.integers(0, 12)), min_size=300, max_size=300))
def test_parser_matches_brute_force(spark, rows):
    fixed = [
        '{"commit":"f1","committer":{"date":{"seconds":"1451606400"}},"repo_name":["a/one"]}',
        '{"commit":"f2","committer":{"date":{"seconds":"NO DATE"}},"repo_name":["a/one"]}',
        "null", "", "[1]", '"x"', "{}",
    ]
    whole = fixed[0]
    # Texts that are no JSON object but could pass for one inside other JSON; made up for the test.
    fixed += [whole.replace('"f1"', number) for number in ("NaN", "-Infinity", "Infinity", "+INF")]
    fixed += [f"{whole}{between}{whole}" for between in ('],"x":[', '],"line":[', ",", " ", '],"line":[{"mark":1},', "]}")]
    fixed += [f"{whole},", f",{whole}", f"{whole}]", f"[{whole}", f'{whole}],"x":[{{}}', f"  {whole}\t", whole[:-1]]
    lines = [render(obj, cut) for obj, cut in rows] + fixed
    parsed = I.parse_commits(lines_frame(spark, lines)).orderBy("line_no")
    got = [(r.repo_name, r.seconds, r.reason) for r in parsed.select("repo_name", "seconds", "reason").collect()]
    want = [expected(line) for line in lines]
    mismatches = [(line, g, w) for line, g, w in zip(lines, got, want) if g != w]
    assert not mismatches, mismatches[:5]
    assert {w[2] for w in want} == {None, "bad_json", "no_repo", "no_time"}
