"""Phrase counts and collocations against plain counting, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from commitscope.llm import phrases


def plain(docs, most, support=10, longest=3):
    """The same result by counting every phrase."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        hidden = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 50 * f[p[i:j]]}
        found = []
        for p, a in often.items():
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in hidden:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, rank + 1, p.decode(), -a, l, r, n[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:most])]
    return sorted(rows)


def texts():
    rng = random.Random(4)
    words = ["New", "york", "CITY", "the", "of", "été", "ÉTÉ", "naïve", "x\x00y", "北京", "a\xa0b", "C3PO"] + [f"w{i}" for i in range(40)]
    marks = [" "] * 12 + [", ", ". ", "\n", "\t", "  ", "!?", "\r\n", ":"]
    text = lambda n: "".join(rng.choice(words[: rng.choice([3, 12, 52])]) + rng.choice(marks) for _ in range(n))
    return [(rng.choice(["en", "de", None, "und"]), text(rng.randint(0, 120))) for _ in range(300)] + [("en", None), ("fr", ""), ("en", text(6000)), ("xx", "New york " * 9), ("yy", "new York. " * 10)]


@pytest.mark.parametrize("block, shard", [(phrases.BLOCK, phrases.SHARD), (700, 900)])
def test_collocations_equal_plain_counting(spark, monkeypatch, block, shard):
    """Also with many small shards, some of which hold most of a language."""
    monkeypatch.setattr(phrases, "BLOCK", block)
    monkeypatch.setattr(phrases, "SHARD", shard)
    docs = texts()
    frame = spark.createDataFrame([(*row, "x") for row in docs], "lang string, text string, total string").repartition(5)
    got = phrases.collocations(phrases.count_phrases(frame).cache(), most=60).collect()
    assert sorted(map(tuple, got)) == plain(docs, 60)


def test_higher_support_lowers_what_shards_report(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 700)
    docs = [("en", text) for _, text in texts()]
    frame = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    got = phrases.collocations(phrases.count_phrases(frame, longest=4, support=40).cache()).collect()
    assert sorted(map(tuple, got)) == plain(docs, 2000, support=40, longest=4)


def test_no_documents_give_no_phrases(spark):
    none = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(phrases.count_phrases(none)).count() == 0
