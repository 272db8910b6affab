"""Conversation repair against a plain search over all edits, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from commitscope.llm import conversations

WHITE = " \t\n\x0b\x0c\r"
TEXTS = ("Yes.", "No!", "Well", "", " ", None, "Why?\n", "Good. ", "Hm")
ROLES = ("user", "assistant", "user", "assistant", "system", "tool", None)


def plain_repair(rows):
    """Faults and cheapest edits by a search for the shortest path, least audit first."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", hashlib.md5((r[2] or "").encode()).digest()))
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        core = text.strip(WHITE)
        faults.append("blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None)
        seen.add((role, text))
    turns = [turn for turn, _, _ in rows if turn is not None]
    initials = "".join((role or " ")[0] for _, role, _ in rows)
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            break
        if (at, last) in done:
            continue
        done.add((at, last))
        free = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", at, free[0], (*out, f"{free}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, out))
            if faults[at] in (None, "truncated"):
                extra = 3 * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, free[0], (*out, f"{free}:{text}")))
                if role[:1] == free[0] or (role[:1] == "s" and not last):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[0], (*out, f"{role}:{text}")))
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


@pytest.fixture()
def small_chunks(monkeypatch):
    monkeypatch.setattr(conversations, "CHUNK", 5)


def compare(spark, talks):
    rows = [(conv, *row, "x") for conv, talk in talks.items() for row in talk]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, chunk string")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(frame).collect()}
    assert got == {conv: plain_repair(talk) for conv, talk in talks.items() if conv is not None}


def test_repair_equals_a_search_over_all_edits(spark, small_chunks):
    rng = random.Random(7)
    talks = {conv: [(rng.choice([None, *range(12)]), rng.choice(ROLES), rng.choice(TEXTS) or None) for _ in range(rng.randint(1, 14))] for conv in range(150)}
    sound = lambda n: [(k, ("user", "assistant")[k % 2], f"Line {k}.") for k in range(n)]
    talks[200] = sound(40)
    talks[201] = sound(41)[1:]
    talks[202] = [(0, "system", "Be kind.")] + [(k, "user", " ") for k in range(1, 60)] + [(61, "user", "Last.")]
    talks[203] = [(0, "system", "Only this.")]
    talks[204] = [(k, "assistant", "Same.") for k in range(30)]
    talks[None] = [(1, "user", "Nobody's.")]
    compare(spark, talks)


def test_sound_conversations_stay_as_they_are(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    edits = conversations.find_edits(conversations.coded_rows(frame))
    out = conversations.repaired(frame, edits).orderBy("place").collect()
    assert [(1, r.place, r.role, r.text) for r in out] == rows


def test_no_rows_give_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(none).count() == 0
