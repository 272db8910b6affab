"""Conversations brought back to turns of user and assistant with the cheapest edits.

A row of a conversation is blank, a duplicate of an earlier row, truncated (it does not end
in ``.``, ``!`` or ``?``), or sound; its first fault counts.  A repaired conversation is empty,
or an optional system row followed by pairs of user and assistant.  Rows can be kept, deleted,
given another role, and rows with an empty text can be inserted; blank and duplicate rows must
go, and a truncated row that stays costs extra.

The cheapest edits are a shortest path over four states: what the last row was.  It is found
from costs to the end of the conversation.  Long conversations are cut into chunks whose costs
are worked out at once, each from a guess of the costs behind it.  Passes then correct chunks
whose guess was wrong, until their costs differ from those found before by a constant only:
from there on towards the front nothing changes.  With the costs known, the edits are read
off from front to back.

Missing roles and texts count as empty, and rows without a turn come first.  Rows of the same
turn are ordered by role, then by a digest of their text.  Rows without a conversation id
belong to none and are left out.  Empty tables give empty results.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from commitscope.llm.storage import stored

DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: What the last row was; the first state is an empty conversation.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
AFTER_SYSTEM, ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}, {USER: "user", ASSISTANT: "assistant"}
NEVER = 10**6
CHUNK = 4096

BLANKS = r"\x20\x09-\x0D"
#: Adjacent initials that may follow one another, found at the second one.
LEGAL = "(?<=[sa])u|(?<=u)a"
EDITS = re.compile("I*[DKR]|I+$")

Costs = tuple[int, ...]


def follows(state: int) -> int:
    """What a row with a free choice of role becomes."""
    return ASSISTANT if state == USER else USER


def moves(code: str, state: int) -> dict[str, tuple[int, int]]:
    """Edits of one row: their cost and the state after them.

    ``code`` is the role's initial, in upper case for a truncated row, or ``x`` for one that must go.
    """
    found = {"D": (DELETE, state)}
    if code != "x":
        extra, kept = TRUNCATED * code.isupper(), AFTER_SYSTEM.get(code.lower())
        if kept == (SYSTEM if state == START and kept == SYSTEM else follows(state)):
            found["K"] = extra, kept
        found["R"] = REROLE + extra, follows(state)
    return found


def with_inserts(costs: list[int]) -> list[int]:
    """Costs where rows may be inserted first."""
    for _ in STATES:
        costs = [min(costs[state], INSERT + costs[follows(state)]) for state in STATES]
    return costs


def level(costs: list[int]) -> Costs:
    """Costs without what they have in common."""
    return tuple(cost - min(costs) for cost in costs)


AT_END: Costs = level(with_inserts([0, NEVER, NEVER, 0]))


@lru_cache(None)  # costs differ by a few edits at most, so there are few
def before(code: str, after: Costs) -> tuple[Costs, tuple[tuple[str, int], ...]]:
    """Costs before a row, given those after it, and per state the edits and the state they lead to.

    Of equal edits the first in the alphabet wins.
    """
    options = [moves(code, state) for state in STATES]
    costs = with_inserts([min(cost + after[to] for cost, to in option.values()) for option in options])
    best = []
    for state in STATES:
        inserted = ""
        while True:
            found = [edit for edit, (cost, to) in options[state].items() if cost + after[to] == costs[state]]
            if "D" not in found and INSERT + costs[follows(state)] == costs[state]:
                found = ["I"]
            if found != ["I"]:
                best.append((inserted + min(found), options[state][min(found)][1]))
                break
            inserted, state = inserted + "I", follows(state)
    return level(costs), tuple(best)


def front_costs(codes: str, after: Costs, known: tuple[Costs, Costs] | None = None) -> Costs:
    """Costs before a chunk.

    ``known`` holds the costs after and before it of an earlier pass, which stand as soon as
    both runs agree.
    """
    old = known[0] if known else None
    for code in reversed(codes):
        if after == old:
            return known[1]
        after = before(code, after)[0]
        old = before(code, old)[0] if known else None
    return after


@lru_cache(100_000)
def read_off(codes: str, after: Costs, state: int, last: bool) -> tuple[str, int]:
    """A chunk's edits from a state before it, and the state after it."""
    steps = []
    for code in reversed(codes):
        after, best = before(code, after)
        steps.append(best)
    edits = []
    for best in reversed(steps):
        edit, state = best[state]
        edits.append(edit)
    if last:
        edits.append({START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}[state])
    return "".join(edits), state


def _keyed(rows: DataFrame) -> DataFrame:
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    known = rows.where("conv_id is not null")
    return known.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("digest"))


def _each(result: Callable, schema: str) -> Callable[..., Column]:
    """A column function that calls ``result`` for every row and gives a struct of ``schema``."""
    names = [part.split()[0] for part in schema.split(", ")]

    @F.pandas_udf(schema)
    def of(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([result(*row) for row in zip(*columns)], columns=names)

    return of


def coded_rows(rows: DataFrame) -> DataFrame:
    """``conv_id, turn, role, digest, place, initial, fault``: every row without its text, numbered in order.

    Rows are spread by range, so a very long conversation takes up many tasks.
    """
    last = F.regexp_extract("text", f"([^{BLANKS}])[{BLANKS}]*\\z", 1)
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    order = ["conv_id", "turn", "role", "digest"]
    narrow = _keyed(rows).select(*order, fault.alias("fault")).repartitionByRange(*order).sortWithinPartitions(*order)
    narrow = stored(narrow.withColumn("place", F.monotonically_increasing_id()), "conversation-rows")
    same = narrow.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = narrow.join(same, ["conv_id", "role", "digest"], "left")
    repeats = (F.col("place") > F.col("first")) & ~F.col("fault").eqNullSafe("blank")
    initial = F.substring("role", 1, 1)
    return marked.select(
        *order, "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        F.when(repeats, "duplicate").otherwise(F.col("fault")).alias("fault"),
    )


def _chunks(coded: DataFrame) -> DataFrame:
    """``conv_id, chunk, codes, initials`` and the ``first`` row's order, for up to ``CHUNK`` rows each."""
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    rows = F.sort_array(F.collect_list(F.struct("place", code.alias("code"), "initial")))
    chunks = coded.groupBy("conv_id", F.floor(F.col("place") / CHUNK).alias("chunk")).agg(
        rows.alias("rows"), F.min(F.struct("place", "turn", "role", "digest")).alias("first")
    )
    return chunks.select("conv_id", "chunk", "first", F.array_join("rows.code", "").alias("codes"), F.array_join("rows.initial", "").alias("initials"))


def _settled(chunks: DataFrame) -> DataFrame:
    """``conv_id, chunk, after, state, last``: the true costs after each chunk, and the state before it.

    ``chunks`` has ``conv_id, chunk, codes`` of conversations in several chunks.
    """
    numbers = lambda costs: tuple(map(int, costs))
    at_end = F.array(*map(F.lit, AT_END))
    guess = _each(lambda codes: (front_costs(codes, AT_END),), "front array<int>")
    correct = _each(
        lambda codes, wanted, after, front: (front_costs(codes, numbers(wanted), (numbers(after), numbers(front))),), "front array<int>"
    )
    behind = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(1, Window.unboundedFollowing)
    chunks = stored(chunks.select("*", at_end.alias("after"), guess("codes")["front"].alias("front")), "chunk-costs")
    while True:
        # Where all rows must go, a chunk has the costs behind it, however far away they are.
        known = F.when(F.col("codes").rlike("[^x]"), F.col("front")).alias("known")
        wanted = F.coalesce(F.first("known", ignorenulls=True).over(behind), at_end).alias("wanted")
        wanted = chunks.select("conv_id", "chunk", known).select("conv_id", "chunk", wanted)
        checked = chunks.join(wanted, ["conv_id", "chunk"])
        if checked.where("wanted != after").isEmpty():
            break
        front = correct("codes", "wanted", "after", "front")["front"]
        chunks = stored(checked.select("conv_id", "chunk", "codes", F.col("wanted").alias("after"), front.alias("front")), "chunk-costs")

    leads_to = _each(lambda codes, after: ([read_off(codes, numbers(after), state, False)[1] for state in STATES],), "to array<int>")

    def stitch(rows: pd.DataFrame) -> pd.DataFrame:
        states, state = [], START
        rows = rows.sort_values("chunk")
        for to in rows["to"]:
            states.append(state)
            state = int(to[state])
        return rows.assign(state=states, last=[False] * (len(rows) - 1) + [True]).drop(columns="to")

    # Per chunk a few numbers meet here, one such row for thousands of the conversation.
    ends = chunks.select("conv_id", "chunk", leads_to("codes", "after")["to"].alias("to"))
    conv_type = chunks.schema["conv_id"].dataType.simpleString()
    states = ends.groupBy("conv_id").applyInPandas(stitch, f"conv_id {conv_type}, chunk bigint, state int, last boolean")
    return chunks.select("conv_id", "chunk", "after").join(states, ["conv_id", "chunk"])


def find_edits(coded: DataFrame) -> DataFrame:
    """``conv_id, chunk, initials, turn, role, digest, audit, cost``: the cheapest edits, from :func:`coded_rows`.

    An ``audit`` has a letter for each edit in order: Keep, Rerole, Delete, Insert.  ``turn``,
    ``role`` and ``digest`` are those of the chunk's first row.
    """
    chunks = stored(_chunks(coded), "conversation-chunks")
    several = chunks.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select("conv_id")
    cut = stored(chunks.join(several, "conv_id").select("conv_id", "chunk", "codes"), "cut-conversations")
    whole = {"after": F.array(*map(F.lit, AT_END)), "state": F.lit(START), "last": F.lit(True)}
    known = chunks.withColumns(whole)
    if not cut.isEmpty():
        settled = chunks.join(_settled(cut), ["conv_id", "chunk"], "left")
        known = settled.withColumns({name: F.coalesce(name, value) for name, value in whole.items()})

    def edits(codes, after, state, last):
        audit, _ = read_off(codes, tuple(map(int, after)), int(state), bool(last))
        stay = sum(code.isupper() and not edit.endswith("D") for code, edit in zip(codes, EDITS.findall(audit)))
        return audit, DELETE * audit.count("D") + REROLE * audit.count("R") + INSERT * audit.count("I") + TRUNCATED * stay

    found = _each(edits, "audit string, cost bigint")("codes", "after", "state", "last")
    rows = known.select("conv_id", "chunk", "initials", "first", found.alias("found"))
    return rows.select("conv_id", "chunk", "initials", "first.turn", "first.role", "first.digest", "found.audit", "found.cost")


def repaired(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the repaired conversations, each in order in one partition.

    A chunk's edits travel just before its first row, so a task holds one chunk's edits and
    one batch of rows, however long the conversation is.
    """
    order = ["conv_id", "turn", "role", "digest", "chunk"]
    texts = _keyed(rows).withColumns({"chunk": F.lit(None).cast("bigint"), "audit": F.lit(None).cast("string")})
    marks = edits.select(*order, F.lit(None).cast("string").alias("text"), "audit")
    both = marks.unionByName(texts).repartition("conv_id")
    in_order = both.sortWithinPartitions("conv_id", "turn", "role", "digest", F.col("chunk").asc_nulls_last())

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state, place, ready = None, START, 0, deque()
        for batch in batches:
            out = []
            for now, role, text, audit in zip(batch["conv_id"], batch["role"], batch["text"], batch["audit"]):
                if now != conv:
                    conv, state, place = now, START, 0
                if audit is not None:
                    ready.extend(EDITS.findall(audit))
                    continue
                edit = ready.popleft()
                # What is inserted at the end follows the last row.
                for letter in edit + (ready.popleft() if ready and ready[0][-1] == "I" else ""):
                    if letter == "D":
                        continue
                    state = AFTER_SYSTEM[role[0]] if letter == "K" else follows(state)
                    out.append((conv, place, role if letter == "K" else ROLES[state], "" if letter == "I" else text))
                    place += 1
            yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text"])

    conv_type = rows.schema["conv_id"].dataType.simpleString()
    return in_order.select("conv_id", "role", "text", "audit").mapInPandas(apply, f"conv_id {conv_type}, place bigint, role string, text string")


def _text_digests(messages: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of ``role:text`` lines, from the ordered partitions of :func:`repaired`."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, found = None, None
        for batch in batches:
            done = []
            for now, place, role, text in zip(batch["conv_id"], batch["place"], batch["role"], batch["text"]):
                if place == 0:
                    if found:
                        done.append((conv, found.hexdigest()))
                    conv, found = now, sha256()
                found.update(f"{chr(10) * (place > 0)}{role}:{text}".encode("utf-8", "replace"))
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if found:
            yield pd.DataFrame([(conv, found.hexdigest())], columns=["conv_id", "repaired_sha256"])

    return messages.mapInPandas(digest, f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def _count(condition: Column, name: str) -> Column:
    return F.count_if(condition).alias(name)


def repair_report(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows(conv_id, turn, role, text)``: its faults, cheapest edits and repaired text.

    ``gaps`` counts missing turn numbers and ``illegal`` adjacent roles that may not follow one another.
    """
    coded = stored(coded_rows(rows), "coded-conversations")
    edits = stored(find_edits(coded), "conversation-edits")
    turns = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    faults = coded.groupBy("conv_id").agg(turns.cast("bigint").alias("gaps"), *(_count(F.col("fault") == name, name) for name in ("blank", "duplicate", "truncated")))
    # First and last initials of the chunks, so that those on both sides of a cut stand together.
    cuts = F.concat(F.substring("initials", 1, 1), F.lit("|"), F.substring("initials", -1, 1))
    in_order = lambda value: F.array_join(F.sort_array(F.collect_list(F.struct("chunk", value.alias("value"))))["value"], "")
    paths = edits.groupBy("conv_id").agg(
        F.sum(F.length("initials") - F.regexp_count("initials", F.lit(LEGAL))).alias("breaks"), in_order(cuts).alias("cuts"),
        F.sum("cost").alias("cost"), in_order(F.col("audit")).alias("audit"),
    )
    illegal = F.col("breaks") - 1 - F.regexp_count("cuts", F.lit(LEGAL))
    found = faults.join(paths, "conv_id").join(_text_digests(repaired(rows, edits)), "conv_id", "left")
    return found.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", illegal.alias("illegal"), "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
