"""Personal data in texts made up for the test: no address, card or phone number here is real."""

from __future__ import annotations

import random
import re

from pyspark.ml.functions import array_to_vector

from commitscope.llm import personal

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_luhn(number):
    total = 0
    for place, digit in enumerate(reversed(number)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def plain_spans(text):
    count = lambda m: len(re.findall("[0-9]", m.group()))
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found = [("email", m) for m in re.finditer(EMAIL, text)]
    found += [("ip", m) for m in re.finditer(IP, text) if max(map(int, m.group().split("."))) <= 255]
    found += [("card", m) for m in re.finditer(CARD, text) if 16 <= count(m) <= 19 and plain_luhn(digits(m))]
    found += [("phone", m) for m in re.finditer(PHONE, text) if 8 <= count(m) <= 15]
    return [(kind, *m.span()) for kind, m in found]


def test_strict_spans_equal_the_patterns():
    rng = random.Random(9)
    parts = ["a@b.c", "@", "x", ".", "1.2.3.4", "256.1.1.1", "4111 1111-1111 1111", "+1 (051) 555-0588", "+", " ", "-", "é", "0", "9", "b.co@", "4111111111111111", "\n", ".org", "😀"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert personal.strict_spans(text) == plain_spans(text), text


def made_up_documents():
    """Usual and loose forms in ordinary sentences, and numbers that are none of these."""
    rng = random.Random(2)
    words = "the dog met us at home. They went on to eat at noon, with 3 of 12 more in 2017 or so".split()
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    host = lambda: f"mail{rng.randint(1, 9)}.example.org"
    phone = lambda: f"({rng.randint(100, 999)}) 555-0{rng.randint(100, 999)}"
    usual = [lambda: f"jo.{rng.randint(10, 99)}@{host()}", lambda: f"+1 {phone()}", lambda: "4111 1111 1111 1111", lambda: f"10.0.{rng.randint(0, 255)}.7"]
    loose = [lambda: f"jo.{rng.randint(10, 99)} [at] {host().replace('.', ' [dot] ')}", phone]
    other = [lambda: "2017-03-04 10:20", lambda: "4111 1111 1111 1112", lambda: f"v{rng.randint(1, 9)}.300.4.1", lambda: f"{rng.randint(10**15, 10**16 - 1)}"[:12]]
    docs = [(prose(30) + " " + rng.choice(usual)() + " " + prose(20), None) for _ in range(500)]
    docs += [(prose(20) + " " + rng.choice(other)() + " " + prose(30), None) for _ in range(500)]
    for _ in range(60):
        before, span = prose(25) + " ", rng.choice(loose)()
        docs.append((before + span + " " + prose(10), span))
    return docs


def test_loose_forms_are_found_and_prose_is_left_alone(spark):
    docs = made_up_documents()
    frame = spark.createDataFrame([(i, text, "x") for i, (text, _) in enumerate(docs)], "doc_id long, text string, row string")
    hits = alarms = 0
    for r in personal.find_personal_data(frame).collect():
        text, span = docs[r.doc_id]
        strict = plain_spans(text)
        assert r.strict == ",".join(f"{k}:{s}:{e}" for k, s, e in strict)
        added = [s for s in personal.parse_spans(r.spans) if s not in strict]
        assert set(strict) <= set(personal.parse_spans(r.spans))
        hits += span is not None and any(text[s:e] in span or span in text[s:e] for _, s, e in added)
        alarms += span is None and bool(added)
    assert hits >= 0.9 * 60 and alarms <= 0.02 * 1000, (hits, alarms)


def test_odd_rows_and_redaction(spark):
    rows = [(1, "Write to a.b@c.example, please", "r"), (2, None, "r"), (3, "", "r"), (None, "a@b.co", "r"), (4, "nothing", "r"), (4, "nothing", "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = personal.find_personal_data(docs)
    assert sorted((r.doc_id or 0, r.spans) for r in found.collect()) == [(0, "email:0:6"), (1, "email:9:22"), (2, ""), (3, ""), (4, ""), (4, "")]
    clean = personal.redact(docs.where("doc_id < 4"), found.where("doc_id < 4"))
    assert clean.columns == docs.columns
    assert {r.doc_id: (r.text, r.spans) for r in clean.collect()} == {1: ("Write to [email], please", "r"), 2: (None, "r"), 3: ("", "r")}
    assert personal.redacted("ab1234cd", "card:2:6,phone:4:7") == "ab[card]d"
    assert personal.find_personal_data(docs.limit(0)).count() == 0


def test_trees_learn_from_every_labelled_span(spark):
    # Made-up forms that differ in one number; which ones are confirmed changes with every fifth.
    rows = spark.range(30 * 1000).selectExpr("id % 30 as size").selectExpr("size", "'phone' as kind", "transform(sequence(1, 24), i -> float(if(i = 5, size, 0))) as form")
    one = "array(named_struct('kind', kind, 'start', 0, 'end', 1, 'form', form))"
    none = "array_remove(" + one + ", " + one + "[0])"
    confirmed = "size div 5 % 2 = 1"
    scanned = rows.selectExpr("form", f"if({confirmed}, {none}, {one}) as loose", f"if({confirmed}, {one}, {none}) as lessons")
    trees, _ = personal._trained(scanned)
    forms = rows.distinct().selectExpr("size", "kind", "form", f"double({confirmed}) as label", f"pmod(xxhash64(form, kind), {personal.HELD_OUT}) = 0 as held_out")
    judged = trees.transform(forms.where("not held_out").withColumn("form", array_to_vector("form")))
    assert judged.count() > 20 and judged.where("prediction != label").count() == 0
