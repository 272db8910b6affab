"""Personal data in text: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is written in the usual way; these spans always count.  Looser
patterns propose further spans, such as ``name [at] mail [dot] org`` or a phone number
without a country code, and many that are none.  Gradient-boosted trees judge these by their
form and what stands around them.

The trees learn from the documents themselves.  What the strict patterns found is rewritten
in several loose ways where it stands, and has to be told from the loose spans that nothing
confirms.  All such spans count.  A fifth of the forms is held out of the training and sets
each kind's threshold.

Positions are code points, the end excluded.  Missing texts count as empty.  Without strict
spans there is nothing to learn from, and only strict spans are given.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from commitscope.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DOT = r"(?: ?[\[({] ?(?:dot|\.) ?[\])}] ?| dot | ?\. ?)"
LOOSE = {
    "email": re.compile(rf"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]+(?: ?[\[({{] ?(?:at|@) ?[\])}}] ?| (?:at|@) |@)[a-z0-9-]+(?:{DOT}[a-z0-9-]+)+"),
    "ip": re.compile(rf"(?i)(?<![\w.:])(?:[0-9]{{1,3}}(?:{DOT}[0-9]{{1,3}}){{3}}|(?:[0-9a-f]{{1,4}}::?){{3,7}}[0-9a-f]{{1,4}})(?![\w:])"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[ ._/-]?[0-9]){12,18}(?![0-9])"),
    "phone": re.compile(r"(?<![\w.+-])(?:\(?[0-9]{1,5}\)?[ ./-]{1,2}){1,5}[0-9]{2,9}(?![\w])"),
}
#: Words that announce each kind.
CUES = {
    "email": ("mail", "email", "e-mail", "contact", "write", "correo", "courriel", "kontakt"),
    "ip": ("ip", "host", "server", "address", "login"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "karte", "tarjeta", "carte"),
    "phone": ("phone", "tel", "telephone", "call", "mobile", "cell", "fax", "telefon", "teléfono", "téléphone"),
}
AROUND = 40
HELD_OUT = 5
TREES, DEPTH, SEED = 15, 4, 3
LEAST_SCORE = 0.5
#: Scores that agree in these digits count as equal when thresholds are set.
SCORE_DIGITS = 4

Span = tuple[str, int, int]


def checksum_holds(digits: str) -> bool:
    """Luhn's check of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[Span]:
    """What ``EMAIL`` finds, looked for around each ``@`` only."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = EMAIL.match(text, start) if start < at else None
        if found:
            yield "email", start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def strict_spans(text: str) -> list[Span]:
    """All spans of the usual forms, by kind and start."""
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(int(part) <= 255 for part in m[0].split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(number := _digits(m[0])) <= 19 and checksum_holds(number)]
    return spans + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


def features(kind: str, span: str, before: str, after: str) -> list[float]:
    """The form of a span and what stands around it."""
    groups, lower = re.findall("[0-9]+", span), span.lower()
    digits = "".join(groups)
    words = re.findall(r"[\w-]+", before.lower())[-3:]
    return [float(x) for x in (
        *(kind == k for k in KINDS), len(span), len(digits), sum(map(str.isalpha, span)), sum(map(str.isupper, span)), span.count(" "),
        sum(map(span.count, ".-/_")), sum(map(span.count, "[({")), len(groups), max(map(len, groups), default=0), checksum_holds(digits) if digits else 0,
        max((int(g[:4]) for g in groups), default=0) <= 255, len(re.search(r"[a-z]*\Z", lower)[0]), "@" in span, lower.count("dot"), span.count(". "),
        any(word in CUES[kind] for word in words), before[-1:].isalnum(), before[-2:-1].isdigit(), after[:1].isspace(), after[:2].strip()[:1].isdigit(),
    )]


def rewritten(kind: str, span: str) -> list[str]:
    """Looser ways to write what a strict pattern found."""
    if kind == "email":
        name, host = span.split("@", 1)
        return [f"{name} [at] {host.replace('.', ' [dot] ')}", f"{name} at {host.replace('.', ' dot ')}", f"{name} (at) {host}", f"{name} @ {host}"]
    if kind == "ip":
        return [span.replace(".", "[.]"), span.replace(".", " dot "), span.replace(".", " . ")]
    if kind == "card":
        number = _digits(span)
        return [mark.join(re.findall(".{1,4}", number)) for mark in "._/"]
    groups = re.findall("[0-9]+", span)
    return [span[1:], span[1:].split(" ", 1)[-1], "-".join(groups[1:]), ".".join(groups[1:]), " ".join(groups[1:])]


def _apart(spans: list[Span], start: int, end: int) -> bool:
    return all(end <= s or e <= start for _, s, e in spans)


def loose_spans(text: str, strict: list[Span]) -> list[tuple[str, int, int, list[float]]]:
    """Proposed spans beside the strict ones, with their features.  They may overlap one another."""
    found = []
    for kind, pattern in LOOSE.items():
        for m in pattern.finditer(text):
            if _apart(strict, *m.span()):
                found.append((kind, *m.span(), features(kind, m[0], text[max(0, m.start() - AROUND) : m.start()], text[m.end() : m.end() + AROUND])))
    return found


def lessons(text: str, strict: list[Span]) -> list[tuple[str, list[float]]]:
    """Features of each strict span's looser forms, in the place of the strict one."""
    found = []
    for kind, start, end in strict:
        before, after = text[max(0, start - AROUND) : start], text[end : end + AROUND]
        for form in rewritten(kind, text[start:end]):
            line = before + form + after
            m = LOOSE[kind].search(line, max(0, len(before) - 1))
            if m and m.start() < len(before) + len(form) and m.end() > len(before):
                found.append((kind, features(kind, m[0], line[: m.start()], line[m.end() :])))
    return found


def named(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:])))


LOOSE_ROWS = "array<struct<kind: string, start: int, end: int, form: array<float>>>"
LESSONS = "array<struct<kind: string, form: array<float>>>"


def _scanned(docs: DataFrame) -> DataFrame:
    """``row, doc_id, strict, loose, lessons`` per document: one pass over each text."""

    @F.pandas_udf(f"strict string, loose {LOOSE_ROWS}, lessons {LESSONS}")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            strict = strict_spans(text)
            rows.append((named(strict), loose_spans(text, strict), lessons(text, strict)))
        return pd.DataFrame(rows, columns=["strict", "loose", "lessons"])

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), scan(F.coalesce("text", F.lit(""))).alias("found"))
    return rows.select("row", "doc_id", "found.*")


def _trained(scanned: DataFrame) -> tuple[GBTClassificationModel | None, dict[str, float]]:
    """The trees, and the score from which a span of each kind counts, both from every labelled span.

    Many spans look alike, so each form is stored once, with the number of its spans as weight.
    """
    unconfirmed = scanned.select(F.explode("loose").alias("l")).select("l.kind", "l.form", F.lit(0.0).alias("label"))
    confirmed = scanned.select(F.explode("lessons").alias("l")).select("l.kind", "l.form", F.lit(1.0).alias("label"))
    rows = unconfirmed.unionByName(confirmed).groupBy("kind", "label", "form").agg(F.count(F.lit(1)).cast("double").alias("spans"))
    rows = stored(rows.sortWithinPartitions("kind", "label", "form"), "personal-labelled")
    held_out = (F.pmod(F.xxhash64("form", "kind"), F.lit(HELD_OUT)) == 0).alias("held_out")
    rows = rows.select("kind", "label", "spans", array_to_vector("form").alias("form"), held_out)
    training = rows.where("not held_out")
    if training.select("label").distinct().count() < 2:
        return None, {}
    trees = GBTClassifier(featuresCol="form", labelCol="label", weightCol="spans", maxIter=TREES, maxDepth=DEPTH, seed=SEED).fit(training)
    score = F.round(vector_to_array("probability")[1], SCORE_DIGITS).alias("score")
    scores = trees.transform(rows.where("held_out")).groupBy("kind", score).agg(F.sum(F.col("label") * F.col("spans")).alias("hits"), F.sum("spans").alias("spans"))
    return trees, {kind: best_threshold(*(found[c].to_numpy() for c in ("score", "hits", "spans"))) for kind, found in scores.toPandas().groupby("kind")}


def best_threshold(scores: np.ndarray, hits: np.ndarray, spans: np.ndarray) -> float:
    """The score from which spans count so that hits and precision are best together (F1).

    Each score comes once, with its number of spans and of hits among them.  The threshold
    lies halfway to the next lower score.
    """
    order = np.argsort(-scores)
    scores, found = scores[order], np.cumsum(hits[order])
    best = int(np.argmax(2 * found / (np.cumsum(spans[order]) + found[-1])))
    lower = scores[best + 1] if best + 1 < len(scores) else 0.0
    return max(LEAST_SCORE, float(scores[best] + lower) / 2) if found[-1] else 1.1


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, strict, spans`` for every row of ``docs(doc_id, text)``.

    Both list spans as ``kind:start:end``, separated by commas; ``spans`` holds the strict
    ones and those that the trees add.  Of overlapping ones the best counts.
    """
    scanned = stored(_scanned(docs), "personal-spans")
    trees, thresholds = _trained(scanned)
    if trees is None:
        return scanned.select("doc_id", "strict", F.col("strict").alias("spans"))
    loose = scanned.select("row", F.explode("loose").alias("l")).select("row", "l.*").withColumn("form", array_to_vector("form"))
    least = F.create_map(*(F.lit(x) for kind in KINDS for x in (kind, thresholds.get(kind, 1.1))))
    judged = trees.transform(loose).select("row", "kind", "start", "end", vector_to_array("probability")[1].alias("score"))
    added = judged.where(F.col("score") >= least[F.col("kind")]).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct(-F.col("score"), "kind", "start", "end"))).alias("added")
    )

    @F.pandas_udf("string")
    def together(strict: pd.Series, added: pd.Series) -> pd.Series:
        out = []
        for known, more in zip(strict, added):
            spans = parse_spans(known)
            for span in [] if more is None else more:
                if _apart(spans, span["start"], span["end"]):
                    spans.append((span["kind"], span["start"], span["end"]))
            out.append(named(spans))
        return pd.Series(out)

    more = scanned.select("row", "strict").join(added, "row").select("row", together("strict", "added").alias("spans"))
    return scanned.join(more, "row", "left").select("doc_id", "strict", F.coalesce("spans", "strict").alias("spans"))


def parse_spans(spans: str) -> list[Span]:
    parts = (span.split(":") for span in spans.split(",") if span)
    return [(kind, int(start), int(end)) for kind, start, end in parts]


def redacted(text: str | None, spans: str) -> str | None:
    """``text`` with every span replaced by its kind, such as ``[email]``; overlapping spans are replaced as one."""
    if text is None:
        return None
    out, done = [], 0
    for kind, start, end in sorted(parse_spans(spans), key=lambda s: s[1:]):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; ``found`` comes from :func:`find_personal_data` and has each ``doc_id`` once."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([redacted(text, known or "") for text, known in zip(texts, spans)], dtype=object)

    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id")).join(found.select(F.col("doc_id").alias("id"), "spans"), "id", "left")
    text = clean("doc.text", "spans")
    return rows.select(*(text.alias(name) if name == "text" else F.col(f"doc.`{name}`") for name in docs.columns))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data of each document: strict spans by number and digest, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    counts = (F.regexp_count("strict", F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}") for kind in KINDS)
    return found.select("doc_id", *counts, F.sha2("strict", 256).alias("base_sha256"), "spans")
