"""Corpus operators on small tables made up here, against brute-force versions.

The rows hold what real tables do: missing ids and texts, repeated rows, ties, and further
columns whose names the operators use themselves.
"""

import math
import re
import textwrap
import zlib
from collections import Counter, defaultdict
from importlib.resources import files

import pytest

from commitscope.llm import decontamination, exact_dedup, licences, quality, secrets, sharding, simhash, token_files, urls

LONG = " ".join(f"word{i}" for i in range(3000))
ROWS = [
    (1, "one  two three four"), (2, "one two\tthree four"), (3, None), (4, ""), (5, LONG), (6, LONG + " more"),
    (7, "something else stands here"), (7, "something else stands here"), (None, "no id here"), (None, None),
]
EXTRA = ("digest", "maybe", "id", "hits", "fingerprint", "row", "component_id", "bucket0")


@pytest.fixture(scope="module")
def docs(spark):
    schema = "doc_id long, text string, " + ", ".join(f"{name} string" for name in EXTRA)
    return spark.createDataFrame([(*row, *EXTRA) for row in ROWS], schema)


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_equal_texts_are_grouped_under_the_smallest_id(docs):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[plain(text)].append(doc_id)
    want = Counter()
    for ids in groups.values():
        least = min((i for i in ids if i is not None), default=None)
        want.update((i, least, len(ids)) for i in ids)
    got = exact_dedup.mark_copies(docs).collect()
    assert Counter((r.id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_one_row_of_each_text_stays_with_its_columns(docs):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(plain(r.text) for r in kept.collect()) == Counter({plain(text) for _, text in ROWS})
    assert {r.digest for r in kept.collect()} == {"digest"}


def test_near_copies_equal_all_pairs_search(docs):
    prints = [simhash.fingerprint(text) for _, text in ROWS]
    group = list(range(len(ROWS)))
    for _ in ROWS:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((ROWS[i][0] for i in range(len(ROWS)) if group[i] == g and ROWS[i][0] is not None), default=None) for g in group}
    got = simhash.near_copies(docs).collect()
    assert Counter((r.id, r.component_id) for r in got) == Counter((ROWS[i][0], least[g]) for i, g in enumerate(group))
    assert simhash.drop_near_copies(docs).columns == docs.columns


def test_many_close_fingerprints_form_one_group(spark):
    """More fingerprints under one key than are paired off, linked in a chain of one-bit steps."""
    chain, value = [], 0
    for i in range(simhash.PAIRED + 30):
        value ^= 1 << (i % 13)
        chain.append(value | (i // 13) << 13)
    prints = spark.createDataFrame([(v,) for v in sorted(set(chain))], "fingerprint long")
    from commitscope.operators.components import components

    values, parent = sorted(set(chain)), {}
    find = lambda x: x if parent.get(x, x) == x else find(parent[x])
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    got = {r.node: r.root for r in components(simhash.close_links(prints)).collect()}
    assert {v: got.get(v, v) for v in values} == {v: find(v) for v in values}


def test_contaminated_documents_go_or_lose_the_passage(spark, docs):
    items = [("a", " ".join(f"WORD{i}" for i in range(100, 112))), ("b", "no id"), ("c", None), (None, "else")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(r for r in ROWS if r[0] not in (5, 6) and r[1] != "no id here")
    cut = {r.doc_id: r.text for r in decontamination.cut_contaminated(docs, benchmark).collect()}
    assert "word99  word112" in cut[5] and cut[3] is None
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(ROWS)


def test_shards_are_gapless_and_even(spark, docs):
    placed = sharding.assign_shards(docs, shards=3).collect()
    want = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in ROWS)
    assert Counter((r.id, r.size, r.text_crc32) for r in placed) == want
    # One key holds half of all rows.
    rows = spark.range(3000).selectExpr("if(id % 2 = 0, 1, id) as doc_id", "repeat('x', int(id % 50)) as text")
    slots, sizes = defaultdict(list), Counter()
    for r in sharding.assign_shards(rows, shards=4).collect():
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_rows_after_a_huge_one_stay_whole(spark):
    """A text of most bytes, with hundreds of short ones after it in key order."""
    rows = spark.range(600).selectExpr("id as doc_id", "repeat('x', if(id = 3, 300000, 20)) as text")
    placed = sharding.assign_shards(rows, shards=2).collect()
    assert sorted(r.id for r in placed) == list(range(600))
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [1, 599]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_licence_is_known_in_another_edition(spark):
    known = licences.known_licences(spark)
    text = known.where("licence = 'MIT'").first().text
    edition = "Copyright (c) 2020 Somebody\n" + text.upper().replace("\n", "\n\n")
    rows = [(1, edition), (2, None), (3, "Copyright 2020"), (4, text + " and more")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert [(r.id, r.licence, r.whole) for r in found] == [(1, "MIT", True)]


def numbered(spark, docs):
    return spark.createDataFrame([(i, lang, text) for i, (lang, text, _) in enumerate(docs)], "id long, lang string, text string")


def plain_surprise(trusted, text):
    """Mean surprise by an interpolated, modified Kneser-Ney model written out plainly."""
    line = lambda text: "   " + quality.marked(text)
    counts = {4: Counter(line(t)[i : i + 4] for t in trusted for i in range(len(line(t)) - 3))}
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def p(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        c = counts[len(gram)]
        n = [max(1, sum(v == k for v in c.values())) for k in range(5)]
        y = n[1] / (n[1] + 2 * n[2])
        off = [0] + [min(k, max(0, k - (k + 1) * y * n[k + 1] / n[k])) for k in (1, 2, 3)]
        after = {g: v for g, v in c.items() if g[:-1] == gram[:-1]}
        if not after:
            return p(gram[1:])
        spare = sum(off[min(3, v)] for v in after.values())
        return (c[gram] - off[min(3, c[gram])] + spare * p(gram[1:])) / sum(after.values())

    grams = [line(text)[i : i + 4] for i in range(len(line(text)) - 3)]
    return sum(-math.log(p(gram)) for gram in grams), len(grams)


def test_model_equals_plain_kneser_ney(spark):
    trusted = ["the old house by the river", "an old man and the sea sea sea", "über den Fluß 北京", "the the end"]
    texts = ["the old sea", "zzz 北京北", "an end end", "über allem", "", "😀 the 😀"]
    model = quality.Model(spark.createDataFrame([("x", t) for t in trusted], "lang string, text string"))
    rows = spark.createDataFrame([(i, "x", False, t) for i, t in enumerate(texts)], "id long, lang string, held_out boolean, text string")
    for r in quality._sums(rows, model).collect():
        surprise, symbols = plain_surprise(trusted, texts[r.id])
        assert r.symbols == symbols and r.surprise == pytest.approx(surprise, rel=1e-5)


def test_trusted_documents_are_those_called_good(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "'en' as lang", "cast(id as string) as text")
    docs = docs.unionByName(spark.createDataFrame([(7, None, "again"), (None, "en", "none")], "doc_id long, lang string, text string"))
    labels = spark.range(3000).selectExpr("cast(if(id = 5, null, id) as int) as doc_id", "if(id % 10 < 1 or id = 7, 1, 0) as quality")
    trusted = quality.trusted_documents(docs, labels)
    assert sorted(r.text for r in trusted.collect()) == sorted([*map(str, range(0, 3000, 10)), "7", "again"])
    # The filter comes before the join with the ids, which moves the texts.
    ids, bits = [line for line in trusted._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert "bucket" in bits and "bucket" not in ids


def test_only_rare_ngrams_move_and_sums_stay_the_same(spark, monkeypatch):
    trusted = spark.createDataFrame([("x", "the old house by the river"), ("x", "the old man"), ("y", "ein altes Haus")], "lang string, text string")
    texts = [("x", "the old river"), ("y", "the old house"), ("x", "zzz 北京"), ("x", ""), ("y", "ein Haus")]
    rows = spark.createDataFrame([(i, lang, False, text) for i, (lang, text) in enumerate(texts)], "id long, lang string, held_out boolean, text string")
    model, sums = quality.Model(trusted), []
    for most in (12, 1000):
        monkeypatch.setattr(quality, "FREQUENT", most)
        assert sum(len(known) for known, _ in model.frequent().values()) <= most
        sums.append({r.id: r.surprise for r in quality._sums(rows, model).collect()})
    assert sums[0] == pytest.approx(sums[1])


def test_poor_text_is_told_from_good(spark):
    good = [f"The {a} {b} walked over to the old house by the {c}." for a in ("big", "small", "young", "tired")
            for b in ("dog", "man", "girl", "horse", "teacher") for c in ("river", "hill", "road", "forest", "lake")]
    unseen = good[::10]  # not in the trusted text
    trusted = [("en", text) for text in good if text not in unseen]
    trusted = spark.createDataFrame(trusted, "lang string, text string")
    docs = [("en", text, True) for text in unseen] + [("en", "xq7 zzkw #@! vvvv qqj 0x9f " * 40, False)]
    docs += [("en", None, True), ("xx", "unknown language", True), (None, "", True)]
    rows = quality.judge(numbered(spark, docs), trusted).collect()
    assert len(rows) == len(docs) and all(r.kept == docs[r.id][2] for r in rows)


def test_poor_text_goes_without_a_language_or_a_limit_of_its_own(spark):
    good = [f"The {a} {b} walked to the {c}." for a in ("big", "small", "young", "tired") for b in ("dog", "man", "girl", "horse") for c in ("river", "hill", "road", "lake")]
    # More languages than a task keeps unpacked, with one text each.
    trusted = [("en", text) for text in good] + [(f"l{i}", good[i % len(good)]) for i in range(300)]
    trusted = spark.createDataFrame(trusted, "lang string, text string")
    junk = "xq7 zzkw #@! vvvv qqj 0x9f " * 40  # made up for the test
    docs = [(lang, text, text != junk) for lang in (None, "en", "l1", "l2", "l299") for text in (good[5], junk)]
    rows = quality.judge(numbered(spark, docs), trusted).collect()
    assert len(rows) == len(docs) and all(r.kept == docs[r.id][2] and r.limit is not None for r in rows)


def test_longest_rule_decides(spark):
    rules = [urls.Rule("allow", "org", "/"), urls.Rule("block", "example.org", "/es/")]
    pages = [("http://www.Example.ORG/es/x?q", "example.org/es/"), ("http://example.org/en", "org/"), ("http://badexample.org/es/", "org/"),
             ("no address", None), (None, None)]
    from pyspark.sql import functions as F

    rows = spark.createDataFrame(pages, "url string, want string")
    got = rows.select("want", urls.deciding_rule(urls.host_of(F.col("url")), urls.path_of(F.col("url")), rules)["rule"].alias("rule"))
    assert all(r.want == r.rule for r in got.collect())


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for result in (exact_dedup.mark_copies(none), exact_dedup.drop_copies(none), simhash.near_copies(none), sharding.assign_shards(none)):
        assert result.count() == 0


def test_token_store_gives_places_and_ids_back(spark, docs, scratch_dir):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    token_files.write_tokens(docs, path, f"{scratch_dir}/store", block_ids=50)
    tokenizer, start, want, sums = Tokenizer.from_file(path), 0, {}, {}
    got = token_files.read_tokens(spark, f"{scratch_dir}/store").orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((i for i, _ in ROWS), key=lambda i: (i is not None, i))
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        want.setdefault(doc_id, set()).add(len(ids))
        sums.setdefault(doc_id, set()).add(zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
    for row in got:
        assert row.start == start and row.n_tokens in want[row.doc_id] and row.ids_crc32 in sums[row.doc_id]
        start += row.n_tokens


def test_licence_spellings_side_by_side_and_across_lines(spark):
    known = spark.createDataFrame([("L", "License, license and sublicense in favor of the center")], "licence string, text string")
    texts = ["LICENCE licence\nand sub-\nlicense in favour of the centre", "x\nlicense license and sub license in favor of the center", "license", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.find_licences(docs, known).collect()
    assert sorted((r.id, r.licence, r.whole) for r in found) == [(0, "L", True), (1, "L", False)]


def test_licences_are_known_at_any_line_width(spark):
    def wrapped(text, width):
        """Paragraphs filled anew, but for those with a copyright statement, which ends with its line."""
        fill = lambda part: part if re.search(r"Copyright \(C\)", part) else textwrap.fill(part, width, break_long_words=False)
        return "\n\n".join(map(fill, text.split("\n\n")))

    known = licences.known_licences(spark)
    texts = [(r.licence, r.text) for r in known.collect() if "\n" in r.text]
    rows = [(f"{name} {width}", "Copyright (c) 2020 Somebody\n\n" + wrapped(text, width)) for name, text in texts for width in range(20, 100, 9)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string"), known).where("whole").collect()
    assert {(r.id, r.licence) for r in found} == {(i, i.split()[0]) for i, _ in rows}


def test_usual_licence_files_are_known(spark):
    """Files as projects have them: with a title, a holder's name, or without the advice at the end."""
    known = licences.known_licences(spark)
    folder = files("commitscope.llm") / "licence_texts"
    mit, apache, bsd = ((folder / f"{name}.txt").read_text() for name in ("MIT", "Apache-2.0", "BSD-3-Clause"))
    apache = "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\n" + apache
    head = "Copyright (c) 2020 Somebody\n\n"
    rows = [
        ("MIT", "MIT License\n\n" + head + mit), ("MIT", "The MIT License (MIT)\n\n" + head + mit), ("MIT", head + mit),
        ("Apache-2.0", apache), ("Apache-2.0", apache.split("   APPENDIX")[0]),
        ("BSD-3-Clause", head + bsd.replace("the copyright holder nor", "Some Project nor").replace("3. ", "* ").replace("2. ", "* ").replace("1. ", "* ")),
    ]
    found = licences.find_licences(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string"), known)
    assert sorted((r.id, r.licence, r.whole) for r in found.collect()) == [(i, name, True) for i, (name, _) in enumerate(rows)]


def test_any_value_of_a_credential_name_is_a_candidate(spark):
    # All credentials here are made up for the test.
    texts = {
        "so password=hunter2, then": "hunter2", "PASSWORD: Tr0ub4dor&3": "Tr0ub4dor&3", 'Token = "9233A8ECF7C5"### x': "9233A8ECF7C5",
        "api_key='abc'": "abc", "card 9807915762804490 raie": "9807915762804490", "the password is short": None,
    }
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, path string")
    found = secrets.candidates(docs).collect()
    assert sorted((r.id, r.value) for r in found) == [(i, value) for i, value in enumerate(texts.values()) if value]


def test_dictionary_of_any_size(spark):
    # All credentials here are made up for the test.
    texts = [f"password=x{i}Kq{i * 7919}" for i in range(40)] + [f"see chapter-summary-{i} there" for i in range(40)] + [None]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, path string")
    words = spark.range(30_000).selectExpr("concat('w', id) as word").union(spark.createDataFrame([("chapter",), ("summary",)], "word string"))
    found = secrets.candidates(docs)
    forest = secrets.train_forest(found.withColumn("secret", (found.id < 40).cast("int")), words)
    assert {r.id: r.secret for r in secrets.find_secrets(found, forest).collect()} == {i: i < 40 for i in range(80)}
