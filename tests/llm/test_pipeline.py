"""All stages from raw documents to token ids, and single stages against plain versions.

The documents are made up here: sentences from a few words, with copies, missing and odd rows.
"""

import gc
import hashlib
import os
import random
import re

import pandas as pd
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from commitscope.llm import bpe, decontamination, simhash

WORDS = "river stone under bright morning carry letter window garden slowly answer winter harbour paper follow".split()
ITEM = "which of these twelve words stands only in the evaluation set today"


def sentence(seed: int, words: int = 60) -> str:
    """Text that repeats for the same seed and has no shingles in common with others, beyond chance."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words)) + f" number {seed}."


ROWS = [
    *((i, "en", sentence(i)) for i in range(60)),
    (100, "en", sentence(7)), (101, "en", sentence(7).replace(" ", "  ")),  # copies of 7
    (102, "en", f"{sentence(200, 20)} {ITEM.upper()}! {sentence(201, 20)}"),  # holds the item
    (103, "en", "zq§xx#kk " * 80),  # junk
    (104, None, None), (105, "en", ""), (106, None, sentence(202)),
]
CLASHING = ("id", "digest", "fingerprint", "hits", "token_ids", "doc")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, lang string, text string, " + ", ".join(f"{name} string" for name in CLASHING)
    docs = spark.createDataFrame([(*row, *CLASHING) for row in ROWS], schema)
    labels = spark.createDataFrame([(i, 1) for i in range(50)] + [(103, 0), (None, 1)], "doc_id long, quality int")
    items = spark.createDataFrame([("a", ITEM), ("b", None), ("c", "")], "item_id string, text string")
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", items)):
        table.write.parquet(f"{root}/full/{name}.parquet")
        table.limit(0).write.parquet(f"{root}/empty/{name}.parquet")
    return root


def test_clean_documents_reach_the_end(spark, folder):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, f"{folder}/full").collect()}
    # 104 and 105 are both empty, so one of them stays.
    assert set(rows) == {*range(60), 104, 106}
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)) as file:
        ranks = bpe.read_ranks(file.read())
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = {doc_id: text for doc_id, _, text in ROWS}
    for doc_id, row in rows.items():
        ids = list(memoryview(bytes(row.token_ids)).cast("I"))
        assert ids == plain.encode_ordinary(texts[doc_id] or "") and row.n_tokens == len(ids)
        assert row.digest == "digest" and row.doc == "doc"


def test_empty_tables_pass_all_stages(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0


def test_hit_words_equal_a_plain_scan(spark, scratch_dir):
    pick = random.Random(5)
    texts = [None, "", "a", "A. b"] + [" ".join(pick.choice("abc") for _ in range(n)) for n in (9, 10, 11, 60, 400)] + ["é  x " * 9]
    items = [("i1", texts[8][20:60]), ("i2", texts[7]), ("i10", "a b"), ("i3", "é  x " * 4), ("i4", None), ("i5", "...")]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    want = set()
    for doc_id, text in enumerate(texts):
        words, hit, found = cut(text), set(), set()
        for item, passage in items:
            own = cut(passage)
            size = min(10, len(own))
            for window in {tuple(own[i : i + size]) for i in range(len(own) - size + 1) if size}:
                for i in range(len(words) - size + 1):
                    if tuple(words[i : i + size]) == window:
                        hit.update(range(i, i + size))
                        found.add(item)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want.add((doc_id, len(words), len(hit), len(found), digest, bool(hit)))
    assert {tuple(r) for r in decontamination.benchmark_contamination(spark, scratch_dir).collect()} == want


@pytest.mark.parametrize("text", ["one", "one two", "One two three four", "a b a b a b a b", "é x\x1cy  z\tZ z", sentence(1, 5000), "x " * 3000])
def test_fingerprint_equals_its_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 3) & (2**64 - 1) == want


def test_workers_keep_no_encoder_for_later_steps(spark):
    def count(batches):
        for _ in batches:
            gc.collect()
            yield pd.DataFrame({"n": [sum(type(x) is bpe.TextCoder for x in gc.get_objects())]})

    texts = spark.range(400).selectExpr("concat('text ', id) as text").repartition(4)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)
    assert len(bpe.encode(texts, ranks, F.col("text")).collect()) == 400
    assert {r.n for r in texts.mapInPandas(count, "n long").collect()} == {0}
