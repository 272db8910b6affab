"""Text helpers of the corpus operators against plain definitions, on texts made up here."""

import os
import random

import pytest
import tiktoken

from commitscope.llm import bpe, decontamination, simhash, token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [None, "", " ", "aaaaaaa", "It's 12,5 km.\n\n  Isn't it?", "é😀 　x\x1cy", "the " * 500 + "x" * 3000]


def test_encoding_equals_plain_merges_and_decodes_back():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)) as file:
        ranks = file.read()
    coder = bpe.TextCoder(ranks)
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    for text in TEXTS:
        packed = coder.encode(text)
        assert list(memoryview(packed).cast("I")) == plain.encode_ordinary(text or "")
        assert coder.decode(packed) == (text or "")


def test_new_words_need_few_new_states():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)) as file:
        coder = bpe.TextCoder(file.read())
    pick, parts = random.Random(1), "the and ing tion er on re th en at ou ly st ha".split()
    words = ["".join(pick.choices(parts, k=5)) for _ in range(3000)]
    coder.encode(" ".join(words))
    assert len(coder.transducer.states) < 3 * len(words)


@pytest.mark.parametrize("values", [[1], [0, 0, 5], [7, 7, 90, 4000], list(range(3, 9000, 41))])
def test_boundaries_read_back(values):
    marks = token_files.EliasFano.of(values)
    stored = token_files.EliasFano(marks.low_bits, marks.low, marks.high.tobytes(), marks.samples.tobytes())
    assert [stored[i] for i in range(len(values))] == values


def test_passage_is_found_and_cut():
    item = "one two three four five six seven eight nine ten eleven"
    windows = decontamination.item_windows([("q", item), ("none", None)])
    words, spans, items = decontamination.scan(f"Before, {item.upper()}! after", windows)
    assert (words, spans, items) == (13, [(1, 11)], ["q"])
    assert decontamination.cut(f"Before, {item}! after", spans) == "Before, ! after"
    assert decontamination.scan(None, windows) == (0, [], [])


def test_texts_without_words_have_fingerprint_zero():
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("A  b") == simhash.fingerprint("a b") != 0
