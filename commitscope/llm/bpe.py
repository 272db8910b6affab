"""Byte-level BPE encoding by a lazily determinised transducer, and streaming decoding.

A token sequence is the encoding of its bytes exactly when every two neighbours in it
are, so an encoder needs to remember only where the tokens still open began and which
token stood before each.  ``Transducer`` reads a text byte by byte and keeps every such
reading alive until the following bytes rule it out, which takes no more bytes than
the longest token has.  Each state names the token that ends there if the text does, so
the encoding is read off from the last state backwards, token by token.
States and their transitions are made when first needed and then looked up.

Texts are cut by the split pattern of the vocabulary first, each piece encoded for
itself.  Merges are given as ranks: the pair whose joined bytes have the lowest rank
merges first, from left to right.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from operator import getitem
from weakref import WeakKeyDictionary

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from commitscope.llm.pieces import LONG, SPACE, chunks

SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
RANKS_FILE = "byte_bpe_50k.tiktoken"
MAX_STATES = 220_000
MAX_CHUNKS = 150_000
DECODE_BLOCK = 65_536
NOTHING = 2**32 - 1


def read_ranks(lines: str) -> dict[bytes, int]:
    """``<base64 of the token's bytes> <rank>`` lines -> rank of each token."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines())}


class State(dict):
    """The next state for each byte met so far.

    ``readings`` are the live ones, each a trie node and, in the lower 32 bits, the token
    before it.  The first is the encoding of the bytes so far, at node 0 and after
    ``token``; in the others a token is still open.
    """

    __slots__ = ("readings", "token", "advance")

    def __init__(self, readings: tuple[int, ...], advance: Callable[[State, int], State]):
        self.readings, self.token, self.advance = readings, readings[0], advance

    def __missing__(self, byte: int) -> State:
        found = self[byte] = self.advance(self, byte)
        return found


class Transducer:
    """Merges compiled to a trie of tokens; states over it are made on demand."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int | None] = [None]
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            parts = self._merge(token, rank)
            if len(parts) == 2:
                self.parts[rank] = (ranks[parts[0]], ranks[parts[1]])
            if len(parts) <= 2:  # any other token can't come out of merges
                self._insert(token, rank)
        self.edges: tuple[dict, dict] = {}, {}
        self.sizes = {rank: len(token) for rank, token in self.tokens.items()}
        self.states: dict[tuple[int, ...], State] = {}
        self._forget()

    def _merge(self, token: bytes, below: int) -> list[bytes]:
        """The token's bytes after all merges of a rank lower than ``below``."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], below), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _insert(self, token: bytes, rank: int) -> None:
        node = 0
        for byte in token:
            if byte not in self.children[node]:
                self.children[node][byte] = len(self.children)
                self.children.append({})
                self.token_at.append(None)
            node = self.children[node][byte]
        self.token_at[node] = rank

    def _edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """The symbols at one edge of a token while it forms, and the rank that ends each."""
        found = self.edges[side].get(token)
        if found is None:
            found = self.edges[side][token] = [(self.tokens[token], float("inf"))]
            while token in self.parts:
                until, token = token, self.parts[token][side]
                found.append((self.tokens[token], until))
        return found

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether no merge across the boundary comes before both tokens are whole."""
        if left == NOTHING:
            return True
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                across = self.ranks.get(a + b)
                if across is not None and across < a_until and across <= b_until:
                    return False
        return True

    def _forget(self) -> None:
        for state in self.states.values():
            state.clear()  # states point at each other, which would keep them in memory
        start = (NOTHING,)
        self.start = State(start, self._advance)
        self.states = {start: self.start}
        self.fits: dict[int, bool] = {}

    def _advance(self, state: State, byte: int) -> State:
        """The state after one more byte."""
        children, token_at, fits = self.children, self.token_at, self.fits
        whole, still_open = None, []
        for reading in state.readings:
            child = children[reading >> 32].get(byte)
            if child is None:
                continue
            before, token = reading & NOTHING, token_at[child]
            if whole is None and token is not None:
                pair = before << 32 | token
                if pair not in fits:
                    fits[pair] = self._may_follow(before, token)
                if fits[pair]:
                    whole = token
            if children[child]:
                still_open.append(child << 32 | before)
        readings = (whole, *still_open)
        found = self.states.get(readings)
        if found is None:
            found = self.states[readings] = State(readings, self._advance)
        return found

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > MAX_STATES:
            self._forget()
        path, sizes, end, ids = list(accumulate(piece, getitem, initial=self.start)), self.sizes, len(piece), []
        while end:
            token = path[end].token
            ids.append(token)
            end -= sizes[token]
        ids.reverse()
        return ids

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text as it becomes complete; bytes of an unfinished character wait for the next block."""
        decoder, ids = codecs.getincrementaldecoder("utf-8")("replace"), list(ids)
        for at in range(0, len(ids), DECODE_BLOCK):
            yield decoder.decode(b"".join(map(self.tokens.__getitem__, ids[at : at + DECODE_BLOCK])))
        yield decoder.decode(b"", final=True)


class Known(dict):
    """Packed ids of chunks, worked out when first asked for; long chunks are not kept.

    ``before`` holds chunks met earlier, which are taken over when they come again.
    """

    def __init__(self, encode: Callable[[str], bytes], before: dict[str, bytes]):
        self.encode, self.before = encode, before

    def __missing__(self, chunk: str) -> bytes:
        found = self.before.get(chunk)
        if found is None:
            found = self.encode(chunk)
        if len(chunk) <= LONG:
            self[chunk] = found
        return found


class TextCoder:
    """Encodes whole texts to packed ids, remembering the chunks it has met."""

    def __init__(self, ranks: str, split: str = SPLIT):
        self.transducer, self.split = Transducer(read_ranks(ranks)), regex.compile(split)
        self.known = Known(self._encode_chunk, {})

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk.lstrip(" ").isalpha():
            return array("I", self.transducer.encode(chunk.encode())).tobytes()
        ids = array("I")
        for piece in self.split.findall(chunk):
            ids.extend(self.transducer.encode(piece.encode()))
        return ids.tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's ids as unsigned 32-bit integers; null and empty texts have none."""
        if len(self.known) > MAX_CHUNKS:
            self.known = Known(self._encode_chunk, dict(self.known))
        collecting = gc.isenabled()
        gc.disable()  # states are many and live long: searching them is wasted
        try:
            return b"".join(map(self.known.__getitem__, chunks(text or "")))
        finally:
            if collecting:
                gc.enable()

    def decode(self, packed: bytes) -> str:
        return "".join(self.transducer.decode(memoryview(packed).cast("I")))


_coders: WeakKeyDictionary[Broadcast, TextCoder] = WeakKeyDictionary()


def _coder(ranks: Broadcast) -> TextCoder:
    """One coder for each Python worker and broadcast vocabulary.

    It goes when the worker drops the vocabulary for tasks that don't need it, so that
    later steps have its memory.
    """
    if ranks not in _coders:
        _coders[ranks] = TextCoder(ranks.value)
    return _coders[ranks]


def _broadcast_ranks(spark: SparkSession, ranks_path: str):
    with open(ranks_path) as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, ranks_path: str, text: Column, name: str = "ids") -> DataFrame:
    """Add the token ids of ``text``, packed as little-endian unsigned 32-bit integers."""
    ranks = _broadcast_ranks(docs.sparkSession, ranks_path)

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_coder(ranks).encode(t) for t in texts], dtype=object)

    return docs.withColumn(name, of(text))


def decode(docs: DataFrame, ranks_path: str, ids: Column, name: str = "decoded") -> DataFrame:
    """Add the text that packed ``ids`` stand for."""
    ranks = _broadcast_ranks(docs.sparkSession, ranks_path)

    @F.pandas_udf("string")
    def of(packed: pd.Series) -> pd.Series:
        return pd.Series([_coder(ranks).decode(i) for i in packed], dtype=object)

    return docs.withColumn(name, of(ids))


def round_trip(docs: DataFrame, ranks_path: str, text: Column, name: str = "coded") -> DataFrame:
    """Add ``name`` with the ``ids`` of ``text`` and what they decode to, each text encoded once."""
    ranks = _broadcast_ranks(docs.sparkSession, ranks_path)

    @F.pandas_udf("ids binary, decoded string")
    def of(texts: pd.Series) -> pd.DataFrame:
        coder = _coder(ranks)
        packed = [coder.encode(t) for t in texts]
        return pd.DataFrame({"ids": packed, "decoded": list(map(coder.decode, packed))})

    return docs.withColumn(name, of(text))


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of each document's ids and of the text they decode to."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, path, F.col("text")).select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
