"""Token ids stored as long arrays with compressed document boundaries.

A store is a folder of Parquet rows, each a block of whole documents in ascending id
order (null ids first):

* ``ids``: the documents' token ids one after the other, each document closed by the
  end id, as little-endian unsigned integers of ``width`` bytes;
* ``low``, ``high``: where each document ends in ``ids``, in Elias-Fano form.  Of every
  end, the ``low_bits`` lowest bits stand packed in ``low``; the rest is kept in ``high``
  as the distance of one set bit from the next.  That takes about two bits a document
  more than its average length needs, where a table of offsets takes 64;
* ``samples``: the position in ``high`` of every 64th set bit, so that the end of a
  document is found without reading the bits before it;
* ``part``, ``block``: the order of the blocks, and ``doc_ids``, ``n_ids``.

Parquet gives the blocks atomic commits on any store that Spark can write to.  A null
text is stored as the end id alone.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from commitscope.llm.pieces import PieceCache, chunks
from commitscope.session import fresh_dir

END_ID = 2
BLOCK_IDS = 2_000_000
SAMPLE = 64
TOKENIZER_FILE = "byte_bpe_50k.json"
STORE = (
    "part int, block int, doc_ids array<long>, n_ids long, width int, ids binary,"
    " low_bits int, low binary, high binary, samples binary"
)


class EliasFano:
    """A non-decreasing list of whole numbers, read by position."""

    def __init__(self, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.low_bits, self.low, self.high = low_bits, low, np.frombuffer(high, np.uint8)
        self.samples = np.frombuffer(samples, "<u4")

    @classmethod
    def of(cls, values: list[int]) -> EliasFano:
        ends = np.asarray(values, np.int64)
        low_bits = max(0, int(ends[-1] // len(ends)).bit_length() - 1) if len(ends) else 0
        low = (ends[:, None] >> np.arange(low_bits)) & 1
        ones = (ends >> low_bits) + np.arange(len(ends))
        high = np.zeros(int(ones[-1]) + 1 if len(ends) else 0, np.uint8)
        high[ones] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(low_bits, pack(low), pack(high), ones[::SAMPLE].astype("<u4").tobytes())

    def __getitem__(self, i: int) -> int:
        """The number at position ``i``: from the nearest sampled bit on, then its low bits."""
        at = int(self.samples[i // SAMPLE])
        left = i % SAMPLE
        while True:
            byte = int(self.high[at >> 3]) >> (at & 7)
            if byte.bit_count() > left:
                break
            left -= byte.bit_count()
            at = (at | 7) + 1
        while left or not byte & 1:
            left -= byte & 1
            byte >>= 1
            at += 1
        first = i * self.low_bits
        chunk = int.from_bytes(self.low[first >> 3 : (first + self.low_bits + 7) >> 3], "little")
        return (at - i) << self.low_bits | (chunk >> (first & 7)) & ((1 << self.low_bits) - 1)


class Packer:
    """Texts to packed ids by the ``tokenizers`` library."""

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task a core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        cut = json.loads(spec)["pre_tokenizer"] or {}
        plain = cut.get("type") == "ByteLevel" and cut.get("use_regex") and not cut.get("add_prefix_space")
        self.split = chunks if plain and self.tokenizer.normalizer is None else lambda text: [text]
        self.cache = PieceCache(self._encode)

    def _encode(self, texts: list[str]):
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array(self.dtype.char, found.ids).tobytes()

    def pack(self, text: str | None) -> bytes:
        return self.cache.joined(self.split(text or ""))


@lru_cache(maxsize=2)
def _packer(spec: str) -> Packer:
    """One tokenizer for each Python worker and file."""
    return Packer(spec)


def _block(part: int, block: int, width: int, docs: list[tuple[object, bytes]]) -> dict:
    ends = np.cumsum([len(ids) // width for _, ids in docs]).tolist()
    marks = EliasFano.of(ends)
    return {
        "part": part, "block": block, "doc_ids": [None if pd.isna(d) else int(d) for d, _ in docs], "n_ids": ends[-1],
        "width": width, "ids": b"".join(ids for _, ids in docs), "low_bits": marks.low_bits, "low": marks.low,
        "high": marks.high.tobytes(), "samples": marks.samples.tobytes(),
    }


def write_tokens(docs: DataFrame, tokenizer_path: str, out: str, end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> None:
    """Encode ``docs(doc_id, text)`` into a new store at ``out``."""
    with open(tokenizer_path) as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def blocks(batches):
        packer, part, n, held, size = _packer(spec.value), TaskContext.get().partitionId(), 0, [], 0
        end = np.array([end_id], packer.dtype).tobytes()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                held.append((doc_id, packer.pack(text) + end))
                size += len(held[-1][1])
                if size >= block_ids * packer.dtype.itemsize:
                    yield pd.DataFrame([_block(part, n, packer.dtype.itemsize, held)])
                    n, held, size = n + 1, [], 0
        if held:
            yield pd.DataFrame([_block(part, n, packer.dtype.itemsize, held)])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, STORE).write.parquet(out)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a store: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    store = spark.read.schema(STORE).parquet(path)
    parts = store.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row for each partition written
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    sizes = store.select("part", "block", F.col("n_ids").alias("n"))
    sizes = sizes.withColumn("block_start", before(Window.partitionBy("part").orderBy("block")))
    starts = sizes.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("first"))

    def documents(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                marks = EliasFano(row.low_bits, row.low, row.high, row.samples)
                ids = np.frombuffer(row.ids, f"<u{row.width}")
                ends = [marks[i] for i in range(len(row.doc_ids))]
                spans = list(zip([0, *ends], ends))
                yield pd.DataFrame({
                    "part": row.part, "block": row.block, "doc_id": pd.array(row.doc_ids, "Int64"),
                    "at": [start for start, _ in spans], "n_tokens": [end - start for start, end in spans],
                    "ids_crc32": [zlib.crc32(ids[start:end].astype("<u4").tobytes()) for start, end in spans],
                })

    found = store.drop("n_ids").mapInPandas(documents, "part int, block int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenised_documents(spark: SparkSession, root: str, tokenizers: str | None = None, out: str | None = None) -> DataFrame:
    """Write all documents to a token store and read their places and checksums back."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    out = out or fresh_dir(spark, "token-store")
    write_tokens(spark.read.parquet(f"{root}/documents.parquet"), path, out)
    return read_tokens(spark, out)
