"""Documents as compact files of token ids, in the order of their ids, readable from any place.

Frequent tokens get small numbers. A number takes one to four bytes, and its length is kept in a
separate control byte for each four numbers, so a decoder finds all numbers of a block by table lookup.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlens.llm.blocks import Block, byte_table, ranges
from starlens.llm.token_pieces import PieceTokens, tokenize
from starlens.session import new_run_folder

# The kind of each byte. Bytes of non-ASCII characters may be letters, digits, signs or white space, and a
# bar may belong to a token like <|endoftext|>.
SIGN, BLANK, LETTER, DIGIT, QUOTE, OTHER = range(6)
KINDS = np.select([byte_table((0x09, 0x0D), (0x20, 0x20)), byte_table((0x41, 0x5A), (0x61, 0x7A)),
                   byte_table((0x30, 0x39)), byte_table((0x27, 0x27)), byte_table((0x7C, 0x7C), (0x80, 0xFF))],
                  [BLANK, LETTER, DIGIT, QUOTE, OTHER], SIGN).astype(np.uint8)
END_ID = 0
BLOCK_IDS = 1 << 18  # ids in one block of a file, at least, but for the last

# For each control byte: the length of its four numbers, and where they begin.
CONTROL_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
CONTROL_STARTS = np.cumsum(CONTROL_LENGTHS, axis=1) - CONTROL_LENGTHS
CONTROL_TOTALS = CONTROL_LENGTHS.sum(axis=1)
KEPT_BITS = np.array([0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Numbers below 2**32 as control bytes and data bytes."""
    numbers = numbers.astype("<u4")
    sizes = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= sizes[:, None]]
    quads = np.append(sizes, np.zeros(-len(sizes) % 4, np.uint8)).reshape(-1, 4)
    return (quads << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes(), data.tobytes()


def unpack(controls: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers of ``pack``."""
    codes = np.frombuffer(controls, dtype=np.uint8)
    totals = CONTROL_TOTALS[codes]
    starts = ((np.cumsum(totals) - totals)[:, None] + CONTROL_STARTS[codes]).ravel()[:count]
    padded = np.frombuffer(data + bytes(4), dtype=np.uint8)
    wide = np.zeros(count, dtype=np.uint32)
    for place in range(4):
        wide |= padded[np.minimum(starts + place, len(padded) - 1)].astype(np.uint32) << np.uint32(8 * place)
    return wide & KEPT_BITS[CONTROL_LENGTHS[codes].ravel()[:count] - 1]


def word_cuts(block: Block) -> np.ndarray:
    """Places where the tokenizer's own words surely begin.

    These are before white space that follows something else, and between ASCII letters, digits and
    signs; an apostrophe may begin a word like ``'ll``, so nothing is cut after it. Non-ASCII white
    space is rare: after characters whose UTF-8 form looks like one of those, no cut is made. Nor is one
    made beside a bar, since added tokens like ``<|endoftext|>`` have them.
    """
    kinds = KINDS[block.data]
    at = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    own, before = kinds[at], kinds[at - 1]
    second, third = block.data[np.maximum(at - 2, 0)], block.data[np.maximum(at - 3, 0)]
    unsure = (before == OTHER) & ((second == 0xC2) | (third >= 0xE1) & (third <= 0xE3) | (at < 3))
    plain = (before != BLANK) & (before != QUOTE) & (before != OTHER) & (own != OTHER)
    return at[(own == BLANK) & ~unsure | plain & ~((before == SIGN) & (own == QUOTE))]


def tokenizer_text(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file, by default ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def _piece_tokens(tokenizer: str) -> PieceTokens:
    """What a worker knows of a tokenizer's pieces, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # other tasks have the other cores
    loaded = Tokenizer.from_str(tokenizer)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in loaded.encode_batch_fast(pieces, add_special_tokens=False)]
        counts = np.array([len(i) for i in ids], np.int64)
        return np.fromiter(chain.from_iterable(ids), np.int32, int(counts.sum())), counts

    return PieceTokens(encode)


TOKENIZED = "doc_id long, n_ids long, ids binary"


def id_type(tokenizer: str, *more: int) -> str:
    """The smallest unsigned type that holds all ids of a tokenizer, and ``more``."""
    return "<u2" if max(*Tokenizer.from_str(tokenizer).get_vocab().values(), *more) < 1 << 16 else "<u4"


def ids_of(column: pa.Array, kind: str) -> np.ndarray:
    """All ids in a column of binary ids, one after another."""
    column = column.cast(pa.large_binary())
    _, offsets, values = column.buffers()
    if values is None:
        return np.zeros(0, kind)
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(values, np.uint8)[bounds[0]:bounds[-1]].view(kind)


def tokenize_documents(docs: DataFrame, tokenizer: str, kind: str,
                       fold: Callable[[Block], np.ndarray] | None = None) -> DataFrame:
    """doc_id, n_ids and the token ids of each text, as binary numbers of type ``kind``; a null text is empty.

    ``fold`` may replace bytes of a block by others that are the same to this tokenizer.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _piece_tokens(tokenizer)
        for batch in batches:
            at = 0
            for block, ids, counts in tokenize(batch.column("text"), word_cuts, tokens, fold=fold):
                data = ids.astype(kind)
                offsets = np.append(0, np.cumsum(counts)) * data.itemsize
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(block)), pa.array(counts), pa.Array.from_buffers(
                        pa.binary(), len(block), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])],
                    ["doc_id", "n_ids", "ids"])
                at += len(block)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, TOKENIZED)


def rank_ids(tokenized: DataFrame, first_id: int, kind: str) -> np.ndarray:
    """All token ids that occur, the most frequent first, but for ``first_id``, which leads in any case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.int64)
        for batch in batches:
            ids = ids_of(batch.column("ids"), kind)
            for first in range(0, len(ids), BLOCK_IDS):
                found = np.bincount(ids[first:first + BLOCK_IDS], minlength=len(seen))
                found[:len(seen)] += seen
                seen = found
        ids = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(seen[ids], pa.int64())], ["id", "n"])

    counts = (tokenized.select("ids").mapInArrow(count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id"))
    ids = [row.id for row in counts.collect()]  # no longer than the vocabulary
    return np.array([first_id, *(i for i in ids if i != first_id)], dtype="<u4")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> str:
    """Write all documents as token ids, in ascending order of doc_id, and return ``folder``.

    ``folder`` must be new. It gets ``blocks``, Parquet files whose rows hold the packed numbers of
    several documents, and ``ids``, the token id of each number. ``end_id`` follows each document. Null
    texts are empty, null doc_ids come first, and repeated rows are written repeatedly. The texts are
    tokenized once, into ``tokens``; all files are written by Spark, so that a lost task is done again.
    """
    spark, kind = docs.sparkSession, id_type(tokenizer, end_id)
    tokenize_documents(docs, tokenizer, kind).write.option("compression", "zstd").parquet(f"{folder}/tokens")
    tokenized = spark.read.parquet(f"{folder}/tokens")
    ids = rank_ids(tokenized, end_id, kind)
    spark.createDataFrame([(json.dumps(ids.tolist()),)], "ids string").coalesce(1).write.parquet(f"{folder}/ids")
    shared = spark.sparkContext.broadcast(ids)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.zeros(int(shared.value.max()) + 1, np.uint32)
        numbers[shared.value] = np.arange(len(shared.value))
        end = np.array([end_id], kind)
        part, before, held, doc_ids, sizes, ids = None, 0, 0, [], [], []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int64()), pa.array([before], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([sizes], pa.list_(pa.int64())),
                 *(pa.array([packed], pa.binary()) for packed in pack(numbers[np.concatenate(ids)]))],
                ["part", "before", "doc_ids", "n_ids", "controls", "data"])

        for batch in batches:
            for own, doc_id, count, text_ids in zip(*(batch.column(c).to_pylist() for c in batch.schema.names), strict=True):
                if ids and held >= BLOCK_IDS:
                    yield block()
                    before, held, doc_ids, sizes, ids = before + held, 0, [], [], []
                part = own
                doc_ids.append(doc_id)
                sizes.append(count + 1)
                ids += [np.frombuffer(text_ids, kind), end]
                held += count + 1
        if ids:
            yield block()

    # A range of ids is one part; parts are numbered in the order of the ranges.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (tokenized.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids")
     .select(F.spark_partition_id().cast("long").alias("part"), "doc_id", "n_ids", "ids").mapInArrow(
        gather, "part long, before long, doc_ids array<long>, n_ids array<long>, controls binary, data binary")
     .write.option("compression", "none").parquet(f"{folder}/blocks"))
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files: part, first (how many ids come before the block), doc_ids, n_ids, controls and data."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = parts.select("part", F.coalesce(before, F.lit(0)).alias("part_first"))
    return blocks.join(firsts, "part").withColumn("first", F.col("part_first") + F.col("before")).drop(
        "part_first", "before")


def file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Decode token files and sum up each document.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the end id) and ids_crc32
    (over its ids as little-endian 32-bit integers).
    """
    row = spark.read.parquet(f"{folder}/ids").first()
    token_ids = spark.sparkContext.broadcast(np.array(json.loads(row.ids), dtype="<u4"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, doc_ids, sizes, controls, data in zip(
                    *(batch.column(c).to_pylist() for c in batch.schema.names), strict=True):
                ids = token_ids.value[unpack(controls, data, sum(sizes))]
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(first + ends - sizes), pa.array(sizes, pa.int64()),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, folder).select("first", "doc_ids", "n_ids", "controls", "data").mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files with the byte-level tokenizer in TOKENIZER_DIR, and read them back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return file_digests(spark, write_token_files(docs, tokenizer_text(), new_run_folder(spark, "token-files")))
