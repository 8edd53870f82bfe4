"""Documents packed as token ids into sequences of fixed length, with next to no padding.

Texts longer than a sequence fill whole sequences first. What remains of each is combined: for the longest
remainder, a subset-sum search over the lengths still there finds those that fill the sequence closest to its end.
Where no combination fills it, one more document is cut to do so.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.blocks import LOWER, Block, byte_table
from starlens.llm.token_files import id_type, tokenize_documents, tokenizer_text
from starlens.session import written

LENGTH = 2048
END_ID = 1
GROUP_IDS = 1 << 22  # ids packed together in one task, about

# ASCII letters in lower case, and white space as spaces.
FOLDED = np.where(byte_table((0x09, 0x0D)), 32, LOWER).astype(np.uint8)

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def fold_words(block: Block) -> np.ndarray:
    """The block's bytes in lower case and with spaces for all blanks, for a tokenizer that drops both.

    A letter before a non-ASCII character stays, since both may form one. So does everything in a block with
    ``<|``, which may begin a token of its own.
    """
    bar = block.data[1:] == ord("|")
    if (bar & (block.data[:-1] == ord("<"))).any():
        return block.data
    alone = np.append(block.data[1:] < 0x80, True)
    return np.where(alone, FOLDED[block.data], block.data)


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room`` without passing it.

    Bit i of ``sums`` tells whether some of the lengths seen so far add up to i. Long ones are tried first, and
    backtracking keeps to them, so that short ones are left for later sequences.
    """
    sums, within = 1, (1 << room + 1) - 1
    steps = []
    for length in sorted((n for n, count in counts.items() if count and n <= room), reverse=True):
        left, share = min(counts[length], room // length), 1
        while left and not sums >> room:
            share = min(share, left)
            steps.append((length, share, sums))
            sums |= sums << length * share & within
            left, share = left - share, 2 * share
        if sums >> room:
            break
    total, taken = sums.bit_length() - 1, defaultdict(int)
    for length, share, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += share
            total -= length * share
    return dict(taken)


def combine(lengths: np.ndarray, room: int = LENGTH) -> list[list[tuple[int, int, int]]]:
    """Fill sequences of ``room`` ids with items of the given lengths, each below ``room``.

    Returns the pieces of each sequence as (item, start, length). All sequences but the last are full. A fill
    found once serves as many sequences as its lengths last for.
    """
    held: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for item, length in enumerate(lengths.tolist()):
        held[length].append((item, 0))
    counts = {length: len(items) for length, items in held.items()}
    sequences = []

    def take(length: int) -> tuple[int, int, int]:
        counts[length] -= 1
        return (*held[length].pop(), length)

    while longest := max((n for n, count in counts.items() if count), default=0):
        counts[longest] -= 1
        fill = closest_fill(counts, room - longest)
        counts[longest] += 1
        fill[longest] = fill.get(longest, 0) + 1
        gap = room - sum(length * n for length, n in fill.items())
        for _ in range(min(counts[length] // n for length, n in fill.items())):
            pieces = [take(length) for length, n in fill.items() for _ in range(n)]
            sequences.append(pieces)
            if gap and (cut := max((n for n, count in counts.items() if count), default=0)):
                item, start, _ = take(cut)
                pieces.append((item, start, gap))
                held[cut - gap].append((item, start + gap))
                counts[cut - gap] = counts.get(cut - gap, 0) + 1
                if cut - gap <= gap or any(counts[length] < n for length, n in fill.items()):
                    break  # the fill must be looked for again
        counts = {length: count for length, count in counts.items() if count}
    return sequences


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID,
                   group_ids: int = GROUP_IDS, folds_words: bool = True) -> DataFrame:
    """Pack the token ids of all documents, each followed by ``end_id``, into sequences of at most ``length`` ids.

    Returns a row for each piece of a document: doc_id, start (the document's ids before it), length,
    doc_tokens (all ids of the document), sequence_id, offset (the sequence's ids before it) and ids, as
    little-endian 32-bit integers. The pieces of a sequence leave no gap. Documents are dealt at random into
    groups of about ``group_ids`` ids, which are packed apart, each with one sequence at most that isn't full.
    ``folds_words`` must be false for a tokenizer to which white space or capitals matter.
    Null texts are empty, null doc_ids stay null, repeated rows are packed repeatedly, and other columns are
    left out.
    """
    kind = id_type(tokenizer)
    tokenized = written(tokenize_documents(docs, tokenizer, kind, fold_words if folds_words else None), "packed-tokens")
    total = tokenized.agg(F.sum(F.col("n_ids") + 1)).first()[0] or 0
    groups = 1 + total // group_ids
    # The row's place in the table keeps repeated documents apart.
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("group")

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, ids, number = [], [], 0
        for batch in batches:
            number = batch.column("group")[0].as_py()
            doc_ids += batch.column("doc_id").to_pylist()
            ids += [np.append(np.frombuffer(i, kind), np.uint32(end_id)).astype("<u4", copy=False)
                    for i in batch.column("ids").to_pylist()]
        sizes = np.array([len(i) for i in ids])
        sequences = [[(item, start, length)] for item, size in enumerate(sizes.tolist())
                     for start in range(0, size - length + 1, length)]
        rest = np.flatnonzero(sizes % length)
        whole = sizes // length * length
        sequences += [[(int(rest[i]), int(whole[rest[i]]) + start, size) for i, start, size in pieces]
                      for pieces in combine(sizes[rest] % length, length)]
        for first in range(0, len(sequences), 1000):
            rows = []
            for place, pieces in enumerate(sequences[first:first + 1000], first):
                offset = 0
                for item, start, size in pieces:
                    rows.append((doc_ids[item], start, size, len(ids[item]), (number << 32) + place, offset,
                                 ids[item][start:start + size].tobytes()))
                    offset += size
            names = [field.split()[0] for field in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.binary() if name == "ids" else pa.int64())
                 for name, column in zip(names, zip(*rows, strict=True), strict=True)], names)

    return tokenized.select(group, "doc_id", "ids").groupBy("group").applyInArrow(
        pack_group, PIECES)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed with the word tokenizer in TOKENIZER_DIR, with a checksum of each piece."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_text(name="word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
