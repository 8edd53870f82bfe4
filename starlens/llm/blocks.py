"""Texts as flat byte arrays: words, lines and windows of a block of documents, found with numpy.

A column of an Arrow batch already is one UTF-8 byte array with document bounds. Splitting and
hashing it as a whole costs a few nanoseconds a byte, where a Python loop over words costs a hundred.
Blocks are cut between documents at about a megabyte, which bounds the working arrays; a document is
never cut, so a very long one makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20

# Put before the names of a table's own columns while an operator adds some for its work.
OWN = "own "

# ASCII letters in lower case; every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A table over byte values that is true in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Letters, digits and all bytes of non-ASCII characters.
WORD_BYTES = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
NOT_BLANK = ~byte_table((0x09, 0x0D), (0x20, 0x20))


@dataclass(frozen=True)
class Block:
    """Rows ``first`` to ``last`` (exclusive) of a batch; document i is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks; a null is an empty text."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a block, in order; those of document i are ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def document(self) -> np.ndarray:
        """The block's document that each span belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_spans(block: Block, inside: np.ndarray) -> Spans:
    """Longest runs of bytes for which the table ``inside`` is true, never across two documents."""
    size = len(block.data)
    mask = inside[block.data]
    edge = np.zeros(size + 1, dtype=bool)
    edge[block.bounds] = True
    begins = mask.copy()
    begins[1:] &= ~mask[:-1] | edge[1:size]
    stops = mask.copy()
    stops[:-1] &= ~mask[1:] | edge[1:size]
    starts = np.flatnonzero(begins)
    return Spans(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, block.bounds))


def find_lines(block: Block) -> Spans:
    """Lines between line feeds, without them; a document of n line feeds has n + 1 lines."""
    feeds = np.flatnonzero(block.data == 10)
    starts = np.sort(np.concatenate([block.bounds[:-1], feeds + 1]))
    ends = np.sort(np.concatenate([block.bounds[1:], feeds]))
    per_document = np.diff(np.searchsorted(feeds, block.bounds)) + 1
    return Spans(starts, ends, np.concatenate([[0], np.cumsum(per_document)]))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits (the splitmix64 finaliser)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def random_words(count: int, seed: int = 0) -> np.ndarray:
    """Fixed pseudo-random odd 64-bit numbers: the same on every machine."""
    steps = np.arange(1 + seed * 1_000_003, count + 1 + seed * 1_000_003, dtype=np.uint64)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = LOWER) -> np.ndarray:
    """A 64-bit hash of each byte range, after mapping bytes through ``fold``.

    Ranges are ordered and do not overlap. Each byte is multiplied by a number that belongs to its
    place in the range, and the products are summed.
    """
    hashes = np.zeros(len(starts), dtype=np.uint64)
    lengths = ends - starts
    filled = np.flatnonzero(lengths)
    if not len(filled):
        return hashes
    starts, lengths = starts[filled], lengths[filled]
    firsts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    places = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    codes = fold[data[places + np.repeat(starts, lengths)]].astype(np.uint64) + np.uint64(1)
    codes *= random_words(int(lengths.max()))[places]
    hashes[filled] = mix(np.add.reduceat(codes, firsts) + lengths.astype(np.uint64))
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` hashes; run i begins at i, so there are ``width - 1`` fewer."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    for place, factor in enumerate(random_words(width, seed=1)):
        total += hashes[place:place + count] * factor
    return mix(total)


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Where the windows begin that lie within one document, given the first word of each document."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    skipped = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(first[:-1] - skipped, counts)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all given ranges one after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def set_aside(docs: DataFrame) -> DataFrame:
    """Rename all columns but text and doc_id, so that columns added to them can't clash."""
    return docs.withColumnsRenamed({c: OWN + c for c in docs.columns if c not in ("text", "doc_id")})


def put_back(docs: DataFrame) -> DataFrame:
    """The columns that ``set_aside`` had, under their names; added ones go."""
    own = [c for c in docs.columns if c in ("text", "doc_id") or c.startswith(OWN)]
    return docs.select(own).withColumnsRenamed({c: c.removeprefix(OWN) for c in own})
