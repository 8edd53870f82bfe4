"""Benchmark passages in training documents: found by their word windows, and cut out.

Words are lower-cased runs of letters, digits and non-ASCII characters. A benchmark item is known by
every run of ten of its words; a shorter item is known by all its words together.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import blocks
from starlens.session import written

WINDOW = 10
PASS_BYTES = 4 << 20  # text of the benchmark items that one pass over the documents looks for

FOUND = ("n_words", "hits", "items")
HITS = "n_words long, hits array<struct<first: long, last: long, start: long, end: long>>, items array<string>"


class WindowSet:
    """The windows of some benchmark items: hashes to test quickly, words to be sure."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        """``items`` holds (item_id, text) pairs."""
        self.items: dict[bytes, set[str]] = defaultdict(set)
        hashes = defaultdict(list)
        for block in blocks.text_blocks(pa.array([text for _, text in items], pa.large_string())):
            words = blocks.find_spans(block, blocks.WORD_BYTES)
            coded = blocks.hash_spans(block.data, words.starts, words.ends)
            for i in range(len(block)):
                first, last = words.first[i:i + 2]
                size = min(width, last - first)
                if size:
                    hashes[size].append(blocks.hash_windows(coded[first:last], size))
                    for at in range(first, last - size + 1):
                        self.items[self.key(block.data, words, at, size)].add(items[block.first + i][0])
        self.hashes = {size: np.unique(np.concatenate(found)) for size, found in hashes.items()}
        self.marked = {size: self._bits(found) for size, found in self.hashes.items()}

    @staticmethod
    def key(data: np.ndarray, words: blocks.Spans, at: int, size: int) -> bytes:
        """The words of a window, lower-cased and joined by spaces."""
        return b" ".join(data[words.starts[i]:words.ends[i]].tobytes().lower() for i in range(at, at + size))

    @staticmethod
    def _bits(hashes: np.ndarray) -> np.ndarray:
        bits = np.zeros(1 << 22, dtype=bool)
        bits[hashes >> np.uint64(42)] = True
        return bits

    def find(self, data: np.ndarray, words: blocks.Spans) -> Iterator[tuple[int, int, set[str]]]:
        """Occurrences in a block: first word, number of words and the items that have this window."""
        coded = blocks.hash_spans(data, words.starts, words.ends)
        for size, known in self.hashes.items():
            found = blocks.hash_windows(coded, size)
            at = blocks.window_starts(words.first, size)
            at = at[self.marked[size][found[at] >> np.uint64(42)]]
            places = np.minimum(np.searchsorted(known, found[at]), len(known) - 1)
            for start in at[known[places] == found[at]].tolist():
                if items := self.items.get(self.key(data, words, start, size)):
                    yield start, size, items


def _scan(docs: DataFrame, items: list[tuple[str, str]], width: int) -> DataFrame:
    """Add to each document its number of words, its hit runs of words and the items found.

    A hit run has its first and last word and its place in the text in bytes. What an earlier scan
    found stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(items)
    kept = [c for c in docs.columns if c not in FOUND]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name in kept)

    def earlier(batch: pa.RecordBatch, block: blocks.Block) -> Iterator[tuple[int, list[dict], list[str]]]:
        if "hits" in batch.schema.names:
            hits, names = (batch.column(c).slice(block.first, len(block)).to_pylist() for c in ("hits", "items"))
            yield from ((i, runs, names[i]) for i, runs in enumerate(hits) if runs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = WindowSet(shared.value, width)
        for batch in batches:
            counts, hits, item_ids = [], [], []
            for block in blocks.text_blocks(batch.column("text")):
                words = blocks.find_spans(block, blocks.WORD_BYTES)
                hit = np.zeros(len(words) + 1, dtype=np.int64)
                found = defaultdict(set)
                for start, size, items in windows.find(block.data, words):
                    hit[start] += 1
                    hit[start + size] -= 1
                    found[int(np.searchsorted(words.first, start, side="right")) - 1] |= items
                for i, runs, names in earlier(batch, block):
                    found[i] |= set(names)
                    for run in runs:
                        hit[words.first[i] + run["first"]] += 1
                        hit[words.first[i] + run["last"] + 1] -= 1
                covered = np.cumsum(hit[:-1]) > 0
                for i, count in enumerate(words.counts.tolist()):
                    runs = []
                    if i in found:
                        first, last = words.first[i:i + 2]
                        edges = np.flatnonzero(np.diff(np.concatenate([[0], covered[first:last], [0]])))
                        runs = [{"first": a, "last": b - 1, "start": int(words.starts[first + a] - block.bounds[i]),
                                 "end": int(words.ends[first + b - 1] - block.bounds[i])}
                                for a, b in edges.reshape(-1, 2).tolist()]
                    counts.append(count)
                    hits.append(runs)
                    item_ids.append(sorted(found.get(i, ())))
            run = pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(run)),
                 pa.array(item_ids, pa.list_(pa.string()))], [*kept, *FOUND])

    return docs.mapInArrow(scan, f"{schema}, {HITS}")


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW,
                        pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Add n_words, hits and items to ``docs``: the words that stand in any window of a benchmark item.

    ``docs`` needs text and must not have the three new columns; ``benchmark`` has item_id and text.
    Items are spread over passes of at most about ``pass_bytes`` of text. Each pass is broadcast to one
    scan of the documents, which adds to what the pass before it left in the shared folder. Null texts
    have no words, null item_ids are an item named by an empty string, and repeated items count once.
    With no benchmark, nothing is hit.
    """
    texts = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where(
        F.length("text") > 0).distinct()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // pass_bytes
    found = docs
    for i in range(passes):
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        found = _scan(written(found, "benchmark-pass") if i else found,
                      [(r.item_id, r.text) for r in part.toLocalIterator()], width)
    return found


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much benchmark text each document has.

    Returns doc_id, n_words, n_hit (words inside an occurring window), n_items (items with such windows),
    items_sha256 (digest of their ids, sorted as strings and comma-joined) and contaminated (any hit).
    """
    found = find_benchmark_text(docs.select(F.col("doc_id").cast("long"), "text"), benchmark)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, drop_share: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of documents, and drop documents that mostly consist of them.

    A document goes if more than ``drop_share`` of its words are hit; else the hit runs of words are
    cut from its text. Columns stay as they are, and n_chars follows the new text.
    """
    apart = blocks.set_aside(docs)
    kept = apart.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, runs in enumerate(batch.column("hits").to_pylist()):
                if runs:
                    raw, at, parts = texts[i].encode(), 0, []
                    for run in runs:
                        parts.append(raw[at:run["start"]])
                        at = run["end"]
                    texts[i] = b"".join([*parts, raw[at:]]).decode()
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in kept], kept)

    found = find_benchmark_text(apart, benchmark)
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in apart.schema.fields)
    cleaned = blocks.put_back(found.where(hit <= drop_share * F.col("n_words")).mapInArrow(cut, schema))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in every document of the corpus."""
    return contamination_report(spark.read.parquet(f"{folder}/documents.parquet"),
                                spark.read.parquet(f"{folder}/benchmark.parquet"))
