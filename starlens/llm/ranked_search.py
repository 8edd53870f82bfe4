"""The best documents for each of a set of texts, by the words they have in common.

One scan of the documents notes which of the searched words each has, and how often. For each searched item,
documents with the same of its words form a group, named by a bit mask. A group's mask gives the most that any
of its documents can score, so groups are taken from the most promising on until none can reach the best found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.llm.blocks import WORD_BYTES, find_spans, hash_spans, ranges, text_blocks
from starlens.session import written

BEST = 10
PASS_BYTES = 4 << 20  # text of the items that one pass over the documents looks for
NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which ranks last

POSTINGS = "doc_id long, n_words long, terms binary, times binary"


def item_terms(texts: list[str]) -> list[np.ndarray]:
    """The hashes of the different words of each text."""
    found = []
    for block in text_blocks(pa.array(texts, pa.large_string())):
        words = find_spans(block, WORD_BYTES)
        coded = hash_spans(block.data, words.starts, words.ends)
        found += [np.unique(own) for own in np.split(coded, words.first[1:-1])]
    return found


def note_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, the number of words of each text, which words of the sorted ``vocabulary`` it has, and how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def numbers(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
            None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(values.astype(np.int32))])

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words = find_spans(block, WORD_BYTES)
                coded = hash_spans(block.data, words.starts, words.ends)
                terms = np.minimum(np.searchsorted(known, coded), len(known) - 1)
                hit = known[terms] == coded
                places, times = np.unique(words.document[hit] * len(known) + terms[hit], return_counts=True)
                bounds = np.searchsorted(places, np.arange(len(block) + 1) * len(known))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(block)), pa.array(words.counts, pa.int64()),
                     numbers(places % len(known), bounds), numbers(times, bounds)],
                    ["doc_id", "n_words", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(note, POSTINGS)


def read_numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All 32-bit numbers of a binary column, and the bounds of each row's own."""
    column = column.cast(pa.large_binary())
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8)[bounds[0]:bounds[-1]] if values is not None else np.zeros(0, np.uint8)
    return data.view(np.int32), (bounds - bounds[0]) // 4


def documents_by_term(postings: DataFrame, size: int) -> np.ndarray:
    """How many documents have each of the ``size`` words of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, np.int64)
        for batch in batches:
            seen += np.bincount(read_numbers(batch.column("terms"))[0], minlength=size)
        terms = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(seen[terms])], ["term", "n"])

    counts = np.zeros(size, np.int64)
    for row in postings.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(
            F.sum("n").alias("n")).toLocalIterator():
        counts[row.term] = row.n
    return counts


@dataclass
class Postings:
    """Documents with what each word adds to a document's score before the word's weight, both ways round."""

    doc_ids: np.ndarray
    terms: np.ndarray
    parts: np.ndarray
    bounds: np.ndarray

    def __post_init__(self) -> None:
        document = np.repeat(np.arange(len(self.doc_ids)), np.diff(self.bounds))
        order = np.argsort(self.terms, kind="stable")
        self.by_term = document[order]
        self.seen, self.first = np.unique(self.terms[order], return_index=True)
        self.last = np.append(self.first[1:], len(order))
        self.highest = np.maximum.reduceat(self.parts[order], self.first) if len(order) else self.parts

    def masks(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of some words each document has, as rows of 64-bit masks, and the highest part of each word."""
        masks = np.zeros((len(terms) // 64 + 1, len(self.doc_ids)), np.uint64)
        highest = np.zeros(len(terms), np.int64)
        places = np.searchsorted(self.seen, terms)
        for bit, place in enumerate(places.tolist()):
            if place < len(self.seen) and self.seen[place] == terms[bit]:
                masks[bit // 64, self.by_term[self.first[place]:self.last[place]]] |= np.uint64(1 << bit % 64)
                highest[bit] = self.highest[place]
        return masks, highest

    def scores(self, documents: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The scores of some documents; ``weights`` has a weight for every word, 0 for those not searched."""
        sizes = self.bounds[documents + 1] - self.bounds[documents]
        places = ranges(self.bounds[documents], sizes)
        totals = np.concatenate([[0], np.cumsum(weights[self.terms[places]] * self.parts[places])])
        ends = np.cumsum(sizes)
        return totals[ends] - totals[ends - sizes]


def group_equal(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One column of each kind of equal columns, and the kind of each column."""
    groups = np.zeros(masks.shape[1], np.int64)
    for row in masks:
        _, own = np.unique(row, return_inverse=True)
        _, first, groups = np.unique(groups * (len(row) + 1) + own, return_index=True, return_inverse=True)
    return first, groups


class Ranking:
    """The best documents so far for one item."""

    def __init__(self, size: int):
        self.size = size
        self.scores, self.doc_ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document must score so much to enter."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        enough = scores >= self.least
        scores, doc_ids = np.append(self.scores, scores[enough]), np.append(self.doc_ids, doc_ids[enough])
        best = np.lexsort((doc_ids, -scores))[:self.size]
        self.scores, self.doc_ids = scores[best], doc_ids[best]

    def search(self, postings: Postings, terms: np.ndarray, weights: np.ndarray) -> None:
        """Add the documents of ``postings`` that are among the best for the item with these terms."""
        masks, highest = postings.masks(terms)
        kinds, kind = group_equal(masks)
        bits = np.unpackbits(np.ascontiguousarray(masks[:, kinds].T).view(np.uint8), axis=1, bitorder="little")
        most = bits[:, :len(terms)].astype(np.float64) @ (weights[terms] * highest).astype(np.float64)
        order = np.argsort(-most)
        members, sizes = np.argsort(kind, kind="stable"), np.bincount(kind)
        firsts = np.cumsum(sizes) - sizes
        at, step = 0, self.size
        while at < len(order) and most[order[at]] >= self.least:
            taken = order[at:at + step]
            taken = taken[most[taken] >= self.least]
            documents = members[ranges(firsts[taken], sizes[taken])]
            self.add(postings.scores(documents, weights), postings.doc_ids[documents])
            at, step = at + step, 2 * step


def _search_pass(docs: DataFrame, items: list[tuple[int | None, str]], best: int) -> DataFrame:
    """The best documents of each task for some items: item_id, doc_id and score."""
    spark = docs.sparkSession
    found = item_terms([text for _, text in items])
    vocabulary = np.unique(np.concatenate(found))
    postings = written(note_terms(docs, vocabulary), "searched-words")
    totals = postings.where("n_words > 0").agg(F.count("*").alias("documents"), F.sum("n_words").alias("words")).first()
    frequencies = documents_by_term(postings, len(vocabulary)).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * totals.documents + 2) / (2 * n + 1))) for n in frequencies])
    terms: dict[int | None, np.ndarray] = {}
    for (item_id, _), own in zip(items, found, strict=True):
        terms[item_id] = np.union1d(terms.get(item_id, np.zeros(0, np.int64)), np.searchsorted(vocabulary, own))
    shared = spark.sparkContext.broadcast((terms, weights, totals.documents, totals.words))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, documents, words = shared.value
        rankings = {item_id: Ranking(best) for item_id in terms}
        for batch in batches:
            own, bounds = read_numbers(batch.column("terms"))
            times = read_numbers(batch.column("times"))[0].astype(np.int64)
            lengths = np.array([10 + 90 * n * documents // words for n in batch.column("n_words").to_pylist()])
            parts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(lengths, np.diff(bounds)))
            block = Postings(batch.column("doc_id").fill_null(NO_ID).to_numpy(), own, parts, bounds)
            searched = np.zeros(len(weights), np.int64)
            for item_id, ranking in rankings.items():
                searched[terms[item_id]] = weights[terms[item_id]]
                ranking.search(block, terms[item_id], searched)
                searched[terms[item_id]] = 0
        sizes = [len(r.scores) for r in rankings.values()]
        item_ids = [item_id for item_id, n in zip(rankings, sizes, strict=True) for _ in range(n)]
        doc_ids = np.concatenate([r.doc_ids for r in rankings.values()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item_ids, pa.int64()), pa.array(doc_ids, pa.int64(), mask=doc_ids == NO_ID),
             pa.array(np.concatenate([r.scores for r in rankings.values()]), pa.int64())], ["item_id", "doc_id", "score"])

    return postings.where("length(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Rank the ``best`` documents for each item: item_id, rank (from 1), doc_id and score.

    Rare words count more, repetitions less and less, and words in long documents less. ``docs`` has doc_id and
    text, ``items`` item_id and text; both may have further columns. Only documents with a score above 0 are
    given, equal ones by doc_id, null last. Null texts have no words, rows that share an item_id are one item,
    and repeated documents rank repeatedly. Items are dealt over passes of at most about ``pass_bytes`` of text,
    each of which scans the documents once.
    """
    spark = docs.sparkSession
    texts = items.select(F.col("item_id").cast("long"), "text").where(F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // pass_bytes
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for i in range(passes):
        part = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
        if own := [(row.item_id, row.text) for row in part.toLocalIterator()]:
            found = found.unionByName(_search_pass(docs, own, best))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents of the corpus for each benchmark item."""
    return search_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/benchmark.parquet"))
