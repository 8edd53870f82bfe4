"""Five-word shingles of documents, exact copies, and components of linked documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm import blocks
from starlens.session import written

SHINGLE = 5


def shingle_hashes(block: blocks.Block, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the runs of ``width`` lower-cased words of each text in a block.

    Returns all hashes in text order, where those of each text begin (with the end of the last), the
    first word of each text, and the hash of each word. A text of fewer words is one shingle; one
    without words has none.
    """
    words = blocks.find_spans(block, blocks.WORD_BYTES)
    coded = blocks.hash_spans(block.data, words.starts, words.ends)
    padded = np.append(coded, np.zeros(width - 1, np.uint64))
    sizes = np.where(words.counts == 0, 0, np.maximum(words.counts - width + 1, 1))
    hashes = blocks.hash_windows(padded, width)[blocks.ranges(words.first[:-1], sizes)]
    first = np.concatenate([[0], np.cumsum(sizes)])
    for i in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        text = coded[words.first[i]:words.first[i + 1]]
        hashes[first[i]] = blocks.hash_windows(text, len(text))[0]
    return hashes, first, words.first, coded


def label_occurrences(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Make repeated hashes of a text different: the second gets label 1, the third label 2 and so on."""
    owners = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, owners))
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owners[order][1:] != owners[order][:-1])
    starts = np.flatnonzero(fresh)
    labels = np.arange(len(hashes)) - np.repeat(starts, np.diff(np.append(starts, len(hashes))))
    labelled = hashes.copy()
    again = labels > 0
    labelled[order[again]] = blocks.mix(hashes[order[again]] + labels[again].astype(np.uint64))
    return labelled


def text_keys(coded: np.ndarray, first: np.ndarray) -> list[bytes]:
    """128 bits for each text's words in order; equal for texts that differ only in case or punctuation."""
    sizes = np.diff(first)
    places = blocks.random_words(int(sizes.max(initial=1)), seed=2)[blocks.ranges(np.zeros(len(sizes), int), sizes)]
    keys = np.zeros((len(sizes), 2), dtype=np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        for column, factors in enumerate((places, blocks.mix(places) | np.uint64(1))):
            keys[filled, column] = blocks.mix(np.add.reduceat(coded * factors, first[filled]) + sizes[filled].astype(np.uint64))
    return [row.tobytes() for row in keys]


def shingles_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """The occurrence-labelled shingles of each text of a column."""
    for block in blocks.text_blocks(texts):
        hashes, first, _, _ = shingle_hashes(block)
        yield from np.split(label_occurrences(hashes, first), first[1:-1])


def common_chain(left: np.ndarray, right: np.ndarray, band: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The longest chain of shingles that both texts have in the same order, as places in either text.

    Labelled shingles are unique in a text, so the best alignment is a longest rising subsequence of
    their places. With ``band``, places may differ by no more than that.
    """
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    order = np.argsort(i)
    i, j = i[order], j[order]
    if band is not None:
        near = np.abs(i - j) <= band
        i, j = i[near], j[near]
    if (np.diff(j) > 0).all():
        return i, j
    tails, ends, before = np.zeros(len(j), np.int64), [], np.full(len(j), -1)
    for place, value in enumerate(j.tolist()):
        at = int(np.searchsorted(tails[:len(ends)], value))
        tails[at] = value
        before[place] = ends[at - 1] if at else -1
        ends[at:at + 1] = [place]
    chain, place = [], ends[-1]
    while place >= 0:
        chain.append(place)
        place = before[place]
    return i[chain[::-1]], j[chain[::-1]]


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add left_text and right_text to pairs of document ids (columns left and right)."""
    for side in ("left", "right"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text")), side)
    return pairs


def components(links: DataFrame) -> DataFrame:
    """The connected components of links (columns left and right): doc_id and component, its smallest id.

    Alternates two steps until nothing changes: each document's larger neighbours, then its smaller
    ones, are linked to the smallest neighbour. Every step is a grouped minimum and a join, and the
    number of steps grows with the logarithm of the longest path.
    """
    links = written(links.select(F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low"))
                    .where("high > low").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        large = (both.join(least, "high").where("low > high")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        links = written(reduce(DataFrame.union, [
            small.select(F.col("low").alias("high"), F.col("least").alias("low")), least.select("high", "least")])
            .where("high > low").distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20)"))).first()
        if state == before:
            return links.select(F.col("high").alias("doc_id"), F.col("low").alias("component"))
