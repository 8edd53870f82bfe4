"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut at two line ends into prefix, middle and suffix, and the middle moves to the end. The cuts
are drawn by line number; a skip list over the lines finds the places in the text that belong to them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.blocks import mix

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
SEED = 7
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class LineIndex:
    """An indexable skip list over the lines of a text.

    The lowest lane has a link for each line. About every fourth link of a lane, drawn by a fixed hash of its
    place, begins a link of the lane above, which reaches to the next one drawn. Each link carries how many
    lines and how many code points it passes.
    """

    def __init__(self, lengths: np.ndarray):
        self.lines = len(lengths)
        links = np.arange(self.lines)
        self.lanes = [(np.ones(self.lines, np.int64), lengths, links)]
        while len(links) > 4:
            units, chars, _ = self.lanes[-1]
            drawn = mix(np.arange(len(links)) + len(self.lanes)) % np.uint64(4) == 0
            drawn[0] = True
            links = np.flatnonzero(drawn)
            self.lanes.append((np.add.reduceat(units, links), np.add.reduceat(chars, links), links))

    def place(self, rank: int) -> int:
        """The code points before line ``rank``, counted from 0; ``rank`` may be the number of lines."""
        link = passed = place = 0
        for units, chars, below in reversed(self.lanes):
            while passed < rank and passed + units[link] <= rank:
                passed, place, link = passed + int(units[link]), place + int(chars[link]), link + 1
            if passed == rank:
                break
            link = below[link]
        return place


def line_lengths(text: str) -> np.ndarray:
    """Code points of each line, its line feed included; text after the last line feed is a line."""
    feeds = np.array([m.end() for m in re.finditer("\n", text)], dtype=np.int64)
    ends = feeds if not text or text[-1] == "\n" else np.append(feeds, len(text))
    return np.diff(ends, prepend=0)


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def rearrange(doc_id: int | None, text: str, seed: int, percent: int, suffix_first_percent: int) -> tuple:
    """The new text, its form, the number of lines, and the code points of prefix and middle."""
    first, second, use, order = draws(seed, doc_id)
    lengths = line_lengths(text)
    if not text or any(mark in text for mark in MARKS) or use % 100 >= percent:
        return text, PLAIN, len(lengths), None, None
    index = LineIndex(lengths)
    start, end = map(index.place, sorted(n % (index.lines + 1) for n in (first, second)))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first_percent:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", SUFFIX_FIRST, index.lines, start, end - start
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", PREFIX_FIRST, index.lines, start, end - start


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first_percent: int = 50, seed: int = SEED) -> DataFrame:
    """Rearrange about ``percent`` of the texts, and of these about ``suffix_first_percent`` with the suffix first.

    Returns doc_id, text, form (``plain``, ``psm`` or ``spm``), n_lines, prefix_chars and middle_chars; the last
    two are null for plain texts. Plain are also empty texts, null ones (which become empty), and those that
    contain a mark, since they could not be put back. The cuts depend on the seed and doc_id, a null one
    included, so repeated rows give repeated results. Other columns of ``docs`` are left out.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            rows = [rearrange(doc_id, text or "", seed, percent, suffix_first_percent) for doc_id, text in zip(
                batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)]
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns, types)],
                ["doc_id", "text", "form", "n_lines", "prefix_chars", "middle_chars"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        convert, "doc_id long, text string, form string, n_lines long, prefix_chars long, middle_chars long")


def original_text(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from what it returned."""
    parts = F.split(text, "|".join(MARKS), -1)
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(text))


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged, with digests of the new text and of the text put back from it."""
    filled = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return filled.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
