"""Quality rules for documents, with cutoffs that labelled documents prove safe.

Two fixed rules reject very short and very repetitive texts. Further rules reject a document whose
share of symbols, capitals, repeated lines and so on lies above a cutoff. Each cutoff is the lowest
one for which labelled documents show, by an exact binomial bound, that few good documents of the
same length class would be rejected by mistake.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import blocks
from starlens.session import written

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = blocks.byte_table((0x41, 0x5A))
LETTERS = blocks.byte_table((0x41, 0x5A), (0x61, 0x7A), (0xC0, 0xFF))
DIGITS = blocks.byte_table((0x30, 0x39))
CHARACTERS = ~blocks.byte_table((0x80, 0xBF))  # first bytes of code points
REPEAT_WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters",
          "n_digits", "n_known_words")

# Shares that tend to be high in poor texts: one count of another.
SHARES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "n_letters"),
    "digits": ("n_digits", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_windows": ("n_repeat_words", "n_words"),
    "repeated_words": ("n_known_words", "n_words"),
}
STEPS = 50  # cutoffs tried: 1, 0.98, 0.96, ... 0.02
STRATA = {"short": 100, "medium": 1000, "long": None}  # length classes, by fewer words than this


def _repeats(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more within their owner: 2 for later occurrences, 1 for the first."""
    order = np.lexsort((keys, owners))
    same = (keys[order][1:] == keys[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    found = np.zeros(len(keys), dtype=np.int8)
    found[order[:-1][same]] = 1
    found[order[1:][same]] = 2
    return found


def _count(block: blocks.Block) -> dict[str, np.ndarray]:
    """The counts of each document in a block."""
    words = blocks.find_spans(block, blocks.NOT_BLANK)
    hashes = blocks.hash_spans(block.data, words.starts, words.ends, fold=np.arange(256, dtype=np.uint8))
    documents = words.document

    def per_document(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), block.bounds))

    at = blocks.window_starts(words.first, REPEAT_WINDOW)
    repeated = at[_repeats(blocks.hash_windows(hashes, REPEAT_WINDOW)[at], documents[at]) > 0]
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + REPEAT_WINDOW, -1)
    inside = np.flatnonzero(np.cumsum(covered[:-1]) > 0)

    lines = blocks.find_lines(block)
    filled = np.flatnonzero(np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts))
    owners = lines.document[filled]
    coded = blocks.hash_spans(block.data, lines.starts[filled], lines.ends[filled], np.arange(256, dtype=np.uint8))

    size = len(block)
    return {
        "n_words": words.counts,
        "word_chars": per_document((CHARACTERS & blocks.NOT_BLANK)[block.data]),
        "n_symbols": per_document(SYMBOLS[block.data]),
        "n_dup_lines": np.bincount(owners[_repeats(coded, owners) == 2], minlength=size),
        "n_repeat_words": np.diff(np.searchsorted(inside, words.first)),
        "n_lines": np.bincount(owners, minlength=size),
        "n_capitals": per_document(CAPITALS[block.data]),
        "n_letters": per_document(LETTERS[block.data]),
        "n_digits": per_document(DIGITS[block.data]),
        "n_known_words": np.bincount(documents[_repeats(hashes, documents) == 2], minlength=size),
    }


def count_text(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add the columns of ``COUNTS`` to documents; a null text counts as empty. Other columns stay,
    text only with ``keep_text``.

    Words are runs without white space and lines are split at line feeds. n_dup_lines counts lines with
    a word that equal an earlier line, n_repeat_words the words in 8-word windows that the text has twice
    or more. Columns of ``docs`` that have these names are replaced.
    """
    docs = docs.drop(*COUNTS)
    kept = [c for c in docs.columns if keep_text or c != "text"]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields if f.name in kept)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [_count(block) for block in blocks.text_blocks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept),
                 *(pa.array(np.concatenate([c[name] for c in counted] or [[]]).astype(np.int64)) for name in COUNTS)],
                [*kept, *COUNTS])

    return docs.mapInArrow(count, schema + ", ".join(f"{name} long" for name in COUNTS))


def fails_fixed_rules() -> Column:
    """Fewer than 20 words, or over 30 % of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def stratum() -> Column:
    """The length class of a document."""
    named = [F.when(F.col("n_words") < below, name) for name, below in STRATA.items() if below]
    return F.coalesce(*named, F.lit(next(name for name, below in STRATA.items() if not below)))


def share(rule: str) -> Column:
    """A rule's share, from 0 to 1; 0 where it has no meaning."""
    part, whole = SHARES[rule]
    return F.least(F.lit(1.0), F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)))


def error_bound(errors: int, trials: int, confidence: float) -> float:
    """The exact (Clopper-Pearson) upper bound of an error rate after ``errors`` in ``trials``."""
    if errors >= trials:
        return 1.0
    k = np.arange(errors + 1)
    ways = math.lgamma(trials + 1) - np.array([math.lgamma(i + 1) + math.lgamma(trials - i + 1) for i in k])
    low, high = errors / trials, 1.0
    for _ in range(40):
        rate = (low + high) / 2
        at_most = np.exp(ways + k * math.log(rate) + (trials - k) * math.log1p(-rate)).sum()
        low, high = (rate, high) if at_most > 1 - confidence else (low, rate)
    return high


def safe_cutoffs(counted: DataFrame, labels: DataFrame, false_rejection: float = 0.05,
                 confidence: float = 0.95) -> dict[tuple[str, str], float]:
    """For each (stratum, rule), the lowest cutoff proven to reject few good documents.

    ``labels`` has doc_id and quality (1: good). With the given confidence, all rules together reject at
    most the share ``false_rejection`` of the good documents in every stratum. For that, each rule gets an
    equal part of the share, and the chance of error is divided by the number of strata and rules. Within
    a rule, cutoffs are tried in a fixed order, from the highest down to the first that can't be proven,
    which needs no further correction. The cutoffs don't depend on the data, so all labelled documents
    serve as the holdout. A stratum without enough labels gets no cutoff and rejects nothing more than the
    fixed rules do. Null labels are left out, and a document that is labelled twice counts once.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    steps = F.array(*(F.struct(F.lit(rule).alias("rule"), F.ceil(share(rule) * STEPS).cast("int").alias("step"))
                      for rule in SHARES))
    table = (counted.where(~fails_fixed_rules()).join(good, "doc_id", "left_semi")
             .select(stratum().alias("stratum"), F.inline(steps)).groupBy("stratum", "rule", "step").count().collect())
    chance = (1 - confidence) / (len(STRATA) * len(SHARES))
    cutoffs = {}
    for name in STRATA:
        for rule in SHARES:
            seen = np.zeros(STEPS + 1, dtype=np.int64)
            for row in table:
                if (row["stratum"], row["rule"]) == (name, rule):
                    seen[row["step"]] = row["count"]
            above = seen.sum() - np.cumsum(seen)  # good documents over each cutoff
            for step in range(STEPS - 1, 0, -1):
                if not seen.sum() or error_bound(int(above[step]), int(seen.sum()),
                                                 1 - chance) > false_rejection / len(SHARES):
                    break
                cutoffs[name, rule] = step / STEPS
    return cutoffs


def judge_quality(counted: DataFrame, cutoffs: dict[tuple[str, str], float]) -> DataFrame:
    """Add base_failed (a fixed rule rejects) and kept (no rule rejects) to counted documents."""
    rejected = [(stratum() == name) & (F.ceil(share(rule) * STEPS) > round(cutoff * STEPS))
                for (name, rule), cutoff in cutoffs.items()]
    return counted.select("*", fails_fixed_rules().alias("base_failed"),
                          (~reduce(Column.__or__, rejected, fails_fixed_rules())).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with the columns of ``docs``."""
    counts = written(count_text(docs.select("doc_id", "text"), keep_text=False), "quality-counts")
    judged = judge_quality(count_text(blocks.set_aside(docs)), safe_cutoffs(counts, labels))
    return blocks.put_back(judged.where("kept"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    counts = written(count_text(docs, keep_text=False), "quality-counts")
    judged = judge_quality(counts, safe_cutoffs(counts, spark.read.parquet(f"{folder}/labels.parquet")))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept")
