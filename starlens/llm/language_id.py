"""The language of a text, from the average of learned vectors of its three-byte subwords.

Subwords are hashed into a fixed number of buckets. A linear softmax reads the averaged vector. For
prediction, bucket vectors and softmax fold into one table of scores, so a text costs one lookup a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import blocks

BUCKETS = 4096
VECTOR = 16
SAMPLE_ROWS = 4000  # documents to learn from, about; one in five of them calibrates
LEAST_ROWS = 50  # documents of each language to learn from, about, or all if it has fewer
EPOCHS = 30
RATE = 40.0
ACCEPTED_ACCURACY = 0.99
UNKNOWN = "und"
STEPS = 1 << 20  # scores are summed in such fractions, so that sums are exact

# Letters in lower case; everything else separates words.
FOLDED = np.where(blocks.byte_table((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)), blocks.LOWER, 32).astype(np.uint32)
ASCII_LETTERS = blocks.byte_table((0x41, 0x5A), (0x61, 0x7A))


def subwords(block: blocks.Block) -> np.ndarray:
    """The bucket of the three bytes from each place on; beyond the end of its text, a place sees spaces."""
    codes = np.append(FOLDED[block.data], np.array([32, 32], np.uint32))
    first, second, third = codes[:-2], codes[1:-1].copy(), codes[2:].copy()
    ends = block.bounds[1:]
    second[ends[ends > 0] - 1] = third[ends[ends > 0] - 1] = third[ends[ends > 1] - 2] = 32
    whole = first | second << np.uint32(8) | third << np.uint32(16)
    return whole * np.uint32(2654435761) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def has_letter(block: blocks.Block) -> np.ndarray:
    """Which texts of a block have a letter of any script."""
    found = np.diff(np.searchsorted(np.flatnonzero(ASCII_LETTERS[block.data]), block.bounds)) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, block.data[block.bounds[i]:block.bounds[i + 1]].tobytes().decode()))
    return found


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # of each bucket for each language
    least: float  # scores below are not to be trusted

    def predict(self, block: blocks.Block) -> np.ndarray:
        """Probabilities of the languages for each text, which do not depend on the other texts of the block."""
        found = subwords(block)
        sizes = np.maximum(np.diff(block.bounds), 1)
        exact = np.rint(self.scores * STEPS).astype(np.int64)
        totals = np.column_stack([np.diff(np.concatenate([[0], np.cumsum(column[found])])[block.bounds])
                                  for column in exact.T])
        return softmax(totals / STEPS / sizes[:, None])


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train(shares: np.ndarray, labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Learn from the bucket shares of documents, by stochastic gradient descent in small batches.

    One document in five is kept to calibrate: a temperature makes probabilities honest, and ``least``
    is the lowest score above which predictions reach ``ACCEPTED_ACCURACY``.
    """
    random = np.random.default_rng(11)
    order = random.permutation(len(shares))
    kept, used = order[:len(order) // 5], order[len(order) // 5:]
    vectors = random.normal(0, 0.1, (BUCKETS, VECTOR)).astype(np.float32)
    weights = random.normal(0, 0.1, (VECTOR, len(languages))).astype(np.float32)
    truth = np.eye(len(languages), dtype=np.float32)[labels]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for batch in np.array_split(random.permutation(used), max(1, len(used) // 64)):
            averages = shares[batch] @ vectors
            errors = (softmax(averages @ weights) - truth[batch]) / len(batch)
            back = errors @ weights.T
            weights -= rate / 10 * (averages.T @ errors)
            vectors -= rate * (shares[batch].T @ back)
    scores = vectors @ weights
    if not len(kept):
        return LanguageModel(languages, scores, 0.0)
    raw, right = shares[kept] @ scores, labels[kept]
    losses = {heat: -np.log(softmax(raw * heat)[np.arange(len(kept)), right] + 1e-9).mean()
              for heat in 2.0 ** np.arange(-4, 5)}
    scores = scores * min(losses, key=losses.get)
    chances = softmax(shares[kept] @ scores)
    rising = np.argsort(chances.max(axis=1))
    correct = (chances.argmax(axis=1) == right)[rising]
    accuracy = np.cumsum(correct[::-1])[::-1] / np.arange(len(kept), 0, -1)
    enough = np.flatnonzero(accuracy >= ACCEPTED_ACCURACY)
    return LanguageModel(languages, scores, float(chances.max(axis=1)[rising][enough[0]]) if len(enough) else 1.0)


def learn_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Learn from documents with text and lang, of which about ``sample_rows`` are used, whole.

    The sample is drawn by a hash of doc_id, and only bucket shares reach the driver. A rare language
    gives a larger share of its documents, so that it is learned in a corpus of any size. Returns None
    if no document has both.
    """
    labelled = labelled.where("lang is not null and length(text) > 0").select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    even = sample_rows / sum(counts.values())
    shares = F.create_map(*(F.lit(v) for name, n in counts.items() for v in (name, min(1.0, max(even, LEAST_ROWS / n)))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.bincount(subwords(blocks.Block(0, 1, data, np.array([0, len(data)]))), minlength=BUCKETS)
                     / max(1, len(data)) for block in blocks.text_blocks(batch.column("text"))
                     for data in np.split(block.data, block.bounds[1:-1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([f.astype(np.float32).tobytes() for f in found], pa.binary())],
                ["lang", "shares"])

    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    rows = sample.select("lang", "text").mapInArrow(count, "lang string, shares binary").toArrow()
    if not len(rows):
        return None
    names = rows["lang"].to_pylist()
    languages = sorted(set(names))
    shares = np.frombuffer(b"".join(rows["shares"].to_pylist()), dtype=np.float32).reshape(len(rows), BUCKETS)
    return train(shares, np.array([languages.index(n) for n in names]), languages)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred, score and trusted to documents, and drop their text.

    Columns that already have one of these names are replaced.

    lang_pred is the likeliest language, or ``und`` where a text is null or has no letter (score 0);
    ``trusted`` is false where the score is too low to rely on. Texts are read whole. Repeated rows give
    repeated results, and without a model everything is ``und``.
    """
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score", "trusted")]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields if f.name in kept)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for block in blocks.text_blocks(batch.column("text")):
                if model is None:
                    names += [UNKNOWN] * len(block)
                    scores += [0.0] * len(block)
                    continue
                chances, known = model.predict(block), has_letter(block)
                names += [model.languages[best] if found else UNKNOWN
                          for best, found in zip(chances.argmax(axis=1), known, strict=True)]
                scores += np.where(known, chances.max(axis=1), 0.0).tolist()
            trusted = [name != UNKNOWN and score >= model.least for name, score in zip(names, scores, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(trusted, pa.bool_())], [*kept, "lang_pred", "score", "trusted"])

    return docs.select(*kept, "text").mapInArrow(
        identify, schema + "lang_pred string, score double, trusted boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the corpus is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text"), model)
