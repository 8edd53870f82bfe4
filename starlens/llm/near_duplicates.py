"""Near-copies of documents, by order MinHash: texts that share most of their shingles in the same order.

For each of several hash functions, the shingles with the least hashes are taken and kept in text order.
Documents that agree on such a tuple are candidates, and an alignment decides by the words that they have in
common runs. So one changed word counts as one, though it changes five shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.joins import rows_of_keys
from starlens.llm import blocks
from starlens.llm.shingles import (SHINGLE, common_chain, components, label_occurrences, shingle_hashes, shingles_of, text_keys,
                                   with_texts)
from starlens.session import written

SIMILARITY = 0.8  # words in runs of five that both texts have in the same order, of all words of both texts
OVERLAP = 0.7  # common share of shingles from which texts are compared, unless one leads their group
FUNCTIONS = 20  # tuples for each text: two texts with 60 % of their shingles in common share none with chance 0.06
TUPLE = 4  # shingles in a tuple
CLASSES = 1024  # of shingles, for an estimate before texts are compared


def order_tuples(labelled: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text and hash function, a hash of its ``TUPLE`` least shingles in text order."""
    counts = np.diff(first)
    filled = np.flatnonzero(counts)
    result = np.zeros((len(counts), FUNCTIONS), dtype=np.uint64)
    if not len(filled):
        return result
    low = np.uint64((1 << len(labelled).bit_length()) - 1)
    places = np.arange(len(labelled), dtype=np.uint64)
    factors = blocks.random_words(TUPLE, seed=3)
    for function, multiplier in enumerate(blocks.random_words(FUNCTIONS, seed=4)):
        ranked = labelled * multiplier & ~low | places
        chosen = np.full((len(filled), TUPLE), -1)
        for step in range(TUPLE):
            enough = counts[filled] > step
            least = (np.minimum.reduceat(ranked, first[filled]) & low).astype(np.int64)[enough]
            chosen[enough, step] = least
            ranked[least] = np.iinfo(np.uint64).max
        chosen.sort(axis=1)
        shingles = np.where(chosen >= 0, labelled[chosen], np.uint64(0))
        result[filled, function] = blocks.mix((shingles * factors).sum(axis=1, dtype=np.uint64) + multiplier)
    return result


def class_sketch(labelled: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Four bits of the least shingle in each of 1024 classes, packed into 64 numbers for each text.

    The number of classes in which two texts differ follows the number of shingles that only one has.
    """
    slots = np.repeat(np.arange(len(first) - 1) * CLASSES, np.diff(first))
    mixed = blocks.mix(labelled + np.uint64(5))
    slots += (mixed >> np.uint64(54)).astype(np.int64)
    order = np.argsort(slots)
    slots = slots[order]
    starts = np.flatnonzero(np.diff(slots, prepend=-1))
    codes = np.zeros((len(first) - 1) * CLASSES, dtype=np.uint8)
    if len(starts):
        codes[slots[starts]] = np.minimum.reduceat((mixed << np.uint64(10))[order], starts) >> np.uint64(10) & np.uint64(15)
    pairs = codes.reshape(len(first) - 1, CLASSES // 2, 2)
    return (pairs[:, :, 0] | pairs[:, :, 1] << 4).view(np.int64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, text_key (equal for copies), size (number of shingles), tuples and classes of each document."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks.text_blocks(batch.column("text")):
                hashes, first, first_words, coded = shingle_hashes(block)
                labelled = label_occurrences(hashes, first)
                tuples, classes = order_tuples(labelled, first).view(np.int64), class_sketch(labelled, first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, len(block)),
                     pa.array(text_keys(coded, first_words), pa.binary()), pa.array(np.diff(first), pa.int64()),
                     pa.array(list(tuples), pa.list_(pa.int64())), pa.array(list(classes), pa.list_(pa.int64()))],
                    ["doc_id", "text_key", "size", "tuples", "classes"])

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(
        sketch, "doc_id long, text_key binary, size long, tuples array<long>, classes array<long>")


def _may_overlap(left: str, right: str, overlap: float = OVERLAP) -> Column:
    """False only for pairs whose sketches rule out that they have this share of their shingles in common.

    At that share, a known part of the classes differs; more than three standard deviations are left as room.
    """
    union = F.greatest(f"{left}.size", f"{right}.size") * (2 / (1 + overlap))
    expected = (1 - overlap) * CLASSES * (1 - F.exp(-union / CLASSES)) * 15 / 16
    variance = expected * (overlap * F.least(F.lit(1.0), union / (2 * CLASSES)) + 1 / 16)

    def differing(a: Column, b: Column) -> Column:
        bits = a.bitwiseXOR(b)
        for shift in (2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    different = F.aggregate(F.zip_with(f"{left}.classes", f"{right}.classes", differing), F.lit(0), lambda n, x: n + x)
    return different <= expected + 3.5 * F.sqrt(variance)


def _words(size: str) -> Column:
    """Words of a text with so many shingles; shorter texts have one, and are similar to their copies only."""
    return F.col(size) + (SHINGLE - 1)


def _sizes_allow(left: str, right: str, similarity: float) -> Column:
    return F.least(_words(left), _words(right)) >= similarity * F.greatest(_words(left), _words(right))


def _size_step(size: str, similarity: float) -> Column:
    """A number for the length of a text; those of two similar texts differ by one at most."""
    return F.floor(F.log(_words(size)) / (1.001 * -math.log(similarity)))


def words_in_runs(places: np.ndarray) -> int:
    """The words that shingles at these rising places cover."""
    return int(np.minimum(np.diff(places), SHINGLE).sum()) + SHINGLE if len(places) else 0


def align_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (left, right) whose aligned words reach the similarity.

    Shingles that both texts have in common order are aligned, within the band that the similarity
    leaves. The words that they cover are divided by all words of both texts.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for left, right in zip(shingles_of(batch.column("left_text")), shingles_of(batch.column("right_text")),
                                   strict=True):
                words = len(left) + SHINGLE - 1, len(right) + SHINGLE - 1
                band = int(np.ceil(min(words) * (1 - similarity) / similarity))
                common = min(map(words_in_runs, common_chain(left, right, band)))
                similar.append(common >= similarity * (sum(words) - common))
            yield batch.select(["left", "right"]).filter(pa.array(similar, pa.bool_()))

    return with_texts(pairs, texts).select("left", "right", "left_text", "right_text").mapInArrow(
        align, "left long, right long")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document: doc_id and class_id, the smallest doc_id of the documents linked to it.

    Two documents are linked if they have the same words, or if the words in their common five-word runs
    reach ``similarity`` (below 1). Copies are put together first. Then, in every group that agrees on a
    tuple, each document is compared with the leader, the one that shares its tuples with most others and
    so is closest to what the group was copied from. Documents that are not linked by that are compared
    with those of other classes in the group, where length and sketch allow ``OVERLAP``. So a group of
    thousands of near-copies takes thousands of comparisons, not millions.

    Null and empty texts are copies of each other. Rows without a doc_id are left out, and rows that
    repeat a doc_id count as one document, which belongs to its smallest class. Other columns are ignored.
    """
    sketches = written(sketch_documents(docs), "sketches")
    copies = sketches.groupBy("text_key").agg(
        F.min("doc_id").alias("id"), F.first("size").alias("size"), F.first("tuples").alias("tuples"),
        F.first("classes").alias("classes")).drop("text_key")
    different = written(copies.where("size > 0"), "different-texts")
    buckets = different.select("id", "size", F.explode("tuples").alias("tuple"))
    groups = buckets.groupBy("tuple").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(buckets.join(groups, "tuple"), "shared-tuples")
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    leaders = shared.join(company, "id").groupBy("tuple").agg(
        F.max_by(F.struct("id", "size"), F.struct("company", "id")).alias("leader"))
    members = written(shared.drop("n").join(leaders, "tuple"), "groups")

    texts = written(rows_of_keys(docs.select(F.col("doc_id").cast("long"), "text"), members.select(
        F.col("id").alias("doc_id")).distinct(), "doc_id").dropDuplicates(["doc_id"]), "candidate-texts")
    stars = members.where((F.col("id") != F.col("leader.id")) & _sizes_allow("size", "leader.size", similarity))
    links = written(align_pairs(stars.select(F.least("leader.id", "id").alias("left"),
                                             F.greatest("leader.id", "id").alias("right")).distinct(),
                                texts, similarity), "links")
    found = components(links).withColumnRenamed("doc_id", "id")
    placed = written(members.join(found, "id", "left").select(
        "tuple", "id", F.coalesce("component", "id").alias("component"), F.col("leader.id").alias("leader")), "placed")
    apart = (placed.join(placed.where("id = leader").select("tuple", F.col("component").alias("leader_component")), "tuple")
             .withColumn("apart", F.col("component") != F.col("leader_component")))
    mixed = written(apart.join(apart.where("apart").select("tuple").distinct(), "tuple", "left_semi")
                    .where("id != leader").join(different, "id").withColumn("step", _size_step("size", similarity)),
                    "mixed-groups")
    near = mixed.where("apart").withColumn("near_step", F.explode(F.sequence(F.col("step") - 1, F.col("step") + 1)))
    pairs = near.alias("l").join(mixed.alias("r"), (F.col("l.tuple") == F.col("r.tuple"))
        & (F.col("l.near_step") == F.col("r.step")) & (F.col("l.component") != F.col("r.component"))
        & (~F.col("r.apart") | (F.col("l.id") < F.col("r.id"))) & _sizes_allow("l.size", "r.size", similarity)
        & _may_overlap("l", "r")
        & (F.array_min(F.array_intersect("l.tuples", "r.tuples")) == F.col("l.tuple")))
    more = align_pairs(pairs.select(F.least("l.id", "r.id").alias("left"), F.greatest("l.id", "r.id").alias("right")),
                       texts, similarity)
    classes = components(links.unionByName(more))

    ids = sketches.select("doc_id", "text_key").join(
        sketches.groupBy("text_key").agg(F.min("doc_id").alias("id")), "text_key")
    return (ids.join(classes.withColumnRenamed("doc_id", "id"), "id", "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("component", "id")).alias("class_id")))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of each class, the one with the smallest doc_id; all columns stay.

    Rows without a doc_id stay, and rows that repeat a doc_id stay or go together.
    """
    gone = near_duplicate_classes(docs, similarity).where("doc_id != class_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of the corpus."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
