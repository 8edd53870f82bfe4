"""A learned quality score for documents, from statistics of their text.

Random cosine features stand in for a Gaussian kernel, so a kernel machine becomes a ridge regression:
its normal equations are sums over documents, which every task adds up for its own rows. An isotonic
curve then turns the regression's output into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.quality_rules import COUNTS, count_text
from starlens.session import written

FEATURES = 200  # random cosine features
WIDTH = 2.0  # of the kernel, in standard deviations of the statistics
RIDGE = 1e-3
STEPS = 2000  # levels of the raw score between which the isotonic curve can tell
FOLDS = 5


def statistics(counts: pd.DataFrame) -> np.ndarray:
    """Statistics of documents from their counts: mostly shares, which don't depend on length."""
    c = {name: counts[name].to_numpy(np.float64) for name in COUNTS}
    words, lines, letters, chars = (np.maximum(c[n], 1) for n in ("n_words", "n_lines", "n_letters", "word_chars"))
    return np.column_stack([
        np.log1p(c["n_words"]), chars / words / 10, np.log1p(words / lines), c["n_symbols"] / words,
        c["n_capitals"] / letters, c["n_digits"] / chars, c["n_dup_lines"] / lines, c["n_repeat_words"] / words,
        c["n_known_words"] / words, c["n_letters"] / chars])


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    levels: np.ndarray | None = None  # raw scores and the probability at each, rising
    chances: np.ndarray | None = None

    def features(self, counts: pd.DataFrame) -> np.ndarray:
        """A constant and cosines of random projections, whose products approximate a Gaussian kernel."""
        scaled = np.clip((statistics(counts) - self.mean) / self.deviation, -6, 6)
        random = np.random.default_rng(7)
        projections = random.normal(size=(scaled.shape[1], FEATURES)) / WIDTH
        waves = np.cos(scaled @ projections + random.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
        return np.column_stack([np.ones(len(waves)), waves])

    def raw(self, counts: pd.DataFrame) -> np.ndarray:
        return np.clip(self.features(counts) @ self.weights, 0, 1)

    def score(self, counts: pd.DataFrame) -> np.ndarray:
        return np.interp(self.raw(counts), self.levels, self.chances)


def _summed(train: DataFrame, matrix: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """The sum of ``matrix(rows)`` over all rows: added up by each task, then row by row of the matrix."""
    def partial(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for rows in parts:
            if len(rows):
                total = matrix(rows) if total is None else total + matrix(rows)
        if total is not None:
            yield pd.DataFrame({"row": np.arange(len(total)), "sums": list(total)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "sums": [np.sum(rows["sums"].to_list(), axis=0)]})

    schema = "row int, sums array<double>"
    summed = train.mapInPandas(partial, schema).groupBy("row").applyInPandas(add, schema).collect()
    return np.array([row.sums for row in sorted(summed, key=lambda row: row.row)])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ``values``: neighbours in the wrong order are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, size = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += size
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit_quality(train: DataFrame, held_back: DataFrame) -> QualityModel | None:
    """Fit on counted documents with a quality of 0 or 1, and calibrate on others.

    Everything collected has a fixed size: sums over features, and one row per level of the raw score.
    Returns None if there is nothing to learn from.
    """
    def moments(rows: pd.DataFrame) -> np.ndarray:
        found = statistics(rows)
        return np.array([np.full(found.shape[1], len(rows)), found.sum(0), (found ** 2).sum(0)])

    sums = _summed(train, moments)
    if not len(sums):
        return None
    count, mean = sums[0, 0], sums[1] / sums[0]
    deviation = np.sqrt(np.maximum(sums[2] / sums[0] - mean ** 2, 1e-6))
    model = QualityModel(mean, deviation, np.zeros(FEATURES + 1))

    def products(rows: pd.DataFrame) -> np.ndarray:
        features = model.features(rows)
        return features.T @ np.column_stack([features, rows["quality"].to_numpy(np.float64)])

    equations = _summed(train, products) / count
    weights = np.linalg.solve(equations[:, :-1] + RIDGE * np.eye(FEATURES + 1) / FEATURES, equations[:, -1])
    model = QualityModel(mean, deviation, weights)

    @F.pandas_udf("int")
    def level(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(np.rint(model.raw(counts) * STEPS).astype(np.int32))

    seen = (held_back.select(level(F.struct(*COUNTS)).alias("level"), "quality").groupBy("level")
            .agg(F.count("*").alias("n"), F.avg("quality").alias("share")).orderBy("level").collect())
    levels = np.array([row.level for row in seen] or [0, STEPS]) / STEPS
    if not seen:
        return QualityModel(mean, deviation, weights, levels, levels)
    chances = isotonic(np.array([row.share for row in seen]), np.array([row.n for row in seen]))
    return QualityModel(mean, deviation, weights, levels, chances)


def fold(folds: int):
    """A document's fold: the checksum of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document: doc_id, held_out, score (the chance of quality 1) and predicted (0 or 1).

    Fold 0 of five is held out: its labels are never used. Folds 1 to 3 fit the regression and fold 4 the
    curve. Only the text is looked at. Null and empty texts are scored like any other; null labels are
    left out; documents of one id that are labelled repeatedly count repeatedly. Without labels every
    score is 0.5.
    """
    counts = written(count_text(docs.select(F.col("doc_id").cast("long"), "text"), keep_text=False), "quality-model")
    known = counts.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    model = fit_quality(known.where(fold(FOLDS).between(1, FOLDS - 2)), known.where(fold(FOLDS) == FOLDS - 1))

    @F.pandas_udf("double")
    def score(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(model.score(rows) if model else np.full(len(rows), 0.5))

    scored = counts.select("doc_id", (fold(FOLDS) == 0).alias("held_out"), score(F.struct(*COUNTS)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole corpus, learned from its labels."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))
