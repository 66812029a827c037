"""Text quality from n-grams: a linear classifier on features scaled by naive Bayes log ratios.

Each text is described by which byte trigrams it holds and by how often a word follows itself.
Every indicator is scaled by the log ratio of its frequency in good and in poor texts, then a
linear model with hinge loss is fitted by dual coordinate descent. A logistic curve, fitted on
texts the linear model hasn't seen, turns margins into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 18
REPEAT_SHARES = (0.05, 0.2, 0.5)
TRAINING_TEXTS = 4000
KEEP_FROM = 0.3
FOLDS = 5


def text_features(text: bytes | None) -> np.ndarray:
    """Distinct feature numbers of a text; an empty text has none."""
    text = text or b""
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    grams = (codes[:-2] << 16) + (codes[1:-1] << 8) + codes[2:]
    seen = np.zeros(BUCKETS, bool)
    seen[(grams * np.uint32(2654435761)) >> 14] = True
    words = text.split()
    repeats = sum(map(eq, words, words[1:])) / max(1, len(words) - 1)
    for i, share in enumerate(REPEAT_SHARES):
        seen[i] |= repeats >= share
    return np.flatnonzero(seen).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """``weights`` and ``ratios`` by feature; ``slope`` and ``shift`` map a margin to a score."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        length = np.sqrt(np.square(self.ratios[features]).sum()) or 1.0
        return float(self.weights[features].sum() / length + self.bias)

    def score(self, text: bytes | None) -> float:
        """Probability that a text is good; an empty text gets the score of the bias alone."""
        return float(_logistic(self.slope * self.margin(text_features(text)) + self.shift))


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _log_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = np.ones((2, BUCKETS))
    for row, y in zip(rows, good):
        counts[int(y), row] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def _hinge_loss_weights(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, cost: float,
                        passes: int = 20) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the L1-loss support vector machine; the bias is a constant feature."""
    weights, bias, alpha = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    norms = np.array([np.dot(v, v) + 1 for v in values])
    order = np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (np.dot(weights[rows[i]], values[i]) + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost)
            step = (new - alpha[i]) * signs[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                moved = max(moved, abs(step))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights, bias


def _calibrate(margins: np.ndarray, good: np.ndarray, share: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve, by Newton steps; ``share`` weighs each text.

    Targets stay off 0 and 1, so that separable margins don't give an infinite slope.
    """
    target = np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, theta = np.column_stack((margins, np.ones(len(margins)))), np.array([1.0, 0.0])
    for _ in range(50):
        p = _logistic(x @ theta)
        slope = x.T @ (share * (p - target)) + 1e-6 * theta
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        theta -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(theta[0], 1e-3)), float(theta[1])


def fit_quality(rows: list[np.ndarray], good: np.ndarray, good_share: float, cost: float = 1.0) -> QualityModel:
    """Fit on feature rows. ``good_share`` is the share of good texts where scores will be used.

    Every fifth row is kept for the logistic curve. With one class only, or no rows, every text
    gets ``good_share`` as its score.
    """
    if len(rows) < 10 or good.all() or not good.any():
        nothing = np.zeros(BUCKETS, np.float32)
        odds = np.log(max(good_share, 1e-3) / max(1 - good_share, 1e-3))
        return QualityModel(nothing, nothing, 0.0, 1.0, float(odds))
    spare = np.zeros(len(rows), bool)
    for y in (False, True):
        spare[np.flatnonzero(good == y)[::5]] = True
    fitted = np.flatnonzero(~spare)
    ratios = _log_ratios([rows[i] for i in fitted], good[fitted])
    scaled = [ratios[r] / (np.sqrt(np.square(ratios[r]).sum()) or 1.0) for r in rows]
    weights, bias = _hinge_loss_weights([rows[i] for i in fitted], [scaled[i] for i in fitted],
                                        np.where(good[fitted], 1.0, -1.0), cost)
    model = QualityModel((weights * ratios).astype(np.float32), ratios.astype(np.float32), bias, 1.0, 0.0)
    held = np.flatnonzero(spare)
    margins, y = np.array([model.margin(rows[i]) for i in held]), good[held]
    share = np.where(y, good_share / y.sum(), (1 - good_share) / (~y).sum()) * len(y)
    slope, shift = _calibrate(margins, y, share)
    return QualityModel(model.weights, model.ratios, bias, slope, shift)


def in_fold(doc_id: Column, folds: int = FOLDS) -> Column:
    """Whether a document is held out from training; a null id never is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> QualityModel:
    """Fit on at most ``texts`` good and ``texts`` poor labelled documents outside the held-out fold.

    The sample is the same in every run: the smallest hashes of the ids. Labels without a quality
    are left out; an id labelled both ways counts as poor. Only ids and labels are sorted, and
    the texts of the sample are found by a join with its at most ``2 * texts`` ids.
    """
    known = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id")))
             .groupBy(F.col("doc_id").alias("_labelled")).agg((F.min("quality") > 0).alias("_good")))
    counts = {r["_good"]: r["count"] for r in known.groupBy("_good").count().collect()}
    pick = [known.where(F.col("_good") == y).orderBy(F.xxhash64("_labelled"), "_labelled").limit(texts) for y in (True, False)]
    features = F.pandas_udf(lambda s: pd.Series([text_features(t).tobytes() for t in s]), "binary")
    sample = (docs.select("doc_id", "text").join(F.broadcast(pick[0].union(pick[1])), F.col("doc_id") == F.col("_labelled"))
              .select("_labelled", "_good", features(F.col("text").cast("binary")).alias("features")).collect())
    sample.sort(key=lambda r: (r["_labelled"], r["features"]))
    rows = [np.frombuffer(r["features"], np.int32) for r in sample]
    good_share = counts.get(True, 0) / max(1, sum(counts.values()))
    return fit_quality(rows, np.array([r["_good"] for r in sample], bool), good_share)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of a string column, 0 to 1; only the text is read. A null text counts as empty."""
    score = F.pandas_udf(lambda s: pd.Series([model.score(t) for t in s], dtype="float64"), "double")
    return score(text.cast("binary"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = KEEP_FROM) -> DataFrame:
    """``docs`` without the documents that score below ``threshold``; columns stay."""
    return docs.where(quality_score(docs["text"], train_quality(docs, labels)) >= threshold)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return (docs.select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))
