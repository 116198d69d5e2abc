"""Text quality by Naive Bayes support vectors: a linear classifier on n-gram indicators scaled by class ratios.

An indicator says that an n-gram occurs in a text. N-grams are taken of the words, and of their shapes in runs of
one to three: a shape keeps punctuation and the change between capitals, small letters and digits, and a word
that repeats its predecessor has a shape of its own. Each indicator is scaled by the log ratio of its frequencies
in good and poor texts, counted over all labelled texts, and a hinge-loss model is fitted on top by dual
coordinate descent on a sample of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyflow.llm.language import held_out
from moneyflow.llm.storage import materialise, table
from moneyflow.llm.words import hash_spans, in_parts, mix, words

SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[65:91], SHAPE[97:123], SHAPE[128:], SHAPE[48:58] = 65, 97, 97, 48
REPEATED = np.uint64(0xA0761D6478BD642F)


def indicators(texts: pa.Array, dims: int) -> Iterator[np.ndarray]:
    """For each text the numbers, below ``dims``, of the n-grams that it holds."""
    found = words(texts)
    shape = SHAPE[found.data]
    changes = np.ones(len(shape), bool)
    changes[1:] = shape[1:] != shape[:-1]
    changes[found.starts] = True
    kept = np.concatenate([[0], np.cumsum(changes)])
    one = hash_spans(shape[changes], kept[found.starts], kept[found.ends])
    again = np.zeros(len(one), bool)
    again[1:] = found.hashes[1:] == found.hashes[:-1]
    again[found.bounds[:-1][found.bounds[:-1] < len(one)]] = False
    one[again] = REPEATED
    two = mix(one[:-1] * np.uint64(3) + one[1:])
    three = mix(two[:-1] * np.uint64(5) + one[2:])
    one, two, three, word = (x % np.uint64(dims) for x in (one, two, three, found.hashes))
    for a, b in zip(found.bounds[:-1], found.bounds[1:]):
        yield np.unique(np.concatenate([one[a:b], two[a:max(a, b - 1)], three[a:max(a, b - 2)], word[a:b]]).astype(np.int32))


@dataclass
class Model:
    """``weights`` of the indicators, already scaled by the class ratios, and the map from margin to probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, features: np.ndarray) -> float:
        """How likely the label is 1."""
        margin = (self.weights[features].sum() / max(1, len(features)) ** 0.5) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def dual_coordinate_descent(rows: list[np.ndarray], x: np.ndarray, y: np.ndarray, cost: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Minimise |w|^2 / 2 + sum of cost * hinge loss over sparse rows whose feature f has the value x[f] / sqrt(row length)."""
    w, bias, alpha = np.zeros(len(x)), 0.0, np.zeros(len(rows))
    values = [x[row] / max(1, len(row)) ** 0.5 for row in rows]
    norms = np.array([v @ v + 1 for v in values])
    rng = np.random.default_rng(1)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            gradient = y[i] * (w[rows[i]] @ values[i] + bias) - 1
            step = min(max(alpha[i] - gradient / norms[i], 0.0), cost[i]) - alpha[i]
            if step:
                alpha[i] += step
                w[rows[i]] += step * y[i] * values[i]
                bias += step * y[i]
    return w, bias


def logistic(margins: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the probability of y = 1 given the margin, by Newton's method on smoothed targets."""
    positive, negative = (y > 0).sum(), (y <= 0).sum()
    target = np.where(y > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    design, theta = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        theta -= np.linalg.solve(hessian, design.T @ (p - target) + 1e-3 * (theta - [1, 0]))
    return max(float(theta[0]), 1e-3), float(theta[1])


def training_rows(documents: DataFrame, labels: DataFrame, dims: int) -> DataFrame:
    """(doc_id, label, features) of the labelled documents. Texts become indicators before the join, which then
    moves far less than the texts."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch):
                features = list(indicators(part.column("text"), dims))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(features, pa.list_(pa.int32()))], ["doc_id", "features"])

    featured = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(featurise, "doc_id long, features array<int>")
    one_label = labels.where(F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    return featured.join(one_label.hint("merge"), "doc_id").select("doc_id", "label", "features")  # both grow with the corpus


def fit(rows: DataFrame, dims: int, fit_rows: int = 12_000, regular: float = 1.0) -> Model:
    """Fit a model on ``training_rows``: class ratios from all, the linear model from about ``fit_rows`` rows, those
    with a small hash of their doc_id. With a single class, or no row at all, every score is that class's share
    (or 0.5)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, dims), np.int64)
        for batch in batches:
            labels, features = batch.column("label").to_numpy(), batch.column("features")
            owner = np.repeat(labels, np.asarray(features.value_lengths()))
            for label in (0, 1):
                totals[label] += np.bincount(features.flatten().to_numpy()[owner == label], minlength=dims)
        seen = np.flatnonzero(totals.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *(pa.array(t[seen]) for t in totals)], ["feature", "poor", "good"])

    counts = rows.select("label", "features").mapInArrow(count, "feature int, poor long, good long")
    counts = counts.groupBy("feature").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")).toPandas()  # ``dims`` rows at most
    poor, good = np.ones(dims), np.ones(dims)
    poor[counts.feature] += counts.poor
    good[counts.feature] += counts.good
    ratio = np.log(good / good.sum()) - np.log(poor / poor.sum())

    share = min(1.0, fit_rows / max(1, rows.count()))
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).orderBy("doc_id").toPandas()
    y = np.where(sample.label == 1, 1.0, -1.0)
    if len(set(y)) < 2:
        share = (1 + (y > 0).sum()) / (2 + len(y))
        return Model(np.zeros(dims), 0.0, 0.0, float(np.log(share / (1 - share))))
    features = list(sample.features)
    cost = regular * len(y) / (2 * np.where(y > 0, (y > 0).sum(), (y < 0).sum()))  # both classes weigh the same
    aside = np.arange(len(y)) % 5 == 0  # margins of rows not fitted on give honest probabilities
    if len(set(y[aside])) < 2 or len(set(y[~aside])) < 2:
        aside = np.zeros(len(y), bool)
    own = np.flatnonzero(~aside)
    w, bias = dual_coordinate_descent([features[i] for i in own], ratio, y[own], cost[own])
    model = Model(w * ratio, bias, 1.0, 0.0)
    judged = np.flatnonzero(aside) if aside.any() else own
    margins = np.array([model.weights[features[i]].sum() / max(1, len(features[i])) ** 0.5 + bias for i in judged])
    model.slope, model.offset = logistic(margins, y[judged])
    return model


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with quality_score added (a column of this name is replaced): 0 to 1, higher for label 1.

    Whole texts count. Null and empty texts have no n-grams and get the score of none; repeated rows are kept.
    """
    columns = [c for c in documents.columns if c != "quality_score"]
    plain = documents.select(columns)
    dims = len(model.weights)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch):
                scores = [model.score(features) for features in indicators(part.column("text"), dims)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*columns, "quality_score"])

    return plain.mapInArrow(predict, plain.select("*", F.lit(0.0).alias("quality_score")).schema)


def learn(spark: SparkSession, documents: DataFrame, labels: DataFrame, dims: int = 1 << 18) -> Model:
    """Fit a model on all ``documents`` (doc_id, text) that have a label of 0 or 1 in ``labels`` (doc_id, label).

    A document with several labels counts with the smallest.
    """
    return fit(materialise(spark, training_rows(documents, labels, dims), "quality-rows"), dims)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, learning from the labels of the two thirds that aren't held out."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", held_out(3).alias("held_out"))
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = learn(spark, documents.where(~F.col("held_out")), labels)
    scored = score(documents, model).withColumnRenamed("quality_score", "score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
