"""Toxicity scores from a sparse logistic regression over hashed words and word pairs.

Features are the distinct words, neighbouring pairs and pairs with one word between them, hashed
to a fixed table. FTRL-proximal learning gives each feature its own rate and sets weights without
enough evidence to exactly zero (L1), so the model is a short list that goes to every task.

Null and empty texts have no features and score by the model's base rate. Learning reads only
texts and labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temblor.llm.words import SIGNS, hash_words, mix, text_chunks

FEATURE_BITS = 22
MAX_TRAINING_ROWS = 20_000
"""Most labels that one model learns from."""


class Model(NamedTuple):
    """Features with a weight, their weights, and the base score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    base: float


def text_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows as (first row, end row, each feature's row in the run, features)."""
    for first, end, data, bounds in text_chunks(texts):
        h, at = hash_words(data, bounds, gaps=SIGNS)
        row = np.repeat(np.arange(end - first), np.diff(at))
        rows, found = [row], [h]
        for gap in (1, 2):
            same = row[gap:] == row[:-gap]
            rows.append(row[gap:][same])
            found.append(mix(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:])[same])
        yield (first, end, np.concatenate(rows),
               (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))


def learn(features: list[np.ndarray], labels: np.ndarray, rate: float, l1: float, l2: float,
          passes: int) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal over rows of distinct features, in a fixed shuffled order.

    Returns the features with a weight and their weights. ``l1`` is scaled by the square root of
    the number of rows, as the noise in a feature's summed gradients is.
    """
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    l1 *= np.sqrt(len(features))

    def weigh(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n)) / rate + l2)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(features)):
            f = features[i]
            zf, nf = z[f], n[f]
            w = weigh(zf, nf)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            z[f] = zf + slope - (np.sqrt(nf + slope * slope) - np.sqrt(nf)) / rate * w
            n[f] = nf + slope * slope
    weights = weigh(z, n)
    kept = np.flatnonzero(weights)
    return kept, weights[kept]


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_rows: int = MAX_TRAINING_ROWS, rate: float = 3.0,
          l1: float = 0.15, l2: float = 0.1, passes: int = 3) -> Model:
    """Fit a model on the documents that have a label of 0 or 1 under the same key.

    Learning runs in one task, over at most ``max_rows`` labels chosen by a hash of their key.
    Without any labelled document, every text scores 0.5.
    """
    few = (labels.select(F.col(key).alias("_key"), F.col(label_col).cast("int").alias("label"))
           .where("label in (0, 1)").orderBy(F.xxhash64("_key"), "label").limit(max_rows))
    rows = docs.select(F.col(key).alias("_id"), F.col(text_col).alias("text")).join(
        F.broadcast(few), F.col("_id") == F.col("_key")).select("_id", "text", "label")
    bounded = rows.repartition(1).sortWithinPartitions("_id", "label", "text")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, labels = [], []
        for batch in batches:
            labels.extend(batch.column("label").to_pylist())
            for first, end, row, found in text_features(batch.column("text")):
                both = np.unique(row << FEATURE_BITS | found)
                at = np.searchsorted(both, np.arange(end - first + 1) << FEATURE_BITS)
                both = (both & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
                # The last feature stands in every row: its weight is the base score.
                features.extend(np.append(both[a:b], np.int32(1 << FEATURE_BITS))
                                for a, b in zip(at, at[1:]))
        if features:
            kept, weights = learn(features, np.array(labels), rate, l1, l2, passes)
            yield pa.RecordBatch.from_pydict({"feature": kept, "weight": weights})

    learned = dict(map(tuple, bounded.mapInArrow(fit, "feature long, weight double").collect()))
    base = learned.pop(1 << FEATURE_BITS, 0.0)
    return Model(np.array(list(learned), np.int64), np.array(list(learned.values()), float), base)


def add_score(df: DataFrame, model: Model, text_col: str = "text",
              score_col: str = "toxicity") -> DataFrame:
    """Add each text's probability (0 to 1) of being toxic; other columns pass unchanged."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features, weights, base = shared.value
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[features] = weights
        sums = np.full(len(texts), base)
        for first, _, row, found in text_features(texts):
            weighty = np.flatnonzero(table[found])
            both = np.unique(row[weighty] << FEATURE_BITS | found[weighty])
            np.add.at(sums, first + (both >> FEATURE_BITS),
                      table[both & ((1 << FEATURE_BITS) - 1)])
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return df.withColumn(score_col, score(F.col(text_col)))
