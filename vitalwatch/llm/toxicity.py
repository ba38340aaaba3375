"""Toxicity scores: logistic regression by FTRL-proximal over hashed word features.

Features are the words, word pairs and pairs with one word between them that a
text holds, and the beginnings of its longer words, which inflected and compound
words share.  Every coordinate has its own learning rate, and the L1 penalty keeps
most weights at exactly zero, so that what is sent to the executors is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm.frames import labelled_texts, map_batches, prepared, stored, utf8
from vitalwatch.llm.rolling import BYTE_VALUES, LOOSE_BREAKS, mix, prefix_hash, stretch_hash, word_bounds

#: Most labelled documents the model learns from.
EXAMPLES = 8_000
FEATURE_BITS = 20
PASSES = 3
#: Examples pass through the driver in this many lots, one at a time.
LOTS = 16
#: Bytes of the word beginnings that are features.
STEMS = (4, 6, 8)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def features(text: bytes) -> np.ndarray:
    """Distinct hashed features of a whole text; case and punctuation do not matter."""
    data = _LOWER[np.frombuffer(text, np.uint8)]
    starts, ends = word_bounds(data, LOOSE_BREAKS)
    if not len(starts):
        return np.empty(0, np.int32)
    prefix = prefix_hash(BYTE_VALUES[data])
    words = mix(stretch_hash(prefix, starts, ends))
    pairs = [mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:]) for gap in (1, 2)]
    long = [(size, starts[ends - starts > size]) for size in STEMS]
    stems = [mix(stretch_hash(prefix, at, at + size) + np.uint64(size)) for size, at in long]
    return np.unique(np.concatenate([words, *pairs, *stems]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


class Ftrl:
    """Follow-the-regularised-leader with per-coordinate rates."""

    def __init__(self, alpha: float = 0.6, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0) -> None:
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((2, (1 << FEATURE_BITS) + 1))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, label: int) -> None:
        at = np.append(at, 1 << FEATURE_BITS)  # the last coordinate is the intercept
        weights = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        rate = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += gradient - rate * weights
        self.n[at] += gradient**2


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str = "toxic", examples: int = EXAMPLES) -> tuple[np.ndarray, np.ndarray, float]:
    """Coordinates with a weight, their weights, and the intercept.

    Learns from at most about `examples` documents, as many of each label; the
    intercept is then set right for how common the labels are.  Without labels
    every score is one half.  Their features are stored, and read back lot by lot in
    another order for each pass, so that long texts do not fill the driver.
    """
    prepared(spark)
    texts, odds = labelled_texts(docs, labels, label, examples)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([pa.array([features(x.as_py()).tobytes() for x in batch.column(0)], pa.binary()), batch.column(1).cast(pa.int32())], names=["features", "label"])

    examples_seen = stored(map_batches(texts, work, "features binary, label int"), "toxicity-examples")
    model, given = Ftrl(), []
    for turn in range(PASSES):
        order, given = F.xxhash64("features", F.lit(turn)), []
        for row in examples_seen.repartition(LOTS, order).sortWithinPartitions(order, "label").toLocalIterator():
            model.learn(np.frombuffer(row["features"], np.int32), row["label"])
            given.append(row["label"])
    weights, ones = model.weights(), sum(given)
    used = np.flatnonzero(weights[:-1]).astype(np.int32)
    return used, weights[used], float(weights[-1]) + odds - float(np.log((ones + 0.5) / (len(given) - ones + 0.5)))


def score_toxicity(spark: SparkSession, docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """The columns of `docs` and score, the probability of label 1 (replacing any column of that name).

    Every text is read whole.  A null, empty or wordless text has no features and
    gets the score of the intercept; repeated rows get equal scores.
    """
    prepared(spark)
    used, weights, intercept = model

    def probability(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense = np.zeros(1 << FEATURE_BITS)
        dense[used] = weights
        for batch in texts:
            sums = np.array([dense[features(x.as_py())].sum() for x in batch])
            yield pa.array(1 / (1 + np.exp(-np.clip(sums + intercept, -50, 50))), pa.float64())

    return docs.drop("score").withColumn("score", F.arrow_udf(probability, "double")(utf8()))
