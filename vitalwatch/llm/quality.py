"""Quality classifier: a regularised quadratic discriminant over text statistics.

Each class is a normal distribution over a document's transformed statistics, with
its covariance shrunk towards the average of all classes.  The score comes from the difference of
the two log-densities; their Mahalanobis distances use Cholesky factors that are
worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm.frames import labelled_texts, map_batches, prepared, utf8
from vitalwatch.llm.rolling import BYTE_VALUES, gram_hash, mix, prefix_hash, stretch_hash, word_bounds

#: Most labelled documents the model is fitted on.
EXAMPLES = 10_000
#: Weight of the pooled covariance in each class's own.
SHRINKAGE = 0.3

_UPPER, _LOWER, _DIGIT, _POINT, _SYMBOL, _OTHER = range(6)
_KINDS = np.full(256, _OTHER, np.uint8)
for _kind, _bytes in {
    _UPPER: range(65, 91), _LOWER: range(97, 123), _DIGIT: range(48, 58),
    _POINT: b".,;:?'\"-()", _SYMBOL: b"!#$%&*+/<=>@[\\]^_`{|}~",
}.items():
    _KINDS[list(_bytes)] = _kind


def _repeated(hashes: np.ndarray) -> float:
    """Share of the values that repeat an earlier one."""
    return 1 - len(np.unique(hashes)) / len(hashes) if len(hashes) else 0.0


def statistics(text: bytes) -> list[float]:
    """Transformed statistics of a whole text, each of them bounded."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = word_bounds(data)
    count, size = len(starts), max(1, len(data))
    kinds = np.bincount(_KINDS[data], minlength=6) / size
    prefix = prefix_hash(BYTE_VALUES[data])
    words = mix(stretch_hash(prefix, starts, ends)) if count else np.empty(0, np.uint64)
    breaks = np.flatnonzero(data == 10)
    lines = stretch_hash(prefix, np.append(0, breaks + 1), np.append(breaks, len(data)))
    lengths = (ends - starts) if count else np.zeros(1)
    marked = float((_KINDS[data[ends - 1]] == _SYMBOL).mean()) if count else 0.0
    single = float((lengths == 1).mean())
    shares = [kinds[_UPPER], kinds[_DIGIT], kinds[_POINT], kinds[_SYMBOL], marked, single, _repeated(gram_hash(prefix_hash(words), 3)), _repeated(lines)]
    # Repeated words grow with length in any text, so they are set against the square root of it.
    return [*np.sqrt(shares).tolist(), np.log1p(count), np.log1p(lengths.mean()), np.log1p(lengths.std()), len(np.unique(words)) / max(1.0, count**0.85)]


@dataclass
class Discriminant:
    """Class centres, inverse Cholesky factors and log-determinants, and what to add for the prior."""

    centres: np.ndarray
    factors: np.ndarray
    volumes: np.ndarray
    odds: float

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, odds: float, shrinkage: float = SHRINKAGE) -> Discriminant:
        groups = [rows[labels == k] for k in (0, 1)]
        own = [np.cov(g, rowvar=False, bias=True) for g in groups]
        pooled = sum(c * len(g) for c, g in zip(own, groups)) / len(rows) + 1e-4 * np.eye(rows.shape[1])
        lower = [np.linalg.cholesky((1 - shrinkage) * c + shrinkage * pooled) for c in own]
        return cls(np.array([g.mean(0) for g in groups]), np.array([np.linalg.inv(x) for x in lower]), np.array([2 * np.log(np.diag(x)).sum() for x in lower]), odds)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        dense = [-0.5 * (((rows - c) @ f.T) ** 2).sum(1) - 0.5 * v for c, f, v in zip(self.centres, self.factors, self.volumes)]
        return 1 / (1 + np.exp(-np.clip(dense[1] - dense[0] + self.odds, -50, 50)))


def fit_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str = "quality", examples: int = EXAMPLES) -> Discriminant | float:
    """A discriminant for the 0/1 labels, fitted on at most about `examples` documents.

    Without two examples of each label there is only the share of label 1.
    """
    prepared(spark)
    texts, odds = labelled_texts(docs, labels, label, examples)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([pa.array([statistics(x.as_py()) for x in batch.column(0)], pa.list_(pa.float64())), batch.column(1).cast(pa.int32())], names=["statistics", "label"])

    found = map_batches(texts, work, "statistics array<double>, label int").toArrow()
    given = np.array(found["label"].to_pylist(), int)
    if min(np.bincount(given, minlength=2)) < 2:
        return 1 / (1 + float(np.exp(-odds)))
    return Discriminant.fit(np.array(found["statistics"].to_pylist()), given, odds)


def score_quality(spark: SparkSession, docs: DataFrame, model: Discriminant | float) -> DataFrame:
    """The columns of `docs` and score, the probability of label 1 (replacing any column of that name).

    Every text is read whole.  Null counts as empty, and an empty text is scored
    like any other; repeated rows get equal scores.
    """
    prepared(spark)
    if isinstance(model, float):
        return docs.drop("score").withColumn("score", F.lit(model))

    def probability(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = np.array([statistics(x.as_py()) for x in batch])
            yield pa.array(model.score(rows) if len(rows) else [], pa.float64())

    return docs.drop("score").withColumn("score", F.arrow_udf(probability, "double")(utf8()))
