"""Language identification with a string kernel.

Two texts are as alike as the sets of letter n-grams (one to four letters) they
hold: the kernel is the cosine of their presence vectors.  A few landmark texts
stand in for the whole kernel matrix (Nystroem), and one ridge regression per
language gives its coefficients.  Scoring a batch is a matrix product of presence
vectors with the landmarks, weighted by those coefficients.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.llm.frames import map_batches, prepared, sampled

#: Most texts the model is fitted on, and how many of them are landmarks.
EXAMPLES = 4_000
LANDMARKS = 400
ORDERS = (1, 2, 3, 4)
GRAM_BITS = 15
RIDGE = 1e-2
UNKNOWN = "und"


def letters(text: str = "text") -> Column:
    """Lower-case letters, with one space for whatever stands between them."""
    return F.coalesce(F.regexp_replace(F.lower(text), r"\P{L}+", " "), F.lit(""))


def presence(text: str) -> np.ndarray:
    """Which hashed n-grams of the blended spectrum a text holds."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    held, value = np.zeros(1 << GRAM_BITS, bool), np.zeros(len(codes), np.uint64)
    for order in ORDERS:
        if len(codes) < order:
            break
        value = (value[: len(codes) - order + 1] + codes[order - 1 :] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
        held[(value * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - GRAM_BITS)] = True
    return held


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float32)
    return rows / np.maximum(1, np.sqrt(rows.sum(1, keepdims=True)))


@dataclass
class LanguageModel:
    names: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, packed: np.ndarray, names: list[str], landmarks: int = LANDMARKS) -> LanguageModel:
        """Learn from presence vectors, eight to a byte, and the language of each."""
        known = sorted(set(names))
        targets = np.where(np.array(names)[:, None] == np.array(known), 1.0, -1.0)
        marks = _unit(np.unpackbits(packed[np.random.default_rng(0).permutation(len(packed))[:landmarks]], axis=1))
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
        good = values > 1e-6 * values[-1]
        root = vectors[:, good] / np.sqrt(values[good])
        # In blocks: unpacked, all of the vectors would take gigabytes.
        blocks = (packed[at : at + 256] for at in range(0, len(packed), 256))
        mapped = np.concatenate([_unit(np.unpackbits(b, axis=1)) @ marks.T for b in blocks]) @ root
        ridge = np.linalg.solve(mapped.T @ mapped + RIDGE * len(packed) / landmarks * np.eye(mapped.shape[1]), mapped.T @ targets)
        # The product of landmarks and coefficients is the same for every text, so it is taken once.
        return cls(known, (marks.T @ (root @ ridge)).astype(np.float32))

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        found, scores = [], []
        for at in range(0, len(texts), 256):
            values = _unit(np.array([presence(x) for x in texts[at : at + 256]])) @ self.weights
            found += [self.names[i] for i in values.argmax(1)]
            scores += np.clip((values.max(1) + 1) / 2, 0, 1).astype(float).tolist()
        blank = [not x.strip() for x in texts]
        return [UNKNOWN if b else x for b, x in zip(blank, found)], [0.0 if b else x for b, x in zip(blank, scores)]


def fit_languages(spark: SparkSession, docs: DataFrame, label: str = "lang", examples: int = EXAMPLES) -> LanguageModel:
    """A model of the languages that `label` names, fitted on at most about `examples` texts."""
    prepared(spark)
    picked, _ = sampled(docs.where(F.col(label).isNotNull() & (F.trim(letters()) != "")).select("doc_id", "text", F.col(label).alias("label")), "label", examples)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([pa.array([np.packbits(presence(x.as_py())).tobytes() for x in batch.column(0)], pa.binary()), batch.column(1)], names=["held", "label"])

    found = map_batches(picked.select(letters().alias("letters"), "label"), work, "held binary, label string").toArrow()
    if not found.num_rows:
        return LanguageModel([UNKNOWN], np.zeros((1 << GRAM_BITS, 1), np.float32))
    packed = np.array([np.frombuffer(x, np.uint8) for x in found["held"].to_pylist()])
    return LanguageModel.fit(packed, found["label"].to_pylist())


def predict_languages(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The columns of `docs` with lang_pred and score, 0 to 1 (replacing columns of those names).

    Every text is read whole.  A text that is null or has no letter is `und`, with
    score 0, and so is every text when there was nothing to learn from.  Ties go to
    the language that sorts first.
    """
    prepared(spark)
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, scores = model.predict(batch.column(len(names)).to_pylist())
        return pa.record_batch([*batch.columns[: len(names)], pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=[*names, "lang_pred", "score"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)
    return map_batches(docs.select(*names, letters().alias("__letters")), work, f"{kinds}, lang_pred string, score double")
