"""Text quality by a factorisation machine.

Features are the structure of a text (shares of letter cases, digits, symbols, repeats and the like)
and its words hashed into buckets. The machine adds a weight per feature and one per pair of
features, the latter as the product of two short vectors; by the sum-of-squares identity
``sum_{i<j} <v_i, v_j> x_i x_j = (|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2) / 2`` all pairs cost no more
than one pass over the features.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import whole
from chorus.session import ship_package

WORD_BUCKETS = 1024
#: Labelled documents used for fitting, at most: they are fitted on the driver.
MOST_LABELLED = 8000
_CLASSES = bytes(b"s"[0] if b in b" \t\n\r\x0b\x0c" else b"0"[0] if 48 <= b < 58 else b"A"[0] if 65 <= b < 91
                 else b"a"[0] if 97 <= b < 123 or b > 127 else b"."[0] if b in b".,;:'\"" else b"!"[0] for b in range(256))


def features(text: str) -> np.ndarray:
    """Structure statistics of a text, then the shares of its words per hash bucket."""
    raw = text.encode()
    words = raw.split()
    classes = raw.translate(_CLASSES)
    size, count = max(len(raw), 1), max(len(words), 1)
    distinct = len(set(words))
    lines = raw.split(b"\n")
    structure = [
        np.log1p(len(words)), len(raw) / count, distinct / count,
        sum(map(bytes.__eq__, words, words[1:])) / count,
        len(set(lines)) / len(lines),
        *(classes.count(kind) / size for kind in (b"A", b"a", b"0", b".", b"!", b"s")),
        classes.count(b"!s") / count, classes.count(b"sA") / count, classes.count(b"AA") / size,
    ]
    buckets = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % WORD_BUCKETS
    return np.concatenate([structure, np.bincount(buckets, minlength=WORD_BUCKETS) / np.sqrt(count)]).astype(np.float32)


class FactorisationMachine:
    """A binary classifier with pairwise interactions of low rank, fitted by Adam on all rows at once."""

    def __init__(self, rank: int = 8, steps: int = 300, rate: float = 0.02, decay: float = 1e-3, seed: int = 42):
        self.rank, self.steps, self.rate, self.decay, self.seed = rank, steps, rate, decay, seed

    def _raw(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = x @ self.pairs
        return self.bias + x @ self.weights + (sums**2 - x**2 @ self.pairs**2).sum(axis=1) / 2, sums

    def fit(self, x: np.ndarray, y: np.ndarray) -> FactorisationMachine:
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.scale[-WORD_BUCKETS:] *= np.sqrt(WORD_BUCKETS)  # all words together weigh like one statistic
        x = self._scaled(x)
        self.bias, self.weights = np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32)
        self.pairs = np.random.default_rng(self.seed).normal(0, 0.01, (x.shape[1], self.rank)).astype(np.float32)
        values = [self.bias, self.weights, self.pairs]
        means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, self.steps + 1):
            raw, sums = self._raw(x)
            error = ((1 / (1 + np.exp(-raw)) - y) / len(y)).astype(np.float32)
            slopes = [error.sum(keepdims=True), error @ x + self.decay * self.weights,
                      x.T @ (error[:, None] * sums) - (error @ x**2)[:, None] * self.pairs + self.decay * self.pairs]
            for value, slope, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= self.rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return self

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 of each row of ``x``."""
        return 1 / (1 + np.exp(-self._raw(self._scaled(x))[0].astype(float)))


def held_out() -> Column:
    """Whether a document is kept from fitting: a fourth of all, by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> FactorisationMachine | None:
    """Fit on ``labels.quality`` of up to ``most`` documents, taken by a hash of their id.

    Held-out documents and rows without a label are not used. None if there is nothing to fit on.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    vector = F.pandas_udf(lambda texts: pd.Series([features(t).tobytes() for t in texts]), "binary")
    rows = docs.select("doc_id", whole().alias("text")).join(F.broadcast(chosen), "doc_id").select(
        "quality", vector("text").alias("x")).toPandas()
    if rows.empty:
        return None
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), -1)
    return FactorisationMachine().fit(x, rows["quality"].to_numpy(np.float32))


def quality_score(model: FactorisationMachine | None, text: str = "text") -> Column:
    """The probability that a text is of good quality; null is read as empty.

    Without a model nothing speaks against any text, and all score 1.
    """
    if model is None:
        return F.lit(1.0)

    def of_texts(texts: pd.Series) -> pd.Series:
        parts = [texts[a:a + 512] for a in range(0, len(texts), 512)]
        scores = [model.score(np.stack([features(t) for t in part])) for part in parts]
        return pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    return F.pandas_udf(of_texts, "double")(whole(text))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs``."""
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(fit_quality(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``."""
    return docs.where(quality_score(fit_quality(docs, labels)) >= threshold)
