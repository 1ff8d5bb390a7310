"""Text quality scores learned from pairs of good and bad documents.

A Bradley-Terry model: the chance that one document is better than another is the
logistic function of the difference of their scores, and a score is a weighted sum
of text statistics.  The weights are fitted to pairs of labelled documents, one
good and one bad, by logistic loss.  The score at the quantile that splits the
labelled documents in their true proportion becomes the threshold, reported as 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import read_table

_BYTE = np.arange(256)
_LETTER = ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122)
_CLASSES = np.stack(
    [
        (_BYTE >= 65) & (_BYTE <= 90),  # capitals
        _LETTER | (_BYTE >= 128),  # letters
        (_BYTE >= 48) & (_BYTE <= 57),  # digits
        np.isin(_BYTE, list(b".,;:'\"()")),  # punctuation of prose
        np.isin(_BYTE, list(b"!?")),
        np.isin(_BYTE, list(b"|<>{}[]=_/\\")),  # markup and tables
        np.isin(_BYTE, list(b"#$%&*+@^~`-")),  # other signs
        np.isin(_BYTE, list(b" \t\r\n\v\f")),
    ]
).astype(float)


def text_statistics(text: str | None) -> np.ndarray:
    """Statistics of a whole text: character classes, word lengths and repetition."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x]
    n = len(words)
    pairs = len(set(zip(words, words[1:], strict=False)))
    return np.array(
        [
            *np.sqrt(_CLASSES @ counts / max(len(raw), 1)),
            np.log1p(n),
            np.log1p(sum(map(len, words)) / max(n, 1)),
            np.log1p(max(map(len, words), default=0)),
            len(set(words)) / max(n, 1) ** 0.9,
            (n - 1 - pairs) / max(n - 1, 1),
            1 - len(set(lines)) / max(len(lines), 1),
            np.log1p(n / max(len(lines), 1)),
        ]
    )


def _features(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(x) for x in texts]) if len(texts) else np.zeros((0, 15))


@dataclass(frozen=True)
class QualityModel:
    """Weights over standardised statistics and their squares, and the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0

    def raw(self, features: np.ndarray) -> np.ndarray:
        return _expand(features, self.mean, self.scale) @ self.weights

    def score(self, text: str) -> Column:
        """Score of a text column from 0 to 1; 0.5 and more counts as good."""

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(1 / (1 + np.exp(np.clip(self.threshold - self.raw(_features(texts)), -30, 30))))

        return scored(F.col(text))


def _expand(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    z = np.clip((features - mean) / scale, -6, 6)
    return np.hstack([z, z * z])


def fit_pairs(
    features: np.ndarray, good: np.ndarray, pairs: int = 100_000, seed: int = 0, penalty: float = 1e-3
) -> QualityModel:
    """Fit the weights to random (good, bad) pairs with Newton's method.

    Without documents of both kinds there are no pairs: all weights are 0 and
    every text scores 0.5.
    """
    width = features.shape[1]
    if good.all() or not good.any():
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(2 * width))
    mean, scale = features.mean(0), features.std(0) + 1e-6
    x = _expand(features, mean, scale)
    rng = np.random.default_rng(seed)
    better, worse = (x[rng.choice(np.flatnonzero(side), pairs)] for side in (good, ~good))
    difference, weights = better - worse, np.zeros(2 * width)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        gradient = difference.T @ (1 - chance) / pairs - penalty * weights
        curve = (difference * (chance * (1 - chance))[:, None]).T @ difference / pairs
        step = np.linalg.solve(curve + penalty * np.eye(2 * width), gradient)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    raw = np.sort(x @ weights)
    cut = int((~good).sum())
    return QualityModel(mean, scale, weights, float((raw[cut - 1] + raw[cut]) / 2))


def is_held_out(key: str) -> Column:
    """Whether a document's label is kept from training: a third, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", most_rows: int = 20_000
) -> QualityModel:
    """Fit on at most ``most_rows`` labelled documents, chosen by a hash of the id.

    ``labels`` has the key and ``quality`` (1 good, 0 bad; null is skipped).
    Held-out labels are never read.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col(key).isNotNull() & ~is_held_out(key))
        .select(F.col(key).alias("_key"), "quality")
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(most_rows)
    )

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_features(texts)))

    rows = (
        docs.select(key, text)
        .join(F.broadcast(chosen), F.col(key) == F.col("_key"))
        .select("_key", statistics(text).alias("features"), "quality")
        .toPandas()
        .sort_values("_key")
    )
    features = np.array(rows["features"].tolist()) if len(rows) else np.zeros((0, 15))
    return fit_pairs(features, rows["quality"].to_numpy() == 1)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score`` and ``predicted`` (1 good, 0 bad); null texts score as empty ones."""
    return docs.withColumn("score", model.score(text)).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted to two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted"
    )
