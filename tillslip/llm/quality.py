"""Document quality by regularised quadratic discriminant analysis.

A text becomes a vector of transformed statistics: shares of letter kinds, word
lengths, repeated words and lines.  Each class has a mean and a covariance that is
shrunk towards its diagonal; the score is the posterior from the difference of the
two log densities, computed with each covariance's Cholesky factor.  Fitting adds up
per-task moments, so it needs no more memory than a few hundred numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillslip.llm.common import text_of
from tillslip.llm.training import training_texts
from tillslip.llm.words import words_per_text

#: Kinds of UTF-8 bytes whose shares are statistics, by character.
KINDS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'", "!", " ", "\n")
_KIND = np.full(256, len(KINDS) + 1)
for _number, _letters in enumerate(KINDS):
    _KIND[list(_letters.encode())] = _number
_KIND[list(b"abcdefghijklmnopqrstuvwxyz")] = len(KINDS)
_KIND[128:] = len(KINDS) + 2
N_STATISTICS = len(KINDS) + 8


def statistics(texts: list[str]) -> np.ndarray:
    """One row of statistics per text; texts without words give finite values too."""
    out = np.zeros((len(texts), N_STATISTICS))
    for row, text, words in zip(out, texts, words_per_text(texts)):
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        shares = np.bincount(_KIND, np.bincount(data, minlength=256)) / max(1, len(data))
        _, times = np.unique(words, return_counts=True)
        lines = text.split("\n")
        n = max(1, len(words))
        row[:len(shares)] = np.arcsin(np.sqrt(shares))
        row[len(shares):] = (np.log1p(len(data)), np.log1p(len(data) / n),
                             np.log1p(len(times)) / np.log1p(n),
                             np.arcsin(np.sqrt(max(times, default=0) / n)),
                             np.arcsin(np.sqrt(len(set(lines)) / len(lines))))
    return out


@dataclass(frozen=True)
class QualityModel:
    """Class means, inverse Cholesky factors and log weights, for classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray, shrinkage: float = 0.1) -> QualityModel:
        """``moments``: per class the count, the sums and the sums of products."""
        d = N_STATISTICS
        count = np.maximum(moments[:, 0], 1)
        means = moments[:, 1:d + 1] / count[:, None]
        spread = (moments[:, d + 1:].reshape(-1, d, d) / count[:, None, None]
                  - means[:, :, None] * means[:, None, :])
        factors, offsets = [], []
        for covariance, n in zip(spread, moments[:, 0]):
            diagonal = np.diag(np.maximum(np.diag(covariance), 0) + 1e-3)
            lower = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal
                                       + 1e-4 * np.eye(d))
            factors.append(np.linalg.inv(lower))
            offsets.append(np.log(n + 1) - np.log(np.diag(lower)).sum())
        return cls(means, np.array(factors), np.array(offsets))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        density = [offset - 0.5 * (((rows - mean) @ factor.T) ** 2).sum(1)
                   for mean, factor, offset in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))

    def column(self, text: Column) -> Column:
        """The score of each text, from 0 to 1; high scores mean class 1."""
        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(self.scores(statistics(texts.tolist())))
        return scored(text)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Fits the model on the labelled documents that may be learned from.

    Without any labelled rows of a class, that class has no weight to speak of.
    """
    def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 + N_STATISTICS + N_STATISTICS**2))
        for frame in frames:
            rows = statistics(frame["text"].tolist())
            for k in (0, 1):
                own = rows[(frame["label"] == k).to_numpy()]
                total[k] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        yield pd.DataFrame({"k": np.arange(total.size), "v": total.ravel()})

    sums = training_texts(docs, labels, label).mapInPandas(moments, "k int, v double")
    total = np.zeros((2, 1 + N_STATISTICS + N_STATISTICS**2))
    for k, v in sums.groupBy("k").agg(F.sum("v")).collect():
        total.ravel()[k] = v
    return QualityModel.from_moments(total)


def with_quality(docs: DataFrame, model: QualityModel, name: str = "quality_score") -> DataFrame:
    """The documents with their score; null texts are scored as empty ones."""
    return docs.withColumn(name, model.column(text_of()))
