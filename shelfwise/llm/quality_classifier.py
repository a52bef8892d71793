"""Document quality as a regularised quadratic discriminant.

Each text is described by transformed statistics (word lengths, repetition,
character classes).  The two label classes get a Gaussian each, with its
covariance shrunk towards its own diagonal; the score is the posterior
probability of the good class, from the difference of the two log densities.

Defined results: NULL text counts as empty; a row of ``labels`` without
``doc_id`` or with a quality other than 0 or 1 is ignored; of contradicting
labels of one document the lower counts.  With no usable label every score is
0.5; with labels of one class only, it is that class for every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of the statistics, in the order of the columns of ``statistics``.
STATISTICS = (
    "words",
    "mean_word_length",
    "distinct_words",
    "repeated_neighbours",
    "symbols",
    "upper_case",
    "exclamations",
    "other_punctuation",
    "digits",
    "lines_per_word",
)


def _byte_class(characters: str) -> np.ndarray:
    member = np.zeros(256)
    member[list(characters.encode())] = 1
    return member


_BYTE_CLASSES = np.stack(
    [
        _byte_class("#*$%&|<>"),
        _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        _byte_class("!"),
        _byte_class(".,;:?\"'()[]{}-_/\\=+@~^`"),
        _byte_class("0123456789"),
        _byte_class("\n"),
    ],
    axis=1,
)


#: Every text counts as if it had so many more ordinary words and characters,
#: so that the shares of a short text do not jump with each character.
_EXTRA_WORDS, _EXTRA_CHARACTERS = 10, 60


def statistics(texts: pd.Series) -> np.ndarray:
    """One row of transformed statistics per text, over the whole text."""
    rows = np.zeros((len(texts), len(STATISTICS)))
    for i, text in enumerate(texts):
        text = text or ""
        words = text.split()
        n = len(words)
        raw = text.encode("utf-8", "replace")
        classes = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _BYTE_CLASSES
        shares = classes / (len(raw) + _EXTRA_CHARACTERS)
        n_smooth = n + _EXTRA_WORDS
        same = sum(map(str.__eq__, words, words[1:]))
        rows[i] = (
            n,
            (len(text) + _EXTRA_CHARACTERS) / n_smooth,
            # Distinct words grow with about the 0.8th power of a text's length.
            (len(set(words)) + _EXTRA_WORDS) / n_smooth**0.8,
            same / n_smooth,
            *shares[:5],
            classes[5] / n_smooth,
        )
    rows[:, [0, 1, 2]] = np.log1p(rows[:, [0, 1, 2]])
    # The square root spreads shares near zero without an infinite tail.
    rows[:, 3:] = np.sqrt(rows[:, 3:])
    return rows


@dataclass(frozen=True)
class QualityModel:
    """Means and inverse Cholesky factors of both classes, computed once when
    the model is fitted, so that a score is two small matrix products."""

    means: np.ndarray
    whitening: np.ndarray
    log_weights: np.ndarray

    def scores(self, texts: pd.Series) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        finite = np.isfinite(self.log_weights)
        if not finite.all():
            return np.full(len(texts), 0.5 if not finite.any() else float(finite[1]))
        x = statistics(texts)
        log_density = [
            w - 0.5 * np.square((x - m) @ u.T).sum(axis=1)
            for m, u, w in zip(self.means, self.whitening, self.log_weights, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -500, 500)))

    def score(self, text: Column) -> Column:
        """The probability that ``text`` is good, as a column expression."""

        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(self.scores(texts))

        return F.pandas_udf(scored, "double")(text)


def fit(documents: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit the two classes on every labelled document.

    Texts are reduced to their statistics before they meet the labels, and
    each task to its sums, so what reaches the Spark driver has a fixed size.
    Spark adds up the products itself: a second Python step in the same tasks
    would hold twice as many Python workers in memory.
    """

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series(list(statistics(texts)))

    known = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    d = len(STATISTICS) + 1
    x = [F.lit(1.0), *(F.col("x")[i] for i in range(d - 1))]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = (
        documents.select("doc_id", described("text").alias("x"))
        .join(known, "doc_id")
        .groupBy("quality")
        .agg(F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("sums"))
        .collect()
    )
    total = np.zeros((2, d, d))
    for row in sums:
        for (i, j), value in zip(pairs, row["sums"], strict=True):
            total[int(row["quality"]), [i, j], [j, i]] = value
    return _model(total, shrinkage)


def _model(moments: np.ndarray, shrinkage: float) -> QualityModel:
    d = len(STATISTICS)
    counts = moments[:, 0, 0]
    means, whitening, weights = np.zeros((2, d)), np.zeros((2, d, d)), np.full(2, -np.inf)
    for k in np.flatnonzero(counts > 0):
        means[k] = moments[k, 0, 1:] / counts[k]
        covariance = moments[k, 1:, 1:] / counts[k] - np.outer(means[k], means[k])
        # The floor keeps a statistic that never varies from deciding alone.
        variances = np.maximum(np.diag(covariance), 0) + 1e-3
        covariance = (1 - shrinkage) * covariance
        np.fill_diagonal(covariance, variances)
        factor = np.linalg.cholesky(covariance)
        whitening[k] = np.linalg.inv(factor)
        weights[k] = np.log(counts[k] / counts.sum()) - np.log(np.diag(factor)).sum()
    return QualityModel(means, whitening, weights)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1: good).  The
    model never sees the label of a held-out document."""
    model = fit(documents, labels.where(~held_out(F.col("doc_id"))))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that score at least ``threshold``."""
    model = fit(documents, labels)
    return documents.where(model.score(F.col("text")) >= threshold)
