"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each document becomes a short vector of transformed statistics.  Good and bad documents are each
described by a Gaussian whose covariance is shrunk towards a common diagonal; the score is the
posterior probability of the good class, from the difference of the Mahalanobis log densities.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskloop.llm.folds import held_out, known_labels
from maskloop.llm.words import bound_batches, read_table, split_words
from maskloop.session import stage

#: The statistics, in the order of the vector.
STATISTICS = ("words", "word_length", "capitals", "digits", "sentence_marks", "commas", "shouts", "separators",
              "symbols", "distinct_words", "repeated_neighbours", "line_words", "repeated_lines", "finished_lines")


def _group(chars: str) -> np.ndarray:
    chosen = np.zeros(256, bool)
    chosen[list(chars.encode("latin-1"))] = True
    return chosen


_GROUPS = np.stack([_group("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _group("0123456789"), _group(".?"), _group(",;:"), _group("!"),
                    _group("|>"), _group("#*$%&<=/\\{}[]~^_@+")]).astype(np.float64)


def document_statistics(text: str | None) -> np.ndarray:
    """The transformed statistics of one text: logarithms of counts, square roots of shares."""
    raw = (text or "").encode("utf-8", "replace")
    words = split_words(text)
    n = max(1, len(words))
    counts = _GROUPS @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    m = max(1, len(lines))
    letters = sum(map(len, words))
    shares = np.array([counts[0] / max(1, letters), counts[1] / max(1, letters), *(counts[2:] / n),
                       len(set(words)) / n, sum(map(eq, words, words[1:])) / n])
    return np.concatenate([[np.log1p(len(words)), np.log1p(letters / n)], np.sqrt(shares),
                           [np.log1p(n / m), np.sqrt(1 - len(set(lines)) / m),
                            np.sqrt(sum(line.rstrip().endswith((b".", b"?", b"!")) for line in lines) / m)]])


@dataclass(frozen=True)
class QualityModel:
    """Per class (bad, good): log weight with the log determinant, mean, and the inverse of the
    Cholesky factor of the covariance."""

    offsets: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of ``statistics``."""
        density = [offset - 0.5 * (((statistics - mean) @ whitener.T) ** 2).sum(axis=1)
                   for offset, mean, whitener in zip(self.offsets, self.means, self.whiteners)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -60, 60)))


def discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> QualityModel:
    """The model from each class's number of rows, sum, and sum of outer products.

    A class covariance is shrunk towards the diagonal of the pooled one, and more so the fewer
    rows a class has; a class without rows gets the pooled mean and covariance.
    """
    size = sums.shape[1]
    total = max(1.0, counts.sum())
    pooled_mean = sums.sum(axis=0) / total
    pooled = products.sum(axis=0) / total - np.outer(pooled_mean, pooled_mean)
    spread = np.diag(np.maximum(np.diag(pooled), 1e-4))
    offsets, means, whiteners = [], [], []
    for n, s, p in zip(counts, sums, products):
        mean = s / n if n else pooled_mean
        covariance = p / n - np.outer(mean, mean) if n else pooled
        share = min(1.0, shrinkage + size / (size + n))
        factor = np.linalg.cholesky((1 - share) * covariance + share * spread)
        offsets.append(np.log((n + 1) / (total + 2)) - np.log(np.diag(factor)).sum())
        means.append(mean)
        whiteners.append(np.linalg.inv(factor))
    return QualityModel(np.array(offsets), np.array(means), np.array(whiteners))


def with_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """``docs`` with the array ``name`` of transformed statistics."""
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([document_statistics(text) for text in texts], dtype=object)

    bound_batches(docs.sparkSession)
    return docs.withColumn(name, F.pandas_udf(measure, "array<double>")(F.col(text)))


def fit_quality(measured: DataFrame, labels: DataFrame, shrinkage: float = 0.05) -> QualityModel:
    """Train on every labelled document (``doc_id``, ``statistics``) that is not held out.  Only
    the classes' sums reach the driver.  Without labels every score is one half."""
    x = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    moments = (measured.join(known_labels(labels, "quality"), "doc_id").groupBy("label")
               .agg(F.count(F.lit(1)), F.array(*[F.sum(v) for v in x]), F.array(*[F.sum(x[i] * x[j]) for i, j in pairs])))
    counts, sums, products = np.zeros(2), np.zeros((2, len(x))), np.zeros((2, len(x), len(x)))
    for label, n, first, second in moments.collect():
        counts[label], sums[label] = n, first
        for (i, j), value in zip(pairs, second):
            products[label, i, j] = products[label, j, i] = value
    return discriminant(counts, sums, products, shrinkage)


def with_quality(measured: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``measured`` with the probability ``name`` that the text is good."""
    def score(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(statistics.to_numpy())) if len(statistics) else [], dtype="float64")

    return measured.withColumn(name, F.pandas_udf(score, "double")("statistics"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score``, and ``predicted`` (1 from a
    score of 0.3 on, so that good text is rarely lost)."""
    docs = with_statistics(read_table(spark, tables, "documents").select("doc_id", "text")).drop("text")
    docs = stage(spark, docs, "document_statistics")
    scored = with_quality(docs, fit_quality(docs, read_table(spark, tables, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
