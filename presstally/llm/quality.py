"""Quality scoring with regularised quadratic discriminant analysis (Friedman, JASA 1989).

Each class (good or bad) is modelled as a Gaussian over transformed text statistics. Spark sums the
moments of all labelled rows, so only two small matrices reach the driver. Each covariance is shrunk
and factorised once, and scores come from the difference of the two Mahalanobis log-densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.types import ArrayType, DoubleType

from presstally.llm.tasks import make_text_udf
from presstally.llm.text_statistics import STATISTICS, text_statistics
from presstally.llm.vectors import as_matrix
from presstally.shipping import ship_library

_NUM_FEATURES = len(STATISTICS)

# Prevents a feature with zero variance in the training data from dominating the score.
_MIN_VARIANCE = 1e-4

# Pseudo-count given to the shrinkage target, which stabilises classes with few examples.
_TARGET_EXAMPLES = 2


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian: its mean and the lower Cholesky factor of its covariance."""

    log_prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)`` for each row, up to a constant shared by all classes."""
        whitened = np.linalg.solve(self.factor, (features - self.mean).T)
        return (
            self.log_prior
            - np.log(self.factor.diagonal()).sum()
            - (whitened**2).sum(0) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted two-class quadratic discriminant model."""

    bad: ClassDensity
    good: ClassDensity

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of features."""
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(
        self, spark: SparkSession, statistics: Column | str = "statistics"
    ) -> Column:
        """Apply :meth:`probability` to a column of text statistics."""
        ship_library(spark)

        def probabilities(features: pa.Array) -> pa.Array:
            return pa.array(
                self.probability(as_matrix(features, _NUM_FEATURES, np.float64))
            )

        return arrow_udf(probabilities, DoubleType())(statistics)


def compute_text_statistics(spark: SparkSession, text: Column | str = "text") -> Column:
    """Compute an array of statistics over each full text, treating null as an empty string."""
    return make_text_udf(spark, text_statistics, ArrayType(DoubleType()))(text).alias(
        "statistics"
    )


def fit_quality_model(
    features: DataFrame, labels: DataFrame, shrinkage: float = 0.1
) -> QualityModel:
    """Fit a model on materialized ``(doc_id, statistics)`` rows and ``(doc_id, quality)`` labels.

    Each class covariance is shrunk by at least ``shrinkage`` towards a diagonal matrix of the
    overall variances. Labels other than 0 or 1 and null ids are ignored. Labels are deduplicated,
    and a document with both labels counts in both classes. If either class is empty, every text
    gets the same score, ``(good + 1) / (examples + 2)``.
    """
    if not 0 <= shrinkage <= 1:
        raise ValueError("shrinkage must be from 0 to 1")
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    moments = _compute_class_moments(
        features.select("doc_id", "statistics").join(valid_labels, "doc_id")
    )
    counts = moments[:, 0, 0]
    if not counts.all():
        standard_normal = (np.zeros(_NUM_FEATURES), np.eye(_NUM_FEATURES))
        return QualityModel(
            *(ClassDensity(np.log1p(count), *standard_normal) for count in counts)
        )

    _, total_covariance = _mean_and_covariance(moments.sum(axis=0))
    target = np.diag(total_covariance.diagonal() + _MIN_VARIANCE)
    densities = []
    for count, class_moments in zip(counts, moments):
        mean, covariance = _mean_and_covariance(class_moments)
        weight = (1 - shrinkage) * count / (count + _TARGET_EXAMPLES)
        factor = np.linalg.cholesky(weight * covariance + (1 - weight) * target)
        densities.append(ClassDensity(np.log1p(count), mean, factor))
    return QualityModel(*densities)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return unmodified rows whose ``text`` scores at least ``threshold``, without a shuffle."""
    spark = docs.sparkSession
    return docs.filter(model.score(spark, compute_text_statistics(spark)) >= threshold)


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of the augmented feature vectors ``[1, *statistics]`` per class."""
    terms = ["1D", *(f"statistics[{index}]" for index in range(_NUM_FEATURES))]
    rows, columns = np.triu_indices(len(terms))
    sums = [
        expr(f"sum({terms[row]} * {terms[column]})")
        for row, column in zip(rows, columns)
    ]
    moments = np.zeros((2, len(terms), len(terms)))
    for quality, *values in examples.groupBy("quality").agg(*sums).collect():
        moments[int(quality), rows, columns] = moments[int(quality), columns, rows] = (
            values
        )
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
