"""A quality classifier: regularised quadratic discriminant analysis of text statistics (Friedman, 1989).

High- and low-quality texts are each modelled as a Gaussian. Spark aggregates the moments of all
labelled documents, so only two small matrices are collected to the driver. Their Cholesky factors
are computed once and serialised with the model.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, crc32

from tillmark.llm.documents import pack_rows, read_table
from tillmark.llm.sieve import BloomFilter
from tillmark.llm.text_statistics import STATISTICS, text_statistics
from tillmark.operators.joins import lookup_join
from tillmark.scratch import materialize

MIN_SCORE = 0.3

_NUM_FEATURES = len(STATISTICS)


def is_held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Flag one in ``folds`` documents for the holdout set, by the CRC-32 of the id. Null ids are never held out."""
    return (crc32(col(id_col).cast("string")) % folds).eqNullSafe(0)


@dataclass(frozen=True)
class _ClassGaussian:
    """Gaussian parameters for one class: the mean, the inverse Cholesky factor of the covariance, and the prior."""

    mean: np.ndarray
    whitening: np.ndarray
    prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square(
            np.einsum("ij,nj->ni", self.whitening, features - self.mean)
        ).sum(axis=1)
        return log(self.prior) + np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Scores depend only on the text."""

    poor: _ClassGaussian
    good: _ClassGaussian

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pooling: float = 0.1,
        ridge: float = 0.02,
    ) -> "QualityModel":
        """Train on all documents listed in ``labels``, which has columns ``doc_id`` and ``quality`` (0 or 1).

        Each class's covariance is shrunk towards the pooled covariance by ``pooling``, and further when
        the class has few examples; ``ridge`` is added to every variance. Null ids and invalid labels
        are ignored, duplicate labels count once, and a document with conflicting labels counts in both
        classes. If either class is missing, every text gets the same score: the smoothed proportion of
        high-quality documents, which is 0.5 when there are no labels.
        """
        if not 0 <= pooling <= 1 or ridge <= 0:
            raise ValueError("pooling must be from 0 to 1, and ridge positive.")
        counts, sums, products = _compute_class_moments(docs, labels)
        total = counts.sum()
        means = [
            class_sum / count if count else sums.sum(axis=0) / max(total, 1)
            for count, class_sum in zip(counts, sums)
        ]
        scatters = [
            product - count * np.outer(mean, mean)
            for count, mean, product in zip(counts, means, products)
        ]
        pooled_covariance = sum(scatters) / max(total, 1)

        def fit_gaussian(
            count: int, mean: np.ndarray, scatter: np.ndarray
        ) -> _ClassGaussian:
            class_covariance = (scatter + _NUM_FEATURES * pooled_covariance) / (
                count + _NUM_FEATURES
            )
            covariance = (
                (1 - pooling) * class_covariance
                + pooling * pooled_covariance
                + ridge * np.eye(_NUM_FEATURES)
            )
            return _ClassGaussian(
                mean,
                np.linalg.inv(np.linalg.cholesky(covariance)),
                (count + 1) / (total + 2),
            )

        return cls(*map(fit_gaussian, counts, means, scatters))

    def score(self, text: Column | str) -> Column:
        """Return the probability (0 to 1) that the full text is high quality. Null text is scored as empty."""
        good, poor = self.good, self.poor

        @arrow_udf("double")
        def predict_probability(statistics: pa.Array) -> pa.Array:
            features = statistics.flatten().to_numpy().reshape(-1, _NUM_FEATURES)
            log_odds = good.log_density(features) - poor.log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return predict_probability(text_statistics(text))


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a model on the ``documents`` and ``labels`` tables in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return QualityModel.fit(read_table(spark, data_dir, "documents"), labels)


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return rows scoring at least ``min_score``, unchanged and including duplicates. Requires no shuffle."""
    scored = pack_rows(docs).withColumn("score", model.score("row.text"))
    return scored.filter(col("score") >= min_score).select("row.*")


def _compute_class_moments(
    docs: DataFrame, labels: DataFrame
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document count, feature sums and sums of pairwise feature products for each class."""
    valid_labels = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).dropna()
    )
    valid_labels = materialize(valid_labels.distinct(), "labels")
    _, candidates = BloomFilter(valid_labels, col("doc_id").cast("string")).split(
        docs.select("doc_id", "text"), col("doc_id").cast("string")
    )
    doc_features = candidates.select("doc_id", text_statistics("text").alias("x"))
    x = [col("x")[index] for index in range(_NUM_FEATURES)]
    rows, columns = np.triu_indices(_NUM_FEATURES)
    class_moments = (
        lookup_join(
            doc_features, valid_labels, ["doc_id"], skew_probe=docs.select("doc_id")
        )
        .groupBy(col("quality").cast("int"))
        .agg(
            F.count("*"),
            array(*map(F.sum, x)),
            array(*(F.sum(x[i] * x[j]) for i, j in zip(rows, columns))),
        )
    )
    counts = np.zeros(2)
    sums = np.zeros((2, _NUM_FEATURES))
    products = np.zeros((2, _NUM_FEATURES, _NUM_FEATURES))
    for label, count, class_sum, upper_triangle in class_moments.collect():
        counts[label], sums[label] = count, class_sum
        products[label, rows, columns] = products[label, columns, rows] = upper_triangle
    return counts, sums, products
