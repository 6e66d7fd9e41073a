"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) on document features.

Each class is a Gaussian over language-independent features. Training sums the feature moments of all labelled rows on
the executors; scoring compares the two log densities using precomputed Cholesky factors.
"""

import operator
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.llm.corpus import get_valid_labels, map_texts
from ratemill.operators.relational import salted_join
from ratemill.sources import files
from ratemill.sources.scratch import materialize

_PROSE_MARKS = ".,;:'\"()-"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": _PROSE_MARKS,
    "symbols": [char for char in string.punctuation if char not in _PROSE_MARKS],
}
_CLASS_MEMBERSHIP = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in _CHARACTER_CLASSES.values()
    ],
    float,
)
MAGNITUDE_FEATURES = ("words", "bytes_per_word", "words_per_line", "byte_entropy")
RATIO_FEATURES = (
    *_CHARACTER_CLASSES,
    "repeated_words",
    "top_word",
    "doubled_words",
    "repeated_pairs",
    "repeated_lines",
)
QUALITY_FEATURES = MAGNITUDE_FEATURES + RATIO_FEATURES


def extract_quality_features(text: bytes) -> np.ndarray:
    """Compute `QUALITY_FEATURES`, transformed toward normality: log1p for magnitudes, arcsine-sqrt for ratios."""
    words, lines = text.split(), text.splitlines()
    counts = Counter(words)
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero_freqs = histogram[histogram > 0]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    magnitudes = [
        len(words),
        len(text) / n_words,
        len(words) / n_lines,
        -nonzero_freqs @ np.log2(nonzero_freqs),
    ]
    ratios = [
        *_CLASS_MEMBERSHIP @ histogram,
        (len(words) - len(counts)) / n_words,
        (max(counts.values(), default=1) - 1) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (n_words - 1 - len(set(zip(words, words[1:])))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
    ]
    return np.concatenate(
        [np.log1p(magnitudes), np.arcsin(np.sqrt(np.clip(ratios, 0, 1)))]
    )


def statistics() -> Column:
    return map_texts(
        lambda texts: [extract_quality_features(text) for text in texts],
        "array<double>",
    )


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian.

    `whitener` is the inverse of the covariance's Cholesky factor. `offset` is the log prior minus half the covariance's
    log determinant.
    """

    mean: np.ndarray
    whitener: np.ndarray
    offset: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return self.offset - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return (
            1
            + np.tanh(
                (self.good.log_density(features) - self.poor.log_density(features)) / 2
            )
        ) / 2

    def score(self, features: Column | None = None) -> Column:
        """Return the probability that a document is good, from precomputed `features` if given, else from its text."""

        @F.arrow_udf("double")
        def quality(rows: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_to_feature_matrix(rows)))

        return quality(statistics() if features is None else features)


def save_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write the model parameters to a new JSON file, so later crawls can be scored consistently without labels."""
    classes = [
        [np.asarray(param).tolist() for param in class_params]
        for class_params in astuple(model)
    ]
    files.create_json(spark, path, {"statistics": QUALITY_FEATURES, "classes": classes})


def load_model(spark: SparkSession, path: str) -> QualityModel:
    saved = files.read_json(spark, path)
    if tuple(saved["statistics"]) != QUALITY_FEATURES:
        raise ValueError(f"{path} was learned from other statistics")
    return QualityModel(
        *(
            Gaussian(np.array(mean), np.array(whitener), offset)
            for mean, whitener, offset in saved["classes"]
        )
    )


def fit_quality(
    examples: DataFrame, pooling: float = 0.25, shrinkage: float = 0.1
) -> QualityModel:
    """Fit a model on rows with a `statistics` feature vector and a `label` of 0 or 1.

    Each class's covariance is blended with the pooled covariance by `pooling`, then shrunk toward the overall feature
    variances by `shrinkage`, which must be positive. If either class has no examples, every score is the smoothed prior
    of the good class.
    """
    dim = len(QUALITY_FEATURES) + 1
    moments = np.zeros(2 * dim * dim)
    partial_moments = examples.select("label", "statistics").mapInArrow(
        _sum_moments, "cell bigint, value double"
    )
    for cell, value in partial_moments.groupBy("cell").agg(F.sum("value")).collect():
        moments[cell] = value
    moments = moments.reshape(2, dim, dim)
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return QualityModel(
            *(
                Gaussian.of(np.zeros(dim - 1), np.eye(dim - 1), prior)
                for prior in priors
            )
        )

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    shrinkage_target = np.diag(
        np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + 1e-3
    )
    blended = (
        (1 - pooling) * covariance + pooling * pooled for covariance in covariances
    )
    shrunk = (
        (1 - shrinkage) * covariance + shrinkage * shrinkage_target
        for covariance in blended
    )
    return QualityModel(*map(Gaussian.of, means, shrunk, priors))


def score_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality"
) -> DataFrame:
    """Train on the documents labelled in `label_col` of `labels`, and return `doc_id` and `score` for every row.

    Texts are read once and in full, nulls are treated as empty, and identical texts get the same score. Every row is
    scored, including duplicates and rows with a null id. Rows sharing an id are separate training examples, and the
    join is salted to spread them across tasks. Null and conflicting labels are excluded from training; with no labels
    at all, every score is 0.5. Other columns are ignored, and an empty corpus produces no rows.
    """
    row_id = F.monotonically_increasing_id().alias("row")
    features_df = materialize(
        docs.select("doc_id", row_id, statistics().alias("statistics"))
    )
    model = fit_quality(
        salted_join(
            features_df, get_valid_labels(labels, label_col), ["doc_id"], ["row"]
        )
    )
    return features_df.select("doc_id", model.score(F.col("statistics")).alias("score"))


def _to_feature_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(-1, len(QUALITY_FEATURES))


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of (1, features) per class, giving the count, sums and cross-products in one matrix."""
    moments = np.zeros((2, len(QUALITY_FEATURES) + 1, len(QUALITY_FEATURES) + 1))
    for batch in batches:
        features = np.insert(_to_feature_matrix(batch["statistics"]), 0, 1.0, axis=1)
        for label in (0, 1):
            class_features = features[batch["label"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
