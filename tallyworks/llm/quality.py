"""A quality classifier trained by positive-unlabelled (PU) learning, with trusted documents as the positives.

Unlabelled text is a mixture of positives and negatives. Given the positive fraction (the class prior), an unbiased
estimate of the negative risk is the loss on the mixture minus the prior-weighted loss on the trusted text. A small
network minimises the total risk while keeping this estimate non-negative (Kiryo et al., 2017).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.arrays import to_list_array
from tallyworks.llm.descent import minimise_adam
from tallyworks.llm.tasks import bounded_sample, spread, make_text_udf
from tallyworks.llm.text_features import text_features

QUALITY_THRESHOLD = 0.7
SAMPLE_ROWS = 50_000

_HIDDEN_UNITS = 12
_TRAINING_STEPS = 250
_LEARNING_RATE = 0.05
# Weight decay is scaled by 1 / sqrt(sample size), matching the noise in the risk estimate.
_WEIGHT_DECAY = 0.3
# Lower bound on the feature scale, so that standardisation does not amplify near-constant features.
_MIN_FEATURE_SCALE = 0.05
_PRIOR_BOUNDS = (0.01, 0.99)
# Failure probability of each bin's confidence bound. It must be tiny because the minimum of many bounds is used.
_BOUND_FAILURE_PROBABILITY = 1e-12

Binning = Callable[[np.ndarray], np.ndarray]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class QualityModel(NamedTuple):
    """A single-hidden-layer network over ``text_features``, and the class ``prior`` it was trained with.

    Each hidden unit detects a defect and can only lower the score, so out-of-distribution text does not score
    above typical high-quality text. A model without layers predicts the prior for every text.
    """

    prior: float
    layers: tuple[np.ndarray, ...] = ()

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class (high-quality) probability for each feature row."""
        return (
            _sigmoid(_forward(self.layers, features)[0])
            if self.layers
            else np.full(len(features), self.prior)
        )


def _forward(
    layers: tuple[np.ndarray, ...] | list[np.ndarray], features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    weights, hidden_bias, output_bias = layers
    activations = np.maximum(features @ weights + hidden_bias, 0)
    return output_bias - activations.sum(axis=1), activations


def risk_gradients(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the non-negative logistic risk with respect to the positive and unlabelled logits.

    A negative-class risk estimate below zero indicates overfitting, so the step ascends that estimate instead.
    """
    negative_risk = (
        np.logaddexp(0, unlabelled).mean() - prior * np.logaddexp(0, positive).mean()
    )
    unlabelled_grads = _sigmoid(unlabelled) / len(unlabelled)
    if negative_risk < 0:
        return prior * _sigmoid(positive) / len(positive), -unlabelled_grads
    return np.full(len(positive), -prior / len(positive)), unlabelled_grads


def fit_with_prior(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> QualityModel:
    """Fit a model by minimising the non-negative risk for a known class prior."""
    mean = positive.mean(axis=0)
    scale = np.maximum(unlabelled.std(axis=0), _MIN_FEATURE_SCALE)
    features = (np.vstack([positive, unlabelled]) - mean) / scale
    weight_decay = _WEIGHT_DECAY / math.sqrt(len(positive))

    def compute_gradients(layers: list[np.ndarray]) -> list[np.ndarray]:
        logits, activations = _forward(layers, features)
        logit_grads = np.concatenate(
            risk_gradients(logits[: len(positive)], logits[len(positive) :], prior)
        )
        hidden_grads = (activations > 0) * -logit_grads[:, None]
        return [
            features.T @ hidden_grads + weight_decay * layers[0],
            hidden_grads.sum(axis=0),
            logit_grads.sum(),
        ]

    weights = np.random.default_rng(0).normal(
        0, 0.2, (features.shape[1], _HIDDEN_UNITS)
    )
    init_params = [weights, np.full(_HIDDEN_UNITS, -1.0), 2.0]
    weights, hidden_bias, output_bias = minimise_adam(
        compute_gradients, init_params, _TRAINING_STEPS, _LEARNING_RATE
    )
    return QualityModel(
        prior,
        (weights / scale[:, None], hidden_bias - mean / scale @ weights, output_bias),
    )


def estimate_prior(positive_scores: np.ndarray, histogram: np.ndarray) -> float:
    """Estimate the positive fraction of the unlabelled data using best-bin estimation (Garg et al., 2021).

    Above a threshold that negatives rarely reach, the unlabelled tail fraction is the prior times the positive tail
    fraction. The threshold with the lowest upper confidence bound on that ratio is selected.

    ``positive_scores`` must be sorted; ``histogram[k]`` counts the unlabelled rows at or above exactly ``k`` of them.
    """
    sizes = len(positive_scores), histogram.sum()
    positive_tail = 1 - np.searchsorted(positive_scores, positive_scores) / sizes[0]
    unlabelled_tail = 1 - np.cumsum(histogram[:-1]) / sizes[1]
    margin = sum(
        math.sqrt(math.log(4 / _BOUND_FAILURE_PROBABILITY) / (2 * size))
        for size in sizes
    )
    best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], *_PRIOR_BOUNDS)
    )


def fit(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    count_bins: Callable[[Binning, int], np.ndarray] | None = None,
) -> QualityModel:
    """Estimate the class prior from each row's Mahalanobis distance to the positives, then fit the model.

    If ``unlabelled`` is a sample, ``count_bins(binning, n_bins)`` supplies the full-data histogram for the prior.
    """
    mean = positive.mean(axis=0)
    covariance = np.cov(
        positive, rowvar=False, ddof=0
    ) + _MIN_FEATURE_SCALE**2 * np.eye(len(mean))
    whitening = np.linalg.cholesky(np.linalg.inv(covariance))

    def score_rows(rows: np.ndarray) -> np.ndarray:
        # Round so that a row gets the same score regardless of which batch it is in.
        return -np.square((rows - mean) @ whitening).sum(axis=1).round(6)

    def bin_rows(rows: np.ndarray) -> np.ndarray:
        return np.searchsorted(bin_edges, score_rows(rows), "right")

    bin_edges = np.sort(score_rows(positive))
    n_bins = len(positive) + 1
    histogram = (
        count_bins(bin_rows, n_bins)
        if count_bins
        else np.bincount(bin_rows(unlabelled), minlength=n_bins)
    )
    return fit_with_prior(positive, unlabelled, estimate_prior(bin_edges, histogram))


def _corpus_histogram(docs: DataFrame, binning: Binning, n_bins: int) -> np.ndarray:
    """Count distinct document ids per bin; an id with multiple texts is counted in its lowest bin."""
    bin_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(binning(text_features(texts))),
        "bigint",
    )
    binned = (
        spread(docs)
        .filter(F.isnotnull("doc_id"))
        .select("doc_id", bin_udf("text").alias("bin"))
    )
    bin_counts = (
        binned.groupBy("doc_id")
        .agg(F.min("bin").alias("bin"))
        .groupBy("bin")
        .count()
        .toArrow()
    )
    histogram = np.zeros(n_bins, np.int64)
    histogram[bin_counts["bin"].to_numpy()] = bin_counts["count"].to_numpy()
    return histogram


def train_quality_model(
    docs: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Train a model with the documents whose ``doc_id`` is in ``trusted`` as positives and ``docs`` as unlabelled data.

    The class prior is estimated from all of ``docs``. The network is fitted to at most ``sample_rows`` documents from
    each set, sampled by id hash. Features are extracted on the executors, so no text is collected. Duplicate ids
    count once and null ids are ignored. Without trusted documents there is no evidence for rejecting any text, so
    the model accepts them all.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        features = text_features(texts)
        return to_list_array(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        )

    def sample_ids(ids: DataFrame, is_positive: bool) -> DataFrame:
        ids = bounded_sample(ids.select("doc_id"), "doc_id", sample_rows)
        return ids.distinct().withColumn("positive", F.lit(is_positive))

    labels = sample_ids(trusted, True).union(sample_ids(docs, False)).groupBy("doc_id")
    labels = labels.agg(
        F.max("positive").alias("positive"), (~F.min("positive")).alias("unlabelled")
    )
    sample_df = (
        spread(docs).select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    )
    features_df = sample_df.withColumn(
        "features", make_text_udf(docs.sparkSession, featurize, "array<double>")("text")
    )
    sample = (
        features_df.groupBy(*labels.columns)
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_sets = [
        sample.filter(sample[label])["features"] for label in ("positive", "unlabelled")
    ]
    if not all(map(len, feature_sets)):
        return QualityModel(_PRIOR_BOUNDS[1])
    positive, unlabelled = (
        pc.list_flatten(rows).to_numpy().reshape(len(rows), -1) for rows in feature_sets
    )
    return fit(positive, unlabelled, partial(_corpus_histogram, docs))


def _quality_score_column(docs: DataFrame, model: QualityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        has_words = pc.match_substring_regex(texts, r"[^ \t-\r]").fill_null(False)
        return pc.if_else(has_words, model.scores(text_features(texts)).round(12), 0.0)

    return make_text_udf(docs.sparkSession, score_batch, "double")("text")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability (0 to 1) that its full ``text`` is high quality.

    The score depends only on the text, and is 0 if the text is null or has no words. Each input row produces one
    output row, even with a null or duplicate id; empty input produces no rows. Other columns are ignored.
    """
    return spread(docs).select(
        "doc_id", _quality_score_column(docs, model).alias("score")
    )


def remove_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows whose ``score_quality`` score is at least ``min_score``, preserving all columns."""
    return docs.filter(_quality_score_column(docs, model) >= min_score)
