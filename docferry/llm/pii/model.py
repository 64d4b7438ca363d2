"""Train a PII span classifier from labeler votes, without labeled data.

Spark counts each combination of kind, votes and shape features across the corpus. These counts are
sufficient statistics for training, and their number is bounded by the possible combinations rather
than by the corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.functions.columns import alias_columns, evaluate_once
from docferry.llm.columns import sanitize_text
from docferry.llm.fitting import logistic_regression, sigmoid
from docferry.llm.pii.candidates import KINDS, find_candidates
from docferry.llm.pii.labelers import shape_features, labeler_votes

# Prior pseudocounts: each labeler starts with 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_MAX_RELIABILITY = 0.99
_MAX_ITERATIONS = 200
_CLASSIFIER_PENALTY = 0.05


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities and the weights of the final classifier."""

    reliabilities: dict[str, float]
    weights: list[float]

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate is PII."""
        weights = F.array(*map(F.lit, self.weights))
        terms = F.zip_with(
            _build_features(candidate), weights, lambda value, weight: value * weight
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        )


def _build_features(candidate: Column) -> Column:
    """Build the feature vector: labeler votes, shape features, then the one-hot encoded kind."""
    kind_flags = [(candidate["kind"] == kind).cast("int") for kind in KINDS]
    return F.array(
        *labeler_votes(candidate).values(), *shape_features(candidate), *kind_flags
    )


def fit_span_model(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Fit a span model on all candidates. If there are none, all labelers get equal reliability.

    Expectation-maximization estimates labeler reliabilities and a soft label for each candidate.
    A logistic regression is then trained on these labels, adding kind and shape features.
    """
    df = docs.select(evaluate_once(sanitize_text(text_col)).alias("text"))
    df = df.select(
        F.explode_outer(find_candidates(F.col("text"))).alias("candidate")
    ).dropna()
    candidate = F.col("candidate")
    grouped = df.groupBy(
        *alias_columns(
            features=_build_features(candidate), certain=candidate["certain"]
        )
    )
    rows = sorted(grouped.count().collect())

    labelers = list(labeler_votes(candidate))
    num_shape_features = len(shape_features(candidate))
    features = np.array([row.features for row in rows], float)
    features = features.reshape(
        len(rows), len(labelers) + num_shape_features + len(KINDS)
    )
    counts = np.array([row["count"] for row in rows], float)
    is_certain = np.array([row.certain for row in rows], bool)
    reliabilities, labels = estimate_reliabilities(
        features[:, : len(labelers)], counts, is_certain
    )
    prior = np.concatenate(
        [_log_odds(reliabilities), np.zeros(num_shape_features), -np.ones(len(KINDS))]
    )
    # Log-scale the sample weights so that frequent combinations do not dominate rare ones.
    weights = logistic_regression(
        features, labels, prior, _CLASSIFIER_PENALTY, np.log2(1 + counts)
    )
    return SpanModel(dict(zip(labelers, reliabilities.tolist())), weights.tolist())


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, is_certain: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each row's probability of being PII.

    ``votes`` has one row per combination, with its frequency in ``counts``. Labeler errors are
    assumed independent (Dawid and Skene, 1979). To anchor the estimate, ``is_certain`` rows are
    fixed as positive, and other rows with no positive vote as negative.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    has_positive = (votes > 0).any(axis=1)
    for _ in range(_MAX_ITERATIONS):
        labels = np.where(
            is_certain, 1, has_positive * sigmoid(votes @ _log_odds(reliabilities))
        )
        num_correct = (counts * labels) @ (votes > 0) + (counts * (1 - labels)) @ (
            votes < 0
        )
        accuracies = (num_correct + _PRIOR_RIGHT) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = accuracies.clip(0.5, _MAX_RELIABILITY)
        if np.abs(reliabilities - previous).max() < 1e-9:
            break
    return reliabilities, labels


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
